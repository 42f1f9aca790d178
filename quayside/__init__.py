"""Quayside: a layered marketplace warehouse on Spark, from landed files to a tested star schema."""

__version__ = "0.1.0"
