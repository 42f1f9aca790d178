"""Shared measures that keep monetary totals and ratings consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(22,2)"


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def valid_review_score(score: str = "review_score") -> Column:
    """Return the review score if it is between 1 and 5, otherwise null."""
    return F.when(F.col(score).between(1, 5), F.col(score))
