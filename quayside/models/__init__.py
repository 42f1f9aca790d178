"""Predictive models, fitted and scored on Spark."""
