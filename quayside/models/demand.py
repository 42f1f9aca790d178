"""Weekly demand forecasting by category.

Individual categories are too noisy to estimate trend or seasonality, so both are fitted on the whole
marketplace. The total forecast is then allocated top-down by each category's recent share of sales.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.mart import Mart
from quayside.reports.star import with_category
from quayside.session import materialize

FORECAST_START_DATE = date(2019, 9, 2)
DAYS_PER_YEAR = 365
HALF_LIFE_DAYS = 365


def forecast_weekly_units(units_by_day: Mapping[int, int], weeks: int) -> list[float]:
    """Forecast weekly marketplace units from daily history keyed by day offset (-1, -2, ...).

    A linear trend is scaled by a seasonal factor: the ratio of actuals to trend on the same dates in prior years.
    The trend is fitted on the full history, with exponentially decaying weights and a one-year half-life.
    """
    days = np.arange(min(units_by_day, default=-1), 0)
    units = np.array([units_by_day.get(day, 0) for day in days], float)
    weights = 2 ** (days / HALF_LIFE_DAYS)
    trend = np.poly1d(
        np.polyfit(days, units, 1 if len(days) >= 7 * weeks else 0, w=np.sqrt(weights))
    )

    def sum_trend(day_offsets: np.ndarray) -> float:
        return float(np.maximum(trend(day_offsets), 0).sum())

    forecast = []
    for week in np.arange(7 * weeks).reshape(weeks, 7):
        season_mask = np.isin(days % DAYS_PER_YEAR, week % DAYS_PER_YEAR)
        forecast.append(
            sum_trend(week)
            * float(units[season_mask].sum() + 1)
            / (sum_trend(days[season_mask]) + 1)
        )
    return forecast


def category_demand_forecast(
    spark: SparkSession,
    location: str,
    first_monday: date = FORECAST_START_DATE,
    weeks: int = 13,
) -> DataFrame:
    """Return forecast and actual order lines per category and week, training only on sales before ``first_monday``."""
    mart = Mart.open(spark, location)
    order_lines = with_category(mart.gold("fct_order_items"), mart).dropna(
        subset=["sk_date", "category"]
    )
    day, units = F.col("day"), F.col("count")
    daily_units = order_lines.groupBy(
        "category", F.datediff("sk_date", F.lit(first_monday)).alias("day")
    ).count()
    daily_units = materialize(daily_units.filter(day < 7 * weeks), "daily-units")

    # Only one row per calendar day is collected to the driver.
    history = daily_units.filter(day < 0)
    decayed_units = F.sum(
        F.when(day < 0, units * F.pow(F.lit(2.0), day / HALF_LIFE_DAYS))
    ).alias("faded")
    totals = (
        history.groupBy("day").agg(F.sum(units).alias("units"), decayed_units).collect()
    )
    forecast = forecast_weekly_units({row.day: row.units for row in totals}, weeks)
    category_share = decayed_units / sum(row.faded for row in totals)

    weekly_structs = (
        F.struct(
            F.lit(first_monday + timedelta(weeks=week)).alias("week_start"),
            F.sum(F.when(F.floor(day / 7) == week, units).otherwise(0)).alias(
                "actual_lines"
            ),
            (category_share * forecast_units).alias("forecast_lines"),
        )
        for week, forecast_units in enumerate(forecast)
    )
    known_category_units = daily_units.join(
        history.select("category").distinct(), "category", "semi"
    )
    return (
        known_category_units.groupBy("category")
        .agg(F.array(*weekly_structs).alias("weeks"))
        .select("category", F.inline("weeks"))
    )
