"""Date dimension generation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A calendar that starts on {self.start} cannot end on {self.end}."
            )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day with its date attributes."""
        day = F.date_add(F.lit(self.start), F.col("id").cast("int")).alias("date_day")
        return with_date_attributes(
            spark.range((self.end - self.start).days, numPartitions=1).select(day)
        )


def with_date_attributes(df: DataFrame) -> DataFrame:
    """Add date attribute columns after ``date_day``. Weekdays start at Sunday = 1; week numbers are ISO."""
    return df.selectExpr(
        "date_day",
        "year(date_day) AS year",
        "quarter(date_day) AS quarter",
        "month(date_day) AS month",
        "date_format(date_day, 'MMMM') AS month_name",
        "dayofmonth(date_day) AS day_of_month",
        "dayofweek(date_day) AS day_of_week",
        "date_format(date_day, 'EEEE') AS day_name",
        "weekofyear(date_day) AS week_of_year",
        "weekday(date_day) >= 5 AS is_weekend",
        *df.drop("date_day").columns,
    )
