"""Schemas and archive readers for the nine marketplace feeds.

An archive is a folder with one Parquet table ``raw_<feed>.parquet`` per feed. Each record is
stored as strings, exactly as delivered, along with its landing timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from quayside.functions.parsing import to_instant
from quayside.functions.times import to_utc
from quayside.sources.folders import escape_glob
from quayside.sources.provenance import SOURCE_METADATA
from quayside.sources.tables import FILES_PER_BATCH, file_stream

LANDED_AT = "landed_at"

# Columns required by the warehouse, spelled as in the source feeds. Source files may have extra columns.
FEEDS = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        "review_creation_date",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
}


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(column, StringType()) for column in columns])


def raw_schema(feed: str) -> StructType:
    """Return a feed's raw schema: its columns as strings, plus the UTC landing timestamp."""
    return text_schema(FEEDS[feed]).add(LANDED_AT, TimestampType())


def bronze_to_raw(bronze_df: DataFrame, feed: str) -> DataFrame:
    """Convert bronze rows to the archive format: the feed's columns as strings, plus a landing timestamp.

    A missing landing timestamp falls back to the source file's modification time.
    """
    dtypes = dict(bronze_df.dtypes)
    string_casts = {
        column: F.col(column).cast("string")
        for column in FEEDS[feed]
        if dtypes[column] != "string"
    }
    landed_at = F.col(LANDED_AT)
    if dtypes[LANDED_AT] != "timestamp":
        string_casts[LANDED_AT] = F.substring_index(landed_at.cast("string"), ".", 1)
        landed_at = to_instant(LANDED_AT)
    if SOURCE_METADATA in dtypes:
        landed_at = F.coalesce(
            landed_at, F.col(SOURCE_METADATA)["file_modification_time"]
        )
    return bronze_df.withColumns(string_casts).withColumn(LANDED_AT, landed_at)


def read_raw(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Read all archived records of a feed."""
    return spark.read.schema(raw_schema(feed)).parquet(
        f"{escape_glob(archive)}/raw_{feed}.parquet"
    )


def stream_raw(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Read the archived records of a feed as a stream."""
    # The file stream source rejects a path to a single file, but accepts a glob matching a file or a folder.
    pattern = f"{escape_glob(archive)}/{{raw_{feed}.parquet}}"
    return file_stream(spark, raw_schema(feed), FILES_PER_BATCH).parquet(pattern)


@dataclass(frozen=True)
class LoadRun:
    """A single load in an archive replay. A ``None`` bound leaves that side of its landing window unbounded."""

    number: int
    time: datetime
    landed_from: datetime | None
    landed_before: datetime | None

    def so_far(self, landed_at_col: str = LANDED_AT) -> Column:
        """Return a predicate matching all rows that landed before this run's cutoff."""
        return (
            F.col(landed_at_col) < F.lit(self.landed_before)
            if self.landed_before
            else F.lit(True)
        )

    def new(self, landed_at_col: str = LANDED_AT) -> Column:
        """Return a predicate matching the rows that landed within this run's window."""
        since_previous_run = (
            F.col(landed_at_col) >= F.lit(self.landed_from)
            if self.landed_from
            else F.lit(True)
        )
        return since_previous_run & self.so_far(landed_at_col)


def schedule_runs(*run_times: str | datetime) -> tuple[LoadRun, ...]:
    """Build load runs from ascending run times. The last run has no cutoff, so every row is loaded."""
    utc_times = [to_utc(time) for time in run_times]
    bounds = [None, *utc_times[:-1], None]
    return tuple(
        LoadRun(index + 1, time, bounds[index], bounds[index + 1])
        for index, time in enumerate(utc_times)
    )


# Default replay schedule: year-end loads for 2017 and 2018, and a final load when the feeds ended.
REPLAY_RUNS = schedule_runs("2018-01-01", "2019-01-01", "2020-07-01")
