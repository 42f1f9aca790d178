"""Repair and replay quarantined rows that failed validation only because of formatting errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.expectations import passes
from quayside.operators.joins import union_all
from quayside.plans.catalog import kept_current
from quayside.plans.mart import raw_feed_reader
from quayside.plans.silver import REJECTED_COLUMN, SILVER_SPECS
from quayside.plans.warehouse import Warehouse
from quayside.session import run_in_parallel
from quayside.streaming.silver import VALIDATED_FEEDS

# SQL expressions, by feed and column, that normalize raw text without changing its meaning.
REPAIRS = {
    "orders": {
        "order_status": r"regexp_replace(lower(trim(order_status)), r'^cancelled\z', 'canceled')"
    },
    "customers": {
        "customer_zip_code_prefix": r"regexp_replace(trim(customer_zip_code_prefix), r'-\d{3}\z', '')"
    },
    "order_items": {
        "price": r"regexp_replace(regexp_replace(trim(price), r'^R\$', ''), r',(?=\d\d\z)', '.')"
    },
}


def apply_repairs(quarantined: DataFrame, feed: str) -> DataFrame:
    """Apply the feed's repair expressions to quarantined rows so they can be reprocessed."""
    return quarantined.withColumns(
        {column: F.expr(repair) for column, repair in REPAIRS.get(feed, {}).items()}
    )


def replay_quarantine(
    warehouse: Warehouse, feeds: Sequence[str] = VALIDATED_FEEDS
) -> dict[str, list[int]]:
    """Move quarantined rows that pass validation after repair to silver, leaving the rest unchanged.

    Returns the ids of the new silver batches by feed. This operation is idempotent.
    """
    with kept_current(warehouse, "silver", "quarantine"):
        return run_in_parallel(
            warehouse.spark, lambda feed: _replay_feed(warehouse, feed), feeds
        )


def _replay_feed(warehouse: Warehouse, feed: str) -> list[int]:
    """Replay one feed, writing silver first with a checkpoint so an interrupted run can resume quarantine cleanup."""
    silver = warehouse.silver(feed)
    quarantine = warehouse.quarantine(feed)
    spec = SILVER_SPECS[feed]

    def read_repaired(last_batch_id: int) -> DataFrame:
        quarantined = quarantine.read(batches=range(last_batch_id + 1))
        return spec.typed(
            apply_repairs(quarantined.withColumn(REJECTED_COLUMN, F.struct("*")), feed)
        )

    def remove_replayed(last_batch_id: int) -> None:
        quarantine.revise(
            read_repaired(last_batch_id)
            .filter(~passes(spec.rules))
            .select(f"{REJECTED_COLUMN}.*"),
            last_batch_id,
        )

    generation, last_batch_id = silver.notes().get("replayed", (None, None))
    if generation == quarantine.generation():
        remove_replayed(last_batch_id)
    last_batch_id = quarantine.next_batch() - 1
    if (
        last_batch_id < 0
        or (
            valid_rows := read_repaired(last_batch_id).filter(passes(spec.rules))
        ).isEmpty()
    ):
        return []
    batch_id = silver.next_batch()
    silver.append(
        valid_rows.drop(REJECTED_COLUMN, "failed_rules"),
        batch_id,
        replayed=[quarantine.generation(), last_batch_id],
    )
    remove_replayed(last_batch_id)
    return [batch_id]


def quarantine_repair_yield(spark: SparkSession, location: str) -> DataFrame:
    """Count rejected rows, and how many would pass after repair, per feed and set of failed rules."""
    read_raw = raw_feed_reader(spark, location)

    def repair_and_validate(feed: str) -> DataFrame:
        spec = SILVER_SPECS[feed]
        rejected = (
            spec.checked(read_raw(feed))
            .filter(~passes(spec.rules))
            .select(f"{REJECTED_COLUMN}.*")
        )
        repaired = spec.typed(apply_repairs(rejected, feed))
        return repaired.select(
            F.lit(feed).alias("feed"),
            "failed_rules",
            passes(spec.rules).alias("passes"),
        )

    return (
        union_all(map(repair_and_validate, VALIDATED_FEEDS))
        .groupBy("feed", "failed_rules")
        .agg(
            F.count("*").alias("dropped_rows"),
            F.count_if("passes").alias("repairable_rows"),
        )
    )
