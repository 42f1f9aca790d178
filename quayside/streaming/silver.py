"""Bronze to silver: cast and validate each new row once, and record row counts for reconciliation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators.expectations import rule_counters
from quayside.operators.joins import union_all
from quayside.plans.catalog import kept_current
from quayside.plans.silver import REJECTED_COLUMN, SILVER_SPECS, SilverSpec
from quayside.plans.warehouse import Warehouse
from quayside.session import run_in_parallel, create_small_df
from quayside.sources.feeds import FEEDS, LANDED_AT, raw_schema, stream_raw
from quayside.sources.tables import table_writer
from quayside.streaming.runner import process_available_batches

VALIDATED_FEEDS = tuple(feed for feed, spec in SILVER_SPECS.items() if spec.rules)
METRICS_SCHEMA = "batch_id bigint, feed string, rule_name string, action string, passed_rows bigint, failed_rows bigint"


class RowCounts(NamedTuple):
    """Row counts for one incremental run of a feed."""

    rows_read: int = 0
    rows_written: int = 0
    rows_dropped: int = 0
    rows_warned: int = 0


def stream_to_silver(
    warehouse: Warehouse,
    feed: str,
    raw: DataFrame | None = None,
    spec: SilverSpec | None = None,
) -> RowCounts:
    """Stream a feed's available raw rows, by default its new bronze batches, into its silver table.

    Rejected rows go to the feed's quarantine table with their raw text and failure reasons, and
    per-rule counts go to its metrics table. The silver batch is committed last, so if a run is
    interrupted at any point, the next completes all three writes. ``spec`` overrides the feed's
    default rules.

    Progress through bronze is tracked by batch ID rather than by file, so bronze can be compacted
    or repaired between runs.
    """
    silver, totals = warehouse.silver(feed), Counter()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = silver.notes()
        if batch_id > metadata.get("stream_batch", -1):
            offsets = {"stream_batch": batch_id}
            if raw is None:
                if metadata and "bronze_batch" not in metadata:
                    raise RuntimeError(
                        f"Silver {feed} does not say how far it has read bronze. Rebuild it once."
                    )
                last_processed = metadata.get("bronze_batch", -1)
                last_available = max(row.batch for row in batch.collect())
                if last_available <= last_processed:
                    return
                offsets["bronze_batch"] = last_available
                stream_warehouse = Warehouse(batch.sparkSession, warehouse.root.path)
                batch = stream_warehouse.read_bronze(
                    feed, range(last_processed + 1, last_available + 1)
                )
            metadata = _write_batch(
                warehouse, feed, spec or SILVER_SPECS[feed], batch, offsets
            )
        totals.update({name: metadata[name] for name in RowCounts._fields})

    process_available_batches(
        warehouse.bronze(feed).arrivals() if raw is None else raw, silver, process_batch
    )
    return RowCounts(**totals)


def _write_batch(
    warehouse: Warehouse, feed: str, spec: SilverSpec, batch: DataFrame, offsets: dict
) -> dict[str, int]:
    """Cast a batch, collect its metrics and split it into valid and rejected rows, all in a single pass."""
    silver = warehouse.silver(feed)
    spark = batch.sparkSession
    batch_id = offsets["stream_batch"]
    staging_dir = silver.folder.staging()
    observation = Observation()
    validated = spec.checked(batch) if spec.rules else spec.typed(batch)
    validated = validated.observe(observation, *rule_counters(spec.rules))
    if not spec.rules:
        table_writer(validated).parquet(staging_dir.path)
        silver.commit(
            staging_dir,
            validated.schema,
            silver.next_batch(),
            **offsets,
            **observation.get,
        )
        return observation.get

    # Concurrent writers avoid a per-task sort by partition. This only affects the stream's own session.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 3)
    table_writer(validated.withColumn("_kept", F.isnull(REJECTED_COLUMN))).partitionBy(
        "_kept"
    ).parquet(staging_dir.path)
    counts = observation.get
    warehouse.rule_metrics(feed).append(
        _build_rule_metrics(spark, feed, spec, batch_id, counts), batch_id
    )
    if counts["rows_dropped"]:
        rejected = spark.read.schema(validated.schema).parquet(
            (staging_dir / "_kept=false").pattern
        )
        warehouse.quarantine(feed).append(
            rejected.select(f"{REJECTED_COLUMN}.*"), batch_id
        )
    silver.commit(
        staging_dir / "_kept=true",
        validated.drop(REJECTED_COLUMN).schema,
        silver.next_batch(),
        **offsets,
        **counts,
    )
    return counts


def _build_rule_metrics(
    spark: SparkSession, feed: str, spec: SilverSpec, batch_id: int | None, counts: dict
) -> DataFrame:
    failures = {rule: counts.get(f"failed_{rule.name}", 0) for rule in spec.rules}
    rows_read = counts.get("rows_read", 0)
    rows = [
        (batch_id, feed, rule.name, rule.action, rows_read - failed, failed)
        for rule, failed in failures.items()
    ]
    return create_small_df(spark, rows, METRICS_SCHEMA).coalesce(1)


def refresh_silver(
    warehouse: Warehouse,
    feeds: Sequence[str] = tuple(FEEDS),
    specs: Mapping[str, SilverSpec] = SILVER_SPECS,
) -> dict[str, RowCounts]:
    """Run the silver job: process the new bronze rows of all feeds in parallel."""
    with kept_current(warehouse, "silver", "quarantine"):
        return run_in_parallel(
            warehouse.spark,
            lambda feed: stream_to_silver(warehouse, feed, spec=specs[feed]),
            feeds,
        )


def rebuild_silver(
    warehouse: Warehouse,
    feed: str,
    spec: SilverSpec | None = None,
    raw: DataFrame | None = None,
) -> None:
    """Revalidate all of a feed's bronze rows, or ``raw`` if given. Use this after the feed's rules change.

    The rule metrics, the quarantine table and finally the silver table are each replaced atomically.
    The next run reads only rows added to bronze afterwards. Rows repaired by a replay are quarantined again.
    """
    spec = spec or SILVER_SPECS[feed]
    next_bronze_batch = warehouse.bronze(feed).next_batch()
    silver = warehouse.silver(feed)
    quarantine = warehouse.quarantine(feed)
    metrics = warehouse.rule_metrics(feed)
    if not silver.batches():
        stream_to_silver(warehouse, feed, spec=spec)
    raw = warehouse.read_bronze(feed, range(next_bronze_batch)) if raw is None else raw
    # An interrupted run may have written metrics and rejected rows for a batch never committed to silver.
    last_batch_id = max(
        silver.notes().get("stream_batch", -1), metrics.next_batch() - 1
    )
    counts = spec.typed(raw).agg(*rule_counters(spec.rules)).first().asDict()
    with kept_current(warehouse, "silver", "quarantine"):
        metrics.revise(
            _build_rule_metrics(warehouse.spark, feed, spec, last_batch_id, counts),
            last_batch_id,
        )
        if spec.rules or quarantine.batches():
            quarantine.revise(
                spec.checked(raw)
                .filter(F.col(REJECTED_COLUMN).isNotNull())
                .select(f"{REJECTED_COLUMN}.*"),
                last_batch_id,
            )
        silver.revise(spec.clean(raw), bronze_batch=next_bronze_batch - 1)


def rule_totals(warehouse: Warehouse) -> DataFrame:
    """Return the passed and failed row counts for each silver rule, summed over all batches."""
    zero_metrics = [
        _build_rule_metrics(warehouse.spark, feed, SILVER_SPECS[feed], None, {})
        for feed in VALIDATED_FEEDS
    ]
    stored_metrics = [
        warehouse.rule_metrics(feed).read(at_least=zero_metrics[0].schema)
        for feed in VALIDATED_FEEDS
    ]
    return (
        union_all(zero_metrics + stored_metrics)
        .groupBy("feed", "rule_name", "action")
        .agg(
            F.sum("passed_rows").alias("passed_rows"),
            F.sum("failed_rows").alias("failed_rows"),
        )
    )


def quarantined(warehouse: Warehouse) -> DataFrame:
    """Return the feed, record ID, failed rules and landing time of every quarantined row."""
    return union_all(
        warehouse.quarantine(feed)
        .read(at_least=raw_schema(feed).add("failed_rules", "string"))
        .select(
            F.lit(feed).alias("feed"),
            F.col(FEEDS[feed][0]).alias("record_id"),
            "failed_rules",
            LANDED_AT,
        )
        for feed in VALIDATED_FEEDS
    )


def stream_archive_to_silver(
    spark: SparkSession, archive: str, feeds: Sequence[str]
) -> Warehouse:
    """Stream archived feeds into the silver layer of a new warehouse in scratch space."""
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda feed: stream_to_silver(
            warehouse, feed, stream_raw(spark, archive, feed)
        ),
        feeds,
    )
    return warehouse


def _build_silver_table(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    return stream_archive_to_silver(spark, archive, [feed]).read_silver(feed)


def silver_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Return orders with parsed timestamps, excluding those with a missing ID or an unknown status."""
    return _build_silver_table(spark, archive, "orders")


def silver_products(spark: SparkSession, archive: str) -> DataFrame:
    """Return typed products, excluding those with invalid measurements. A missing category is only a warning."""
    return _build_silver_table(spark, archive, "products")


def silver_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Return customer records that have an ID and a valid zip prefix."""
    return _build_silver_table(spark, archive, "customers")


def silver_order_items(spark: SparkSession, archive: str) -> DataFrame:
    """Return order lines that have a positive price, with monetary values cast to decimals."""
    return _build_silver_table(spark, archive, "order_items")


def silver_order_payments(spark: SparkSession, archive: str) -> DataFrame:
    """Return all payments with typed columns."""
    return _build_silver_table(spark, archive, "order_payments")


def silver_order_reviews(spark: SparkSession, archive: str) -> DataFrame:
    """Return all reviews with numeric scores and unmodified comments."""
    return _build_silver_table(spark, archive, "order_reviews")


def silver_geolocation(spark: SparkSession, archive: str) -> DataFrame:
    """Return all geocoded addresses with numeric coordinates."""
    return _build_silver_table(spark, archive, "geolocation")


def silver_category_translation(spark: SparkSession, archive: str) -> DataFrame:
    """Return the category translations unchanged."""
    return _build_silver_table(spark, archive, "category_translation")


def expectation_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feeds that have rules into silver, and return each rule's pass and fail counts."""
    return rule_totals(stream_archive_to_silver(spark, archive, VALIDATED_FEEDS))


def quarantine_dropped_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feeds that have rules into silver, and list the quarantined rows with their failed rules."""
    return quarantined(stream_archive_to_silver(spark, archive, VALIDATED_FEEDS))
