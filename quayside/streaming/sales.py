"""Running totals updated incrementally from the order line and payment streams.

The totals are additive, so the target table is the only state: each batch is aggregated and merged
into it under its batch ID. Every row is counted exactly once, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.measures import MONEY_TOTAL, money_or_zero, total
from quayside.functions.times import utc_day, utc_midnight
from quayside.operators.combine import sum_columns
from quayside.operators.frequent import DEFAULT_NUM_COUNTERS, build_frequency_sketch
from quayside.operators.joins import lookup, union_all
from quayside.plans.dimensions import product_categories
from quayside.plans.mart import Mart
from quayside.plans.silver import SILVER_SPECS
from quayside.session import materialize
from quayside.sources.feeds import LANDED_AT, stream_raw
from quayside.sources.tables import KeyedTable, VersionedTable
from quayside.streaming.runner import process_available_batches

WINDOW_WEEKS = 4
CATEGORY_REVENUE_SCHEMA = (
    f"window_start timestamp, category string, lines bigint, revenue {MONEY_TOTAL}"
)
BALANCE_SCHEMA = f"order_id string, lines bigint, payments bigint, billed {MONEY_TOTAL}, paid {MONEY_TOTAL}"
SUMMARY_SCHEMA = "column_name string, total_rows bigint, counters array<struct<weight: bigint, value: string>>"

BALANCE_MERGE_STRATEGY = sum_columns(
    balance=f"CAST(billed - paid AS {MONEY_TOTAL})",
    status="""CASE
        WHEN lines = 0 THEN 'no_lines'
        WHEN payments = 0 THEN 'unpaid'
        WHEN billed = paid THEN 'settled'
        WHEN billed > paid THEN 'underpaid'
        ELSE 'overpaid'
    END""",
)


def track_category_revenue(
    lines: DataFrame,
    dim_product: DataFrame,
    totals: KeyedTable,
    window_weeks: int = WINDOW_WEEKS,
) -> None:
    """Maintain line counts and revenue per category over sliding windows that start every Monday."""
    categories = materialize(
        product_categories(dim_product).select("product_id", "category"), "categories"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        weekly = batch.groupBy("product_id", "monday").agg(
            F.count("*").alias("lines"), total("price").alias("revenue")
        )
        window_starts = F.array(
            *(
                utc_midnight(F.date_sub("monday", 7 * week_offset))
                for week_offset in range(window_weeks)
            )
        )
        windowed = lookup(weekly, categories, "product_id").withColumn(
            "window_start", F.explode(window_starts)
        )
        totals.merge(
            windowed.select("window_start", "category", "lines", "revenue"),
            sum_columns(),
            batch_id,
        )

    process_available_batches(
        lines.select(
            "product_id", "price", F.trunc(utc_day(LANDED_AT), "week").alias("monday")
        ),
        totals,
        merge_batch,
    )


def stream_category_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Stream archived order lines and return revenue per category in four-week sliding windows of landing time."""
    totals = KeyedTable.scratch(spark, "category-revenue", ["window_start", "category"])
    lines = SILVER_SPECS["order_items"].clean(stream_raw(spark, archive, "order_items"))
    track_category_revenue(
        lines, Mart.of_archive(spark, archive).gold("dim_product"), totals
    )
    return totals.read(if_absent=StructType.fromDDL(CATEGORY_REVENUE_SCHEMA))


def track_order_balances(
    lines: DataFrame, payments: DataFrame, balances: KeyedTable
) -> None:
    """Maintain billed and paid totals per order, whether its lines or its payments arrive first."""
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    zero_amount = money_or_zero(F.lit(0))
    billed = money_or_zero(F.col("price") + money_or_zero("freight_value"))
    entries = lines.select("order_id", one, zero, billed, zero_amount).union(
        payments.select(
            "order_id", zero, one, zero_amount, money_or_zero("payment_value")
        )
    )
    entries = entries.toDF("order_id", "lines", "payments", "billed", "paid").filter(
        F.col("order_id").isNotNull()
    )
    process_available_batches(
        entries,
        balances,
        lambda batch, batch_id: balances.merge(batch, BALANCE_MERGE_STRATEGY, batch_id),
    )


def stream_order_balance(spark: SparkSession, archive: str) -> DataFrame:
    """Stream archived lines and payments and return each order's billed and paid totals, balance and status."""
    balances = KeyedTable.scratch(spark, "order-balances", ["order_id"])
    lines, payments = (
        SILVER_SPECS[feed].clean(stream_raw(spark, archive, feed))
        for feed in ("order_items", "order_payments")
    )
    track_order_balances(lines, payments, balances)
    return balances.read(
        if_absent=StructType.fromDDL(
            f"{BALANCE_SCHEMA}, balance {MONEY_TOTAL}, status string"
        )
    )


def track_frequent_values(
    stream: DataFrame,
    sketches: VersionedTable,
    num_counters: int = DEFAULT_NUM_COUNTERS,
) -> None:
    """Maintain a bounded-size frequency sketch for each string column of a stream."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if sketches.has_applied(batch_id):
            return
        stored_sketches = sketches.read(if_absent=StructType.fromDDL(SUMMARY_SCHEMA))
        previous_counts = dict(
            stored_sketches.select("column_name", "total_rows").collect()
        )
        batch_counts = batch.agg(*(F.count(column) for column in batch.columns)).first()

        def update_sketch(column: str, num_new_rows: int) -> DataFrame:
            new_values = batch.select(
                F.lit(1).cast("long").alias("weight"), F.col(column).alias("value")
            ).dropna()
            stored_counters = stored_sketches.filter(
                F.col("column_name") == column
            ).select(F.inline("counters"))
            total_rows = F.lit(previous_counts.get(column, 0) + num_new_rows).cast(
                "long"
            )
            merged = build_frequency_sketch(
                new_values.unionByName(stored_counters), num_counters
            )
            return merged.select(
                F.lit(column).alias("column_name"),
                total_rows.alias("total_rows"),
                "counters",
            )

        sketches.replace(
            union_all(map(update_sketch, batch.columns, batch_counts)), batch_id
        )

    process_available_batches(stream, sketches, merge_batch, reread=True)


def find_heavy_hitters(
    sketches: VersionedTable, share: float, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return values making up at least ``share`` of their column's rows, plus any within the sketch's error bound."""
    estimates = sketches.read(if_absent=StructType.fromDDL(SUMMARY_SCHEMA)).select(
        "*", F.inline("counters")
    )
    heavy_hitters = estimates.filter(
        F.col("weight") >= F.col("total_rows") * (share - 1 / num_counters)
    )
    return heavy_hitters.select(
        "column_name", "value", F.col("weight").alias("estimated_rows"), "total_rows"
    )


def approx_heavy_hitters(
    spark: SparkSession, archive: str, share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent sellers and products in the raw order line stream."""
    sketches = VersionedTable.scratch(spark, "frequent-values")
    track_frequent_values(
        stream_raw(spark, archive, "order_items").select("seller_id", "product_id"),
        sketches,
    )
    return find_heavy_hitters(sketches, share)
