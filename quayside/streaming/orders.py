"""Tables updated incrementally from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.times import utc_day, utc_midnight
from quayside.operators.combine import keep_first_by, sum_columns
from quayside.plans.orders import RECENCY_ORDER
from quayside.plans.silver import SILVER_SPECS
from quayside.sources.feeds import LANDED_AT, stream_raw
from quayside.sources.tables import AppendTable, KeyedTable
from quayside.streaming.runner import process_available_batches

LATENESS_THRESHOLD_DAYS = 45
DAILY_COUNTS_KEY = ("purchase_date", "order_status")
DAILY_COUNTS_SCHEMA = "purchase_date date, order_status string, order_rows bigint, orders bigint, late_rows bigint"


def upsert_orders(orders: DataFrame, target: KeyedTable) -> None:
    """Upsert a stream of silver orders, keeping one row per order. An older export never overwrites a newer one."""
    keep_latest = keep_first_by(*(f"{sort_key} DESC" for sort_key in RECENCY_ORDER))
    process_available_batches(
        orders,
        target,
        lambda batch, batch_id: target.merge(batch, keep_latest, batch_id),
    )


def count_daily_orders(
    orders: DataFrame,
    counts: KeyedTable,
    late_orders: AppendTable,
    late_after_days: int = LATENESS_THRESHOLD_DAYS,
) -> None:
    """Maintain counts per purchase date and status, and route late-arriving rows to ``late_orders``.

    Lateness depends only on each row's purchase date and landing time. With a watermark, one purchase
    dated far in the future would close every other day. For exact distinct counts, the orders seen on
    each day are stored alongside the counts; a batch reads only the date range of its on-time rows.
    """
    seen_orders = AppendTable(counts.progress / "seen")
    dedup_keys = [*DAILY_COUNTS_KEY, "order_id"]
    deadline = utc_midnight(F.date_add("purchase_date", 1 + late_after_days))
    is_late = F.col(LANDED_AT) > deadline

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        late_orders.append(batch.filter(is_late), batch_id)
        on_time_orders = batch.filter(~is_late).select(*dedup_keys)
        new_orders = on_time_orders.distinct()
        if seen_orders.batches():
            date_range = on_time_orders.agg(
                F.min("purchase_date"), F.max("purchase_date")
            ).first()
            new_orders = new_orders.join(
                seen_orders.read().filter(F.col("purchase_date").between(*date_range)),
                dedup_keys,
                "anti",
            )
        seen_orders.append(new_orders, batch_id)

        row_deltas = batch.select(
            *DAILY_COUNTS_KEY,
            (~is_late).cast("long"),
            F.lit(0).cast("long"),
            is_late.cast("long"),
        )
        order_deltas = seen_orders.read(batches=[batch_id]).selectExpr(
            *DAILY_COUNTS_KEY, "0L", "1L", "0L"
        )
        deltas = row_deltas.union(order_deltas).toDF(
            *DAILY_COUNTS_KEY, "order_rows", "orders", "late_rows"
        )
        counts.merge(deltas, sum_columns(), batch_id)

    dated_orders = orders.withColumn(
        "purchase_date", utc_day("order_purchase_timestamp")
    )
    process_available_batches(
        dated_orders.filter(F.col("purchase_date").isNotNull()),
        counts,
        count_batch,
        reread=True,
    )


def stream_daily_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Stream archived orders and count on-time rows, distinct orders and late rows per purchase date and status."""
    counts = KeyedTable.scratch(spark, "daily-orders", DAILY_COUNTS_KEY)
    orders = SILVER_SPECS["orders"].clean(stream_raw(spark, archive, "orders"))
    count_daily_orders(orders, counts, AppendTable.scratch(spark, "late-orders"))
    return counts.read(if_absent=StructType.fromDDL(DAILY_COUNTS_SCHEMA))
