"""Order-grain models: exactly one row per order, even if the order or its customer was exported repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import seconds_between, utc_day
from quayside.operators.dedup import first_per_key, nulls_last_sort_key
from quayside.operators.joins import lookup
from quayside.plans.dimensions import ADDRESS, CUSTOMER_ADDRESS
from quayside.plans.mart import Mart
from quayside.plans.silver import ORDER_STATUSES, ORDER_TIMES
from quayside.sources.feeds import LANDED_AT

ABANDONED_STATUSES = ("canceled", "unavailable")

# Sort keys for picking the latest record. Ties on landing time are broken by the most advanced status, then by the
# greatest values, so the result is deterministic regardless of input row order.
RECENCY_ORDER = (
    LANDED_AT,
    f"find_in_set(order_status, '{','.join(ORDER_STATUSES)}')",
    "customer_id",
    *ORDER_TIMES,
)


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest record for each order."""
    return first_per_key(
        orders, ["order_id"], [F.expr(sort_key).desc() for sort_key in RECENCY_ORDER]
    )


def with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the unique ID and address from each order's latest customer record, plus a ``customer_rows`` count."""
    source_cols = ("customer_unique_id", *CUSTOMER_ADDRESS)
    output_cols = ("customer_unique_id", *ADDRESS)
    record = F.struct(
        *(F.col(column).alias(name) for column, name in zip(source_cols, output_cols))
    )
    latest_first = F.struct(
        -F.unix_micros(LANDED_AT), nulls_last_sort_key(*source_cols)
    )
    buyers = customers.groupBy("customer_id").agg(
        F.min_by(record, latest_first).alias("buyer"),
        F.count("*").alias("customer_rows"),
    )
    buyers = buyers.select("customer_id", "buyer.*", "customer_rows")
    return lookup(orders, buyers, "customer_id").fillna(0, "customer_rows")


def with_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Add the durations between order milestones and the delivery delay."""
    purchased_at, approved_at, shipped_at, delivered_at, estimated_delivery = (
        ORDER_TIMES
    )
    durations = {
        "approval_seconds": seconds_between(purchased_at, approved_at),
        "handling_seconds": seconds_between(approved_at, shipped_at),
        "transit_seconds": seconds_between(shipped_at, delivered_at),
        "total_seconds": seconds_between(purchased_at, delivered_at),
    }
    days_late = F.datediff(utc_day(delivered_at), utc_day(estimated_delivery))
    return orders.withColumns(
        {
            "purchase_date": utc_day(purchased_at),
            **durations,
            "days_late": days_late,
            "is_late": days_late > 0,
            "out_of_order": F.least(*durations.values(), F.lit(0)) < 0,
        }
    )


def get_enriched_orders(mart: Mart) -> DataFrame:
    """Return each order's latest record with buyer, address and fulfilment times. Spark prunes unused columns."""
    latest = get_latest_orders(mart.silver("orders")).withColumn(
        "purchased_at", F.col("order_purchase_timestamp")
    )
    return with_fulfilment_times(with_buyer(latest, mart.silver("customers")))


def get_valid_orders(mart: Mart) -> DataFrame:
    """Return the enriched orders that have a purchase time and are not canceled or unavailable."""
    is_abandoned = F.col("order_status").isin(*ABANDONED_STATUSES)
    return get_enriched_orders(mart).filter(
        F.col("purchased_at").isNotNull() & ~is_abandoned
    )
