"""Order lifecycle reports, from purchase to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.measures import total, valid_review_score
from quayside.functions.times import utc_day
from quayside.operators.joins import union_all
from quayside.plans.dimensions import ADDRESS
from quayside.plans.mart import Mart
from quayside.plans.orders import get_enriched_orders, get_valid_orders

DELIVERY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Accuracy for percentile_approx: the rank error is at most the order count divided by this value.
QUANTILE_ACCURACY = 2_000


def identity_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Build a bridge table from each current order to its customer and delivery address, without join fan-out."""
    return get_enriched_orders(Mart.open(spark, location)).select(
        "order_id",
        "order_status",
        "purchased_at",
        "customer_id",
        "customer_unique_id",
        *ADDRESS,
        "customer_rows",
    )


def order_fulfilment(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's seconds between purchase, approval, carrier handover and delivery, and its days late."""
    return get_enriched_orders(Mart.open(spark, location)).select(
        "order_id",
        "order_status",
        "purchase_date",
        *(f"{stage}_seconds" for stage in ("approval", "handling", "transit", "total")),
        "days_late",
        "is_late",
        "out_of_order",
    )


def order_drill_across(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate line, payment and review metrics into one row per order.

    The three fact tables are unioned and then aggregated, because joining them would cause fan-out.
    """
    mart = Mart.open(spark, location).sharing_order_keys()
    facts = [
        mart.gold("fct_order_items").selectExpr(
            "order_id", "1 AS line", "price", "freight_value"
        ),
        mart.gold("fct_order_payments").selectExpr(
            "order_id", "1 AS payment", "payment_value", "payment_type"
        ),
        mart.gold("fct_order_reviews").selectExpr(
            "order_id", "1 AS review", "review_score"
        ),
    ]
    payment_types = F.array_join(F.sort_array(F.collect_set("payment_type")), ",")
    return (
        union_all(facts, allow_missing=True)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("line").alias("lines"),
            F.count("payment").alias("payments"),
            F.count("review").alias("reviews"),
            total("price").alias("revenue"),
            total("freight_value").alias("freight"),
            total("payment_value").alias("paid"),
            F.when(F.count("payment_type") > 0, payment_types).alias("payment_types"),
            F.avg(valid_review_score()).alias("avg_score"),
        )
    )


def open_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Count opened, closed and undelivered orders per calendar day and customer state.

    Each order emits one open event and at most one close event, however long it stays open. The backlog
    is their running sum. Events that predate the calendar are clamped to the day before it starts.
    """
    mart = Mart.open(spark, location)
    first_day, last_day = (
        mart.gold("dim_date").agg(F.min("date_day"), F.max("date_day")).first()
    )
    day_before_start = F.date_sub(F.lit(first_day), 1)
    delivery_date = utc_day("order_delivered_customer_date")
    close_date = F.when(
        delivery_date.isNotNull(),
        F.greatest(delivery_date, "purchase_date", day_before_start),
    )
    events = get_valid_orders(mart).select(
        "state",
        F.posexplode(
            F.array(F.greatest("purchase_date", day_before_start), close_date)
        ).alias("closes", "date_day"),
    )
    daily_counts = events.groupBy("state", "date_day").agg(
        F.sum(1 - F.col("closes")).alias("opened"), F.sum("closes").alias("closed")
    )

    # Each state's map has at most one entry per calendar day. Days without events are filled with zeros.
    day_entry = F.when(
        F.col("date_day") <= last_day,
        F.struct("date_day", F.struct("opened", "closed")),
    )
    by_state = daily_counts.groupBy("state").agg(
        F.map_from_entries(F.collect_list(day_entry)).alias("events")
    )
    days = by_state.withColumn(
        "date_day", F.explode(F.sequence(day_before_start, F.lit(last_day)))
    ).selectExpr(
        "date_day",
        "state",
        *(
            f"coalesce(events[date_day].{name}, 0) AS {name}"
            for name in ("opened", "closed")
        ),
    )
    backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.partitionBy("state").orderBy("date_day")
    )
    return days.withColumn("open_orders", backlog).filter(
        F.col("date_day") >= first_day
    )


def approx_delivery_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p90 and p99 seconds from purchase to delivery, per customer state and year."""
    delivered = get_enriched_orders(Mart.open(spark, location)).filter(
        F.col("total_seconds") >= 0
    )
    quantiles = F.percentile_approx(
        "total_seconds", list(DELIVERY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return delivered.groupBy("state", F.year("purchase_date").alias("year")).agg(
        F.count("*").alias("orders"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(DELIVERY_QUANTILES)
        ),
    )
