"""Purchase-time prediction of whether an order will arrive after its estimated delivery date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import utc_day
from quayside.models.fitting import NUM_HASH_FEATURES, TRAINING_CUTOFF, with_probability
from quayside.models.shipments import with_shipment_features
from quayside.operators.joins import lookup
from quayside.plans.mart import Mart
from quayside.plans.orders import get_enriched_orders
from quayside.session import materialize, scratch_path

# An order gets a binary feature for each threshold it exceeds, so every threshold has its own coefficient.
FEATURE_THRESHOLDS = {
    "days": (10, 12, 14, 16, 18, 20, 22, 25, 30),
    "km": (250, 500, 750, 1000, 1250, 1500, 1750, 2000, 2250, 2500, 2750, 3000, 3500),
    "odd_route": (0,),
    "kilograms": (2, 10, 30),
    "lines": (1, 4, 16),
}


def build_order_features(mart: Mart) -> DataFrame:
    """Build features for orders with a known outcome, using only information available at purchase time."""
    promised_days = F.datediff(
        utc_day("order_estimated_delivery_date"), "purchase_date"
    )
    orders = get_enriched_orders(mart).dropna(subset=["purchase_date", "is_late"])
    orders = orders.select(
        "order_id",
        "purchased_at",
        "is_late",
        "zip_code_prefix",
        "state",
        promised_days.alias("days"),
    )
    orders = materialize(orders, "orders")
    order_lines = mart.silver("order_items").select(
        "order_id", "product_id", "seller_id"
    )
    shipments = (
        with_shipment_features(order_lines, orders, mart)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.max("km").alias("km"),
            F.bool_or("odd_route").cast("int").alias("odd_route"),
            F.sum("kilograms").alias("kilograms"),
            # Hash seller IDs first to bound the set size, however many sellers an order has.
            F.collect_set(
                F.pmod(F.xxhash64("seller_id"), F.lit(NUM_HASH_FEATURES)).cast("string")
            ).alias("sellers"),
        )
    )
    threshold_exprs = [
        f"IF({column} > {threshold}, '{column}>{threshold}', NULL)"
        for column in FEATURE_THRESHOLDS
        for threshold in FEATURE_THRESHOLDS[column]
    ]
    order_tokens = F.array_compact(
        F.expr(f"array(concat_ws(':', 'state', state), {', '.join(threshold_exprs)})")
    )
    feature_tokens = F.concat(order_tokens, F.coalesce("sellers", F.array())).alias(
        "traits"
    )
    return lookup(orders, shipments, "order_id").select(
        "order_id", "purchased_at", "is_late", feature_tokens
    )


def late_delivery_model(
    spark: SparkSession,
    location: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the late delivery probability of orders placed at or after ``cutoff``, training on earlier orders.

    The model uses the promised lead time, route and order size, plus one coefficient per seller and state.
    """
    orders = materialize(
        build_order_features(Mart.open(spark, location)), "order-features"
    )
    before_cutoff = F.col("purchased_at") < F.lit(cutoff)
    path = model_path or scratch_path(spark, "late-delivery-model")
    train_df = orders.filter(before_cutoff)
    test_df = orders.filter(~before_cutoff)
    predictions = with_probability(
        test_df, "late_probability", train_df, "is_late", "traits", path
    )
    return predictions.select("order_id", "is_late", "late_probability")
