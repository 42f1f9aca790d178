"""Review score reports. Reviews apply to whole orders, so scores must not be weighted by line count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.measures import money_or_zero, valid_review_score
from quayside.functions.text import is_not_blank
from quayside.operators.joins import lookup
from quayside.plans.mart import Mart
from quayside.plans.orders import get_enriched_orders
from quayside.reports.star import order_scores, with_category, with_customer
from quayside.session import materialize

LOW_SCORE = 2


def star_review_scores(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate average score, low-score count and comment count by review month and customer state."""
    mart = Mart.open(spark, location)
    reviews = mart.gold("fct_order_reviews").withColumn(
        "said", is_not_blank("review_comment_message")
    )
    return (
        with_customer(reviews, mart, "state")
        .groupBy(
            F.year("sk_date").alias("year"), F.month("sk_date").alias("month"), "state"
        )
        .agg(
            F.count("*").alias("reviews"),
            F.count(valid_review_score()).alias("rated"),
            F.count_if(valid_review_score() <= LOW_SCORE).alias("low_scores"),
            F.avg(valid_review_score()).alias("avg_score"),
            F.count_if("said").alias("commented"),
        )
    )


def category_review_scores(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate review scores by product category, counting each order once per category."""
    mart = Mart.open(spark, location)
    lines = with_category(
        mart.gold("fct_order_items").filter(F.col("order_id").isNotNull()), mart
    )
    return (
        lookup(
            lines.select("order_id", "category").distinct(),
            order_scores(mart),
            "order_id",
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.count("order_score").alias("rated_orders"),
            F.count_if(F.col("order_score") <= LOW_SCORE).alias("low_orders"),
            F.avg("order_score").alias("avg_score"),
        )
    )


def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Report sales, customers, late deliveries and ratings per seller. An order counts fully for each of its sellers."""
    mart = Mart.open(spark, location)
    lines = mart.gold("fct_order_items").filter(F.col("sk_seller").isNotNull())
    sales = lines.groupBy("sk_seller", "order_id", "sk_customer").agg(
        F.count("*").alias("lines"), F.sum("price").alias("revenue")
    )
    sales = materialize(sales, "seller-orders")
    sales_metrics = sales.groupBy("sk_seller").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("sk_customer").alias("customers"),
    )
    orders = sales.select("sk_seller", "order_id").dropna().distinct()
    orders = lookup(
        orders, get_enriched_orders(mart).select("order_id", "is_late"), "order_id"
    )
    service_metrics = (
        lookup(orders, order_scores(mart), "order_id")
        .groupBy("sk_seller")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_late").alias("late_orders"),
            F.avg(F.col("is_late").cast("double")).alias("late_rate"),
            F.avg("order_score").alias("avg_score"),
        )
    )
    sellers = mart.gold("dim_seller").filter(F.col("seller_id").isNotNull())
    seller_metrics = sellers.join(sales_metrics, "sk_seller", "left").join(
        service_metrics, "sk_seller", "left"
    )
    count_columns = ["orders", "customers", "late_orders"]
    scorecard = seller_metrics.fillna(0, ["lines", *count_columns]).withColumn(
        "revenue", money_or_zero("revenue")
    )
    return scorecard.select(
        "seller_id",
        "seller_state",
        "lines",
        "revenue",
        *count_columns,
        "late_rate",
        "avg_score",
    )
