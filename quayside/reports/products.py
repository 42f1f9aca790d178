"""Product sales rankings and market basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.measures import MONEY_TOTAL, money_or_zero, total
from quayside.operators.centrality import cooccurrence_pagerank
from quayside.operators.cooccurrence import Cooccurrence
from quayside.operators.dedup import top_n_per_key
from quayside.operators.joins import lookup
from quayside.operators.running import running_totals
from quayside.plans.mart import Mart
from quayside.reports.star import with_category

# Cumulative revenue share cutoffs for classes A and B.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def top_products_per_category(
    spark: SparkSession, location: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by revenue for each category and year."""
    mart = Mart.open(spark, location)
    lines = mart.gold("fct_order_items").dropna(subset=["sk_product", "sk_date"])
    yearly_sales = lines.groupBy(F.year("sk_date").alias("year"), "sk_product").agg(
        F.count("*").alias("lines"), total("price").alias("revenue")
    )
    sort_order = [F.desc("revenue"), F.col("product_id")]
    top_products = top_n_per_key(
        with_category(yearly_sales, mart),
        ["year", "category"],
        sort_order,
        count,
        "position",
    )
    return top_products.select(
        "year", "category", "position", "product_id", "lines", "revenue"
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify products by descending revenue: A covers the first 80% of revenue, B the next 15% and C the rest."""
    mart = Mart.open(spark, location)
    sales = (
        mart.gold("fct_order_items")
        .groupBy("sk_product")
        .agg(F.sum("price").alias("revenue"))
    )
    product_keys = (
        mart.gold("dim_product").select("sk_product", "product_id").distinct()
    )
    products = product_keys.join(sales, "sk_product", "left").select(
        "product_id", money_or_zero("revenue").alias("revenue")
    )
    measures = {"position": F.lit(1), "cumulative_revenue": F.col("revenue")}
    ranked, totals = running_totals(
        products, [F.desc("revenue"), F.col("product_id")], measures
    )

    preceding_revenue = F.col("cumulative_revenue") - F.col("revenue")
    total_revenue = totals["cumulative_revenue"]
    abc_class = (
        F.when(preceding_revenue < total_revenue * CLASS_A_SHARE, "A")
        .when(preceding_revenue < total_revenue * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {
            "cumulative_revenue": F.col("cumulative_revenue").cast(MONEY_TOTAL),
            "abc_class": abc_class,
        }
    )


def _product_cooccurrence(spark: SparkSession, location: str) -> Cooccurrence:
    return Cooccurrence(
        Mart.open(spark, location)
        .silver("order_items")
        .select("order_id", "product_id")
    )


def basket_rules(spark: SparkSession, location: str, min_baskets: int = 3) -> DataFrame:
    """Compute association rules for co-purchased product pairs, with confidence and lift in each direction."""
    baskets = _product_cooccurrence(spark, location)
    item_counts = baskets.item_counts()
    pairs = lookup(
        lookup(baskets.pairs(min_baskets), item_counts, "item"),
        item_counts.toDF("other", "other_groups"),
        "other",
    )
    confidence = F.col("shared") / F.col("groups")
    return pairs.select(
        F.col("item").alias("product_id"),
        F.col("other").alias("other_product_id"),
        F.col("shared").alias("baskets"),
        confidence.alias("confidence"),
        (confidence * baskets.group_count() / F.col("other_groups")).alias("lift"),
    )


def product_copurchase_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each product's degree (neighbour count) and PageRank in the co-purchase graph."""
    baskets = _product_cooccurrence(spark, location)
    ranked = baskets.neighbour_counts().join(
        cooccurrence_pagerank(baskets.members), "item"
    )
    return ranked.withColumnRenamed("item", "product_id")
