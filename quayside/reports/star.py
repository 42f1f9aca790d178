"""Star schema joins shared by the reports. None of them fans out fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.measures import valid_review_score
from quayside.operators.ids import pack_ids, packed_id_columns
from quayside.operators.joins import lookup
from quayside.plans.dimensions import product_categories
from quayside.plans.facts import resolve_order_keys, with_order_keys
from quayside.plans.mart import Mart
from quayside.sources.feeds import FEEDS


def _join_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, attributes: tuple
) -> DataFrame:
    """Join a dimension on ``join_key``, packing its key to match if the fact key is packed."""
    return lookup(
        facts,
        pack_ids(
            dimension.select(join_key, *attributes),
            packed_id_columns(facts, [join_key]),
        ),
        join_key,
    )


def with_customer(facts: DataFrame, mart: Mart, *attributes) -> DataFrame:
    """Add columns or expressions from the customer dimension."""
    return _join_dimension(facts, mart.gold("dim_customer"), "sk_customer", attributes)


def with_seller(facts: DataFrame, mart: Mart, *attributes) -> DataFrame:
    """Add columns or expressions from the seller dimension."""
    return _join_dimension(facts, mart.gold("dim_seller"), "sk_seller", attributes)


def with_category(facts: DataFrame, mart: Mart) -> DataFrame:
    """Add ``product_id`` and a single ``category`` per product."""
    return lookup(facts, product_categories(mart.gold("dim_product")), "sk_product")


def get_enriched_order_lines(mart: Mart) -> DataFrame:
    """Return order lines with customer ``state``, product ``category`` and a ``copies`` row weight.

    If the fact table is not stored, both attributes come from the joins that would resolve its keys.
    This shuffles the lines twice instead of four times, and duplicate products cause no fan-out.
    """
    if "fct_order_items" in mart.stored:
        enriched_lines = with_category(
            with_customer(mart.gold("fct_order_items"), mart, "state"), mart
        )
        return enriched_lines.withColumn("copies", F.lit(1))
    parent_tables = (
        mart.silver("orders"),
        mart.silver("customers"),
        mart.gold("dim_date"),
        mart.gold("dim_customer"),
    )
    order_keys = resolve_order_keys(*parent_tables, mart.multiplying, also=["state"])
    products = mart.gold("dim_product").groupBy("product_id")
    products = products.agg(
        F.min("english_category_name").alias("category"), F.count("*").alias("copies")
    )
    lines = with_order_keys(
        mart.silver("order_items").select(*FEEDS["order_items"]),
        order_keys,
        mart.multiplying,
    )
    return lookup(lines, products, "product_id").fillna(1, "copies")


def order_scores(mart: Mart) -> DataFrame:
    """Compute ``order_score``, the average valid review score, for each reviewed order."""
    return (
        mart.gold("fct_order_reviews")
        .groupBy("order_id")
        .agg(F.avg(valid_review_score()).alias("order_score"))
    )
