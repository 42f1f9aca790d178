"""Fact tables. Every lookup is a left join, so unmatched rows are kept with a null key.

Nothing is deduplicated. A duplicate parent fans out its child rows, which the data tests and the
fan-out audit then report. Parents that may have duplicates use the ``multiplying`` join function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import surrogate_key
from quayside.functions.parsing import to_instant
from quayside.functions.times import utc_day
from quayside.operators.ids import pack_ids, unpack_ids, unpack_id
from quayside.operators.joins import (
    HOT_KEY_ROWS,
    LookupJoin,
    broadcast_if_small,
    can_broadcast,
    lookup,
)
from quayside.plans.dimensions import IDS, PERSON_KEY
from quayside.session import materialize
from quayside.sources.feeds import FEEDS

ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_status",
    "sk_customer",
    "sk_product",
    "sk_seller",
    "sk_date",
    "price",
    "freight_value",
)


def with_date_key(df: DataFrame, timestamp: Column, dim_date: DataFrame) -> DataFrame:
    """Add ``sk_date``: the timestamp's UTC date, or null if it is not in ``dim_date``."""
    # Safe to broadcast: dim_date has one row per day, regardless of fact table size.
    date_keys = F.broadcast(dim_date.select(F.col("date_day").alias("sk_date")))
    return df.join(date_keys, utc_day(timestamp) == F.col("sk_date"), "left")


def with_surrogate_key(
    df: DataFrame, source: DataFrame, key_map: DataFrame, join: LookupJoin = lookup
) -> DataFrame:
    """Add a dimension's surrogate key to rows with packed ids, without shuffling them if possible.

    ``key_map`` holds the dimension's natural and surrogate keys. Only the distinct ids of ``source``,
    from which ``df`` is derived, are looked up, and this runs eagerly. Most ids occur once in the
    dimension with their own hash as the surrogate key, which can be computed per row, so ``df`` is
    joined only to the missing or duplicate ids. If the dimension has other surrogate keys or a hot
    key, fall back to joining all of it with ``join``. The result is the same either way.
    """
    natural_key, sk_column = key_map.columns
    source_ids = source.select(natural_key)
    if can_broadcast(key_map) or can_broadcast(source_ids):
        return join(df, pack_ids(key_map, IDS), natural_key)
    dim_ids = pack_ids(
        key_map.select(
            natural_key,
            F.col(sk_column).eqNullSafe(surrogate_key(natural_key)).alias("hashed"),
        ),
        IDS,
    )
    id_stats = dim_ids.unionByName(source_ids, allowMissingColumns=True).groupBy(
        natural_key
    )
    id_stats = id_stats.agg(
        F.count("hashed").alias("_copies"),
        F.count_if(~F.col("hashed")).alias("other_keys"),
    )
    irregular_ids = materialize(
        id_stats.filter("_copies != 1 OR other_keys > 0"), "irregular-ids"
    ).dropna()
    if not irregular_ids.filter(
        f"_copies >= {HOT_KEY_ROWS} OR other_keys > 0"
    ).isEmpty():
        return join(df, pack_ids(key_map, IDS), natural_key)

    joined_df = lookup(
        df, broadcast_if_small(irregular_ids.drop("other_keys")), natural_key
    ).withColumn("_id", unpack_id(natural_key))
    match_count = F.coalesce("_copies", F.lit(1)).cast("int")
    sk_value = F.when(
        F.col("_id").isNotNull() & (match_count > 0), F.unhex(surrogate_key("_id"))
    )
    return joined_df.withColumn(
        sk_column,
        F.explode(F.array_repeat(sk_value, F.greatest(match_count, F.lit(1)))),
    ).drop("_id", "_copies")


def resolve_order_keys(
    orders: DataFrame,
    customers: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame | None = None,
    multiplying: LookupJoin = lookup,
    also: Sequence[str] = (),
) -> DataFrame:
    """Resolve each order row's status, customer key and date key once for all three fact tables.

    ``customer_id`` is issued per order, so the unique customer is resolved through the customer
    records. Without ``dim_customer``, the surrogate key is computed directly: a dimension built from
    the same records would contain every customer under that same key.
    ``also`` lists extra dimension columns to include. The ids stay packed for ``with_order_keys``.
    """
    customer_ids = customers.select("customer_id", PERSON_KEY)
    if dim_customer is None:
        sk_customer = F.when(
            F.col(PERSON_KEY).isNotNull(), F.unhex(surrogate_key(PERSON_KEY))
        )
        customer_keys = pack_ids(
            customer_ids.withColumn("sk_customer", sk_customer), IDS
        )
    else:
        key_map = dim_customer.select(PERSON_KEY, "sk_customer", *also)
        customer_ids = pack_ids(customer_ids, IDS)
        customer_keys = (
            lookup(customer_ids, pack_ids(key_map, IDS), PERSON_KEY)
            if also
            else with_surrogate_key(customer_ids, customer_ids, key_map)
        )
    packed_orders = pack_ids(
        orders.select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp"
        ),
        IDS,
    )
    dated_orders = with_date_key(
        packed_orders, F.col("order_purchase_timestamp"), dim_date
    )
    return multiplying(dated_orders, customer_keys, "customer_id").select(
        "order_id", "order_status", "sk_customer", "sk_date", *also
    )


def with_order_keys(
    df: DataFrame, order_keys: DataFrame, multiplying: LookupJoin = lookup
) -> DataFrame:
    """Join the output of ``resolve_order_keys`` to ``df`` on ``order_id``."""
    return unpack_ids(multiplying(pack_ids(df, IDS), order_keys, "order_id"), IDS)


def item_facts(
    items: DataFrame,
    order_keys: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    multiplying: LookupJoin = lookup,
    also: Sequence[str] = (),
    lazy: bool = True,
) -> DataFrame:
    """Build order line facts with price, freight and four dimension keys. ``also`` lists extra line columns to keep.

    A ``lazy`` plan suits queries that read a subset of the columns. Otherwise product and seller keys
    are resolved eagerly, which avoids two of the three shuffles of the order lines.
    """
    items = pack_ids(items.select(*dict.fromkeys([*FEEDS["order_items"], *also])), IDS)
    products = dim_product.select("product_id", "sk_product")
    sellers = dim_seller.select("seller_id", "sk_seller")
    lines = multiplying(items, order_keys, "order_id")
    if lazy:
        lines = multiplying(lines, pack_ids(products, IDS), "product_id")
        # Spark knows the unpacked seller ids are unique, so it eliminates this join if sk_seller is not read.
        lines = lookup(unpack_ids(lines, ["seller_id"]), sellers, "seller_id")
    else:
        lines = with_surrogate_key(
            with_surrogate_key(lines, items, products, multiplying), items, sellers
        )
    return unpack_ids(lines.select(*ITEM_FACT_COLUMNS, *also), IDS)


def build_payment_facts(
    payments: DataFrame, order_keys: DataFrame, multiplying: LookupJoin = lookup
) -> DataFrame:
    """Build payment facts with customer and date keys. Payments have no timestamp, so the purchase date is used."""
    return with_order_keys(
        payments.select(*FEEDS["order_payments"]), order_keys, multiplying
    ).select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "sk_customer",
        "sk_date",
        "payment_value",
        "payment_installments",
    )


def build_review_facts(
    reviews: DataFrame,
    order_keys: DataFrame,
    dim_date: DataFrame,
    multiplying: LookupJoin = lookup,
) -> DataFrame:
    """Build review facts with customer and review date keys. The date key is null if the date cannot be parsed."""
    dated_reviews = with_date_key(
        reviews.select(*FEEDS["order_reviews"]),
        to_instant("review_creation_date"),
        dim_date,
    )
    return with_order_keys(
        dated_reviews, order_keys.select("order_id", "sk_customer"), multiplying
    ).select(
        "review_id",
        "order_id",
        "sk_customer",
        "sk_date",
        "review_score",
        "review_comment_message",
        "review_creation_date",
    )
