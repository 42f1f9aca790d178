"""Product recommendations from co-purchase association rules.

Two products co-occur when the same buyer purchased both, at any time. Co-occurrences are counted exactly,
in blocks of bounded size. Pair generation skips each product's buyer with the longest purchase history,
so a single reseller adds no pairs. Otherwise, the cost is quadratic in history length.

A product's score for a buyer is the highest confidence of any matching rule: the share of buyers of an
already purchased product who also bought it, with overall popularity as the fallback. Only the
top-ranked rules for each product need to be read. A buyer who owns n products can exclude at most
n candidates, so their top k are always among the first n + k, and the result is exact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.fitting import TRAINING_CUTOFF
from quayside.operators.cooccurrence import Cooccurrence
from quayside.operators.dedup import top_n_per_key
from quayside.operators.joins import lookup
from quayside.operators.running import running_totals
from quayside.plans.dimensions import PERSON_KEY
from quayside.plans.mart import Mart
from quayside.plans.orders import get_enriched_orders
from quayside.session import materialize, get_shuffle_partitions

MIN_COMMON_BUYERS = 2
PRIOR_BUYERS = 5
RULES_PER_PAGE = 16
# These two settings only control partitioning and do not affect the result.
BUYERS_PER_SALT_BUCKET = 1_000
CANDIDATES_PER_TASK = 500_000


def _mine_association_rules(cooccurrence: Cooccurrence) -> DataFrame:
    """Score rules from antecedent ``cue`` to consequent ``other``. A null item in ``cue`` matches all buyers."""
    buyer_counts = cooccurrence.item_counts()
    total_buyers = cooccurrence.group_count()
    # Discount one common buyer as noise, and smooth the confidence of rules from rarely bought products.
    confidence = (F.col("shared") - 1) / (F.col("groups") + PRIOR_BUYERS)
    pairs = materialize(cooccurrence.pairs(MIN_COMMON_BUYERS), "common-buyers")
    pair_rules = lookup(pairs, buyer_counts, "item").select(
        "item", "other", confidence.alias("score"), "groups"
    )
    popularity_rules = buyer_counts.select(
        F.lit(None), "item", F.col("groups") / total_buyers, F.lit(total_buyers)
    )
    return pair_rules.union(popularity_rules).select(
        F.struct("item").alias("cue"), "other", "score", F.expr("groups AS buyers")
    )


def _paginate_rules(rules: DataFrame) -> DataFrame:
    """Rank each antecedent's rules by descending score and split them into numbered pages."""
    ranked, _ = running_totals(
        rules, [F.col("cue"), F.desc("score"), F.col("other")], {"place": F.lit(1)}
    )
    offsets = ranked.groupBy("cue").agg(F.min("place").alias("start"))
    page = F.floor((F.col("place") - F.col("start")) / RULES_PER_PAGE).alias("page")
    page_rules = F.collect_list(F.struct("other", "score")).alias("rules")
    return materialize(
        lookup(ranked, offsets, "cue").groupBy("cue", "buyers", page).agg(page_rules),
        "rule-pages",
    )


def _select_buyer_pages(
    purchased: DataFrame, pages: DataFrame, count: int
) -> DataFrame:
    """Select the rule pages each buyer needs, salting popular antecedents to avoid join skew."""
    buyers = purchased.select("group", "size").distinct()
    antecedents = purchased.unionByName(buyers, allowMissingColumns=True).withColumn(
        "cue", F.struct("item")
    )
    antecedents = lookup(
        antecedents,
        pages.groupBy("cue", "buyers").agg(F.max("page").alias("last_page")),
        "cue",
        "inner",
    )
    salt = F.pmod(
        F.xxhash64("group"), F.ceil(F.col("buyers") / BUYERS_PER_SALT_BUCKET)
    ).alias("lane")
    max_page = F.least(
        F.floor((F.col("size") + count - 1) / RULES_PER_PAGE), "last_page"
    )
    page = F.explode(F.sequence(F.lit(0), max_page)).alias("page")
    return materialize(
        antecedents.select("group", "size", "cue", salt, page), "opened-pages"
    )


def _offers(opened: DataFrame, pages: DataFrame) -> DataFrame:
    """Expand buyers' pages into candidates. Pages are replicated per salt, as all buyers need the best sellers."""
    join_keys = ["cue", "page", "lane"]
    replicated_pages = lookup(
        opened.select(*join_keys).distinct(), pages, ["cue", "page"], "inner"
    )
    return lookup(opened, replicated_pages, join_keys, "inner").select(
        "group", "size", F.inline("rules")
    )


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products by ``position``, given (buyer, product, time) rows."""
    cooccurrence = Cooccurrence(
        purchases.toDF("group", "item", "time").dropna().drop("time")
    )
    purchased = cooccurrence.members
    pages = _paginate_rules(_mine_association_rules(cooccurrence))
    buyer_pages = _select_buyer_pages(purchased, pages, count)

    # Give purchased products an infinite sentinel score so they can be filtered out after aggregation.
    candidates = _offers(buyer_pages, pages).union(
        purchased.select("group", "size", "item", F.lit(float("inf")))
    )
    # Candidates rarely repeat, so repartition before any partial aggregation. Split long histories by product.
    block = F.pmod(
        F.xxhash64("other"), F.ceil(F.col("size") / cooccurrence.block_items)
    )
    num_partitions = max(
        get_shuffle_partitions(purchases.sparkSession),
        buyer_pages.count() * RULES_PER_PAGE // CANDIDATES_PER_TASK,
    )
    repartitioned = candidates.withColumn("block", block).repartition(
        num_partitions, "group", "block"
    )
    scored = (
        repartitioned.groupBy("group", "block", "other")
        .agg(F.max("score").alias("score"))
        .drop("block")
    )
    unpurchased = scored.filter(F.col("score") < float("inf"))
    return top_n_per_key(
        unpurchased, ["group"], [F.desc("score"), F.col("other")], count, "position"
    )


def product_recommendations(
    spark: SparkSession,
    location: str,
    cutoff: datetime = TRAINING_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Rank unpurchased products for each buyer with purchases before ``cutoff``, using only those purchases."""
    mart = Mart.open(spark, location)
    orders = get_enriched_orders(mart).select("order_id", PERSON_KEY, "purchased_at")
    train_orders = orders.filter(F.col("purchased_at") < F.lit(cutoff))
    purchases = lookup(
        mart.silver("order_items").select("order_id", "product_id"),
        train_orders,
        "order_id",
        "inner",
    )
    recommendations = recommend(
        purchases.select(PERSON_KEY, "product_id", "purchased_at"), count
    )
    return recommendations.select(
        F.col("group").alias(PERSON_KEY), "position", F.col("other").alias("product_id")
    )
