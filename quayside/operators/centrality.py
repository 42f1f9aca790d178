"""PageRank over a co-occurrence graph, without materializing item-to-item edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup
from quayside.session import materialize, get_shuffle_partitions

ITERATIONS_PER_CHECKPOINT = 5
LINKS_PER_LANE = 10_000


def _salt_bucket_count(edge_count: Column) -> Column:
    return F.ceil(edge_count / LINKS_PER_LANE)


def _partition_edges(edges_df: DataFrame, join_key: str, other_key: str) -> DataFrame:
    """Partition and cache edges by one endpoint to avoid a shuffle per iteration. Hot keys are salted."""
    salted_df = edges_df.withColumn(
        "lane", F.pmod(F.xxhash64(other_key), F.col(f"{join_key}_lanes"))
    ).drop(f"{join_key}_lanes")
    partitioned_df = salted_df.repartition(
        get_shuffle_partitions(edges_df.sparkSession), join_key, "lane"
    )
    return partitioned_df.sortWithinPartitions(join_key, "lane").cache()


def _join_salted_edges(
    edges_df: DataFrame, values_df: DataFrame, join_key: str
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col(f"{join_key}_lanes") - 1))
    return edges_df.join(values_df.withColumn("lane", salt), [join_key, "lane"])


def cooccurrence_pagerank(
    members_df: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item``, weighting edges by the number of groups two items share.

    ``members_df`` has one row per ``group`` and ``item``, with the group's ``size``. An item's incoming
    score is the sum of the contributions of all members of its groups, minus its own. Scores are
    therefore propagated from items to groups and back, in time linear in the number of memberships.
    A synthetic group per item subtracts its own contribution, so each iteration is just two chained joins.
    """
    shared_df = members_df.filter(F.col("size") > 1)
    items_df = shared_df.groupBy("item").agg(
        F.count("*").alias("groups"), (1 / F.sum(F.col("size") - 1)).alias("sends")
    )
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "node_lanes": _salt_bucket_count(F.col("groups")),
    }
    items_df = materialize(items_df.withColumns(node_columns), "nodes")
    hubs_df = shared_df.select(
        "group", _salt_bucket_count(F.col("size")).alias("hub_lanes")
    ).distinct()
    hubs_df = materialize(
        hubs_df.withColumn("hub", F.monotonically_increasing_id()), "hubs"
    )
    group_edges_df = lookup(
        lookup(shared_df, items_df, "item", "inner"), hubs_df, "group", "inner"
    )
    edges_df = group_edges_df.selectExpr(
        "node", "node_lanes", "hub", "hub_lanes", "sends", "1L AS receives"
    )
    correction_edges_df = items_df.selectExpr(
        "node", "node_lanes", "-1 - node", "1L", "sends", "-groups"
    )
    edges_df = materialize(edges_df.union(correction_edges_df), "links")

    uniform_score = 1 / max(items_df.count(), 1)
    score = (1 - damping) * uniform_score + damping * F.expr("sum(pooled * receives)")
    scores_df = items_df.select(
        "node", "node_lanes", F.lit(uniform_score).alias("score")
    )
    by_node_df = _partition_edges(edges_df.drop("receives"), "node", "hub")
    by_hub_df = _partition_edges(edges_df.drop("sends"), "hub", "node")
    try:
        for step in range(1, steps + 1):
            hub_totals_df = (
                _join_salted_edges(by_node_df, scores_df, "node")
                .groupBy("hub", "hub_lanes")
                .agg(F.expr("sum(score * sends) pooled"))
            )
            scores_df = (
                _join_salted_edges(by_hub_df, hub_totals_df, "hub")
                .groupBy("node", "node_lanes")
                .agg(score.alias("score"))
            )
            if step % ITERATIONS_PER_CHECKPOINT == 0 or step == steps:
                scores_df = materialize(scores_df, "scores")
    finally:
        by_node_df.unpersist()
        by_hub_df.unpersist()
    return items_df.join(scores_df, "node").select("item", "score")
