"""Exact co-occurrence counts for items in groups, such as products in baskets.

Pair generation is quadratic in the group size, so three optimizations are applied:

* For pairs that must share ``t`` groups, each item's ``t - 1`` largest groups are excluded from candidate
  generation (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
* For neighbour counts, items that belong to the same large groups are collapsed into one within those groups.
* The remaining members of a group are split into blocks, and each pair of blocks is processed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.dedup import top_n_per_key
from quayside.operators.joins import lookup
from quayside.session import materialize

ITEMS_PER_BLOCK = 128


def _with_group_size(members_df: DataFrame) -> DataFrame:
    return lookup(
        members_df,
        members_df.groupBy("group").agg(F.count("*").alias("size")),
        "group",
        "inner",
    )


def _count_pairs(members_df: DataFrame, block_items: int) -> DataFrame:
    """Count the ``shared`` groups of each pair with ``item`` < ``other``."""
    num_blocks = F.ceil(F.col("size") / block_items)
    replicated_df = members_df.filter(F.col("size") > 1).select(
        "group",
        "item",
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    block_pairs_df = (
        replicated_df.withColumns(
            {"a": F.least("block", "partner"), "b": F.greatest("block", "partner")}
        )
        .groupBy("group", "a", "b")
        .agg(
            *(
                F.expr(f"collect_list(item) FILTER (WHERE block = {side}) AS in_{side}")
                for side in "ab"
            )
        )
    )
    pairs_df = block_pairs_df.select(
        "a", "b", "in_b", F.explode("in_a").alias("x")
    ).withColumn("y", F.explode("in_b"))
    return (
        pairs_df.filter("a != b OR x < y")
        .groupBy(F.least("x", "y").alias("item"), F.greatest("x", "y").alias("other"))
        .agg(F.count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )


class Cooccurrence:
    """Co-occurrence statistics for a DataFrame of (group, item) rows. Duplicates and nulls are ignored."""

    def __init__(
        self, members_df: DataFrame, block_items: int = ITEMS_PER_BLOCK
    ) -> None:
        self.members = materialize(
            _with_group_size(members_df.toDF("group", "item").dropna().distinct()),
            "members",
        )
        self.block_items = block_items

    def group_count(self) -> int:
        return self.members.select("group").distinct().count()

    def item_counts(self) -> DataFrame:
        """Count the ``groups`` that contain each ``item``."""
        return self.members.groupBy("item").agg(F.count("*").alias("groups"))

    def pairs(self, min_shared: int) -> DataFrame:
        """Return (``item``, ``other``) pairs with a ``shared`` count of at least ``min_shared``, in both directions.

        Groups are ranked by size. The smallest group shared by a qualifying pair is not among either
        item's excluded largest groups, so it always generates the pair as a candidate. Any shared group
        that was skipped is among the excluded groups of the item with the lower cutoff, and is counted
        with a membership lookup.
        """
        if min_shared <= 1:
            return _symmetrize_pairs(_count_pairs(self.members, self.block_items))
        sort_key = F.struct("size", "group")
        largest_df = top_n_per_key(
            self.members,
            ["item"],
            [F.desc("size"), F.desc("group")],
            min_shared - 1,
            "place",
        )
        largest_df = materialize(
            largest_df.groupBy("item").agg(
                F.sort_array(F.collect_list(sort_key)).alias("largest")
            ),
            "tops",
        )
        prefix_df = lookup(self.members, largest_df, "item", "inner").filter(
            sort_key < F.col("largest")[0]
        )
        prefix_df = _with_group_size(
            materialize(prefix_df.select("group", "item"), "listed-members")
        )

        candidates_df = lookup(
            _count_pairs(prefix_df, self.block_items), largest_df, "item", "inner"
        )
        candidates_df = lookup(
            candidates_df, largest_df.toDF("other", "other_largest"), "other", "inner"
        )
        probe_item = F.when(
            F.col("largest") <= F.col("other_largest"), F.col("other")
        ).otherwise(F.col("item"))
        excluded_group = F.explode(F.least("largest", "other_largest")["group"]).alias(
            "group"
        )
        probes_df = candidates_df.select(
            "item", "other", "shared", probe_item.alias("asked"), excluded_group
        )
        joined_df = lookup(
            probes_df,
            self.members.withColumnRenamed("item", "asked"),
            ["group", "asked"],
        )
        counts_df = joined_df.groupBy("item", "other").agg(
            (F.max("shared") + F.count("size")).alias("shared")
        )
        return _symmetrize_pairs(counts_df.filter(F.col("shared") >= min_shared))

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``item`` that shares a group with another item.

        An item's signature (``kind``) is a 128-bit hash of the set of its groups that exceed the block size.
        Its neighbours are all items with a co-occurring signature, plus any other items in its small groups.
        """
        is_large = F.col("size") > self.block_items
        large_groups_df = self.members.filter(is_large)
        signature = F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(half)
                for half in ("high", "low")
            )
        )
        signatures_df = materialize(
            large_groups_df.groupBy("item").agg(signature.alias("kind")), "kinds"
        )
        small_group_pairs_df = _symmetrize_pairs(
            _count_pairs(self.members.filter(~is_large), self.block_items)
        )
        if signatures_df.isEmpty():
            return small_group_pairs_df.groupBy("item").agg(
                F.count("*").alias("neighbours")
            )

        group_signatures_df = (
            lookup(large_groups_df, signatures_df, "item", "inner")
            .select("group", F.col("kind").alias("item"))
            .distinct()
        )
        cross_pairs_df = _symmetrize_pairs(
            _count_pairs(_with_group_size(group_signatures_df), self.block_items)
        ).drop("shared")
        signature_pairs_df = cross_pairs_df.union(
            signatures_df.select("kind", "kind").distinct()
        ).toDF("kind", "other_kind")
        signature_pairs_df = materialize(signature_pairs_df, "meeting-kinds")
        other_signatures_df = signatures_df.toDF("other", "other_kind")
        signature_counts_df = lookup(
            signature_pairs_df,
            other_signatures_df.groupBy("other_kind").count(),
            "other_kind",
            "inner",
        )
        large_counts_df = lookup(
            signatures_df,
            signature_counts_df.groupBy("kind").agg(
                (F.sum("count") - 1).alias("neighbours")
            ),
            "kind",
            "inner",
        )
        extra_pairs_df = lookup(
            lookup(
                lookup(small_group_pairs_df, signatures_df, "item"),
                other_signatures_df,
                "other",
            ),
            signature_pairs_df,
            signature_pairs_df.columns,
            "anti",
        )
        counts_df = large_counts_df.drop("kind").union(
            extra_pairs_df.select("item", F.lit(1))
        )
        return counts_df.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))
