"""Join, broadcast and union helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import identifier
from quayside.session import materialize, get_shuffle_partitions

KEY_HASH = "_key_hash"

# Approximate row count at which a parent key is considered hot. This corresponds to 40 sampled rows.
HOT_KEY_ROWS = 2_000
HOT_KEY_SAMPLE_ROWS = 40

# With a key and a few numeric columns, this many rows produce a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000

LookupJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``parents``, handling join key skew in ``rows``.

    Spark broadcasts ``parents`` if it is small enough. Otherwise, adaptive query execution splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. An adjacent aggregation on the same key breaks both conditions.
    Adding the key's hash to the join key gives the join its own partitioning, which restores them.
    One bit of the hash is enough and adds negligible shuffle overhead.

    The join key must have the same type on both sides. ``also`` is an additional join condition.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_types = [
        [df.schema[column].dataType.simpleString() for column in join_keys]
        for df in (rows, parents)
    ]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"The key {join_keys} is {key_types[0]} on one side and {key_types[1]} on the other."
        )
    key_hash = F.expr(f"xxhash64({', '.join(map(identifier, join_keys))}) & 1")
    aliases = {column: f"_parent_{column}" for column in (KEY_HASH, *join_keys)}
    keys_match = F.expr(
        " AND ".join(
            f"{identifier(column)} = {identifier(alias)}"
            for column, alias in aliases.items()
        )
    )
    hashed_parents_df = parents.withColumn(KEY_HASH, key_hash).withColumnsRenamed(
        aliases
    )
    join_condition = keys_match if also is None else keys_match & also
    joined_df = rows.withColumn(KEY_HASH, key_hash).join(
        hashed_parents_df, join_condition, how
    )
    return joined_df.drop(KEY_HASH, *aliases.values())


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``rows`` is within the broadcast threshold."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(rows)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is low and broadcasts are enabled."""
    needs_count = _broadcast_threshold(df) >= 0 and not can_broadcast(df)
    return F.broadcast(df) if needs_count and df.count() <= BROADCAST_ROWS else df


def flooded_keys(keys_df: DataFrame, flood_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Find hot keys (roughly ``flood_rows`` rows or more) in a single column, with their sampled ``count``."""
    sample_df = keys_df.dropna().sample(
        min(HOT_KEY_SAMPLE_ROWS / flood_rows, 1.0), seed=0
    )
    return (
        sample_df.groupBy(*keys_df.columns)
        .count()
        .filter(F.col("count") >= HOT_KEY_SAMPLE_ROWS)
    )


def lookup_flooded(
    rows: DataFrame, parents: DataFrame, on: str, flood_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Perform a left ``lookup``, using salting to also handle any number of hot keys in ``parents``.

    Spark cannot split skewed partitions on that side of an outer join, so hot keys are detected by
    eager sampling. Their parent rows are salted, and matching ``rows`` are replicated to every salt
    bucket. Sampling affects only the work distribution, not the result. The salted parents are
    materialized so that retried tasks see the same salts.
    """
    bucket_count = (
        F.least("count", F.lit(4 * get_shuffle_partitions(rows.sparkSession)))
        .cast("int")
        .alias("_lanes")
    )
    hot_keys_df = materialize(
        flooded_keys(parents.select(on), flood_rows).select(on, bucket_count),
        "flooded-keys",
    )
    if hot_keys_df.isEmpty():
        return lookup(rows, parents, on)
    num_salts = F.coalesce("_lanes", F.lit(1))
    salt_columns = {
        "_lane": (F.monotonically_increasing_id() % num_salts).cast("int"),
        "_found": F.lit(True),
    }
    salted_df = materialize(
        lookup(parents, hot_keys_df, on).withColumns(salt_columns).drop("_lanes"),
        "dealt-parents",
    )
    replicated_df = lookup(rows, hot_keys_df, on).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = lookup(replicated_df, salted_df.hint("shuffle_merge"), [on, "_lane"])
    return joined_df.filter(F.col("_found") | F.isnull("_lanes")).drop(
        "_lane", "_lanes", "_found"
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Split recursively to keep the plan shallow; a linear chain would be reanalysed at every union.
    mid = len(dfs) // 2
    return union_all(dfs[:mid], allow_missing).unionByName(
        union_all(dfs[mid:], allow_missing), allow_missing
    )
