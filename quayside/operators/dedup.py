"""Deduplication and per-key aggregation. All operators reduce rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``."""
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. The result is deterministic if ``order_by`` covers every retained column."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a sort key with the same ordering as ``ascending_nulls_last``, for use with ``min_by``."""
    return F.struct(
        *(field for column in columns for field in (F.isnull(column), F.col(column)))
    )


def most_frequent_value(value: Column, count_column: str) -> Column:
    """Aggregate (value, count) rows to the most frequent non-null value, breaking ties by the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(count_column), value.alias("value")))
    )["value"]


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their types."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival_order: Column
) -> DataFrame:
    """Keep the earliest row per key and record the number of dropped duplicates in ``removed_copies``.

    Existing ``removed_copies`` counts are carried forward, so the operation is idempotent.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, "removed_copies")
    ]
    previously_removed = (
        F.coalesce("removed_copies", F.lit(0))
        if "removed_copies" in df.columns
        else F.lit(0)
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.min(
                F.struct(
                    arrival_order.alias("arrived"),
                    F.struct(*value_columns).alias("row"),
                )
            )["row"].alias("_first"),
            (F.sum(previously_removed + 1) - 1).alias("removed_copies"),
        )
        .select(*keys, "_first.*", "removed_copies")
    )
