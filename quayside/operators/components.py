"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration halves the length of a path, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup
from quayside.session import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its ``component``."""
    endpoints = df.columns
    edges_df = df.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).filter("high != low")
    edges_df = materialize(edges_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
    return edges_df.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup(edges_df, min_neighbours_df, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup(edges_df, _min_neighbours(edges_df), "high", "inner")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("high", "low")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees_df.filter("end = 0 AND edges > 1").isEmpty()
