"""Exact nearest-neighbour search by great-circle distance, within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.geo import great_circle_km
from quayside.operators.joins import lookup
from quayside.session import materialize

MIN_TILE_SITES = 32
DECIMALS = 3


def with_nearest_site(
    origins: DataFrame, sites: DataFrame, key: str, min_tile_sites: int = MIN_TILE_SITES
) -> DataFrame:
    """Add each origin's nearest ``site`` with the same ``key``, and its ``distance_km``.

    Both DataFrames need a ``position`` column, and the rows of ``origins`` must be unique. Distances are
    rounded to the metre, with ties broken by the smallest site. Both columns are null if the key has no site.

    To avoid comparing every origin with every site, the n distinct positions of a key are grouped into
    about sqrt(n) compact tiles, and tiles that cannot contain the nearest site are pruned using the
    triangle inequality. Positions are per zip prefix, so n does not grow with the fact tables.
    """
    tiles = materialize(_build_tiles(sites, key, min_tile_sites), "tiles")
    tile_bounds = tiles.groupBy(key).agg(
        F.collect_list(F.struct("tile", "anchor", "radius")).alias("outlines")
    )
    origin_position = F.col("position")

    def with_anchor_distance(bounds: Column) -> Column:
        return bounds.withField(
            "km", great_circle_km(origin_position, bounds["anchor"])
        )

    bounded_df = lookup(origins, tile_bounds, key).withColumn(
        "outlines", F.transform("outlines", with_anchor_distance)
    )
    bounded_df = bounded_df.withColumn(
        "reach_km", F.array_min("outlines.km") + 2 * 10**-DECIMALS
    )
    candidate_tiles = F.filter(
        "outlines", lambda bounds: bounds["km"] - bounds["radius"] <= F.col("reach_km")
    )
    origin_tiles = bounded_df.select(
        *origins.columns, F.explode_outer(candidate_tiles["tile"]).alias("tile")
    )

    def build_candidate(site: Column) -> Column:
        distance = F.round(great_circle_km(origin_position, site["position"]), DECIMALS)
        return F.struct(distance.alias("distance_km"), site["site"].alias("site"))

    candidates = lookup(origin_tiles, tiles.select(key, "tile", "sites"), [key, "tile"])
    nearest_per_tile = candidates.select(
        *origins.columns,
        F.array_min(F.transform("sites", build_candidate)).alias("best"),
    )
    return (
        nearest_per_tile.groupBy(*origins.columns)
        .agg(F.min("best").alias("best"))
        .select(*origins.columns, "best.*")
    )


def _build_tiles(sites: DataFrame, key: str, min_tile_sites: int) -> DataFrame:
    """Partition each key's positions into strips by latitude, and each strip into tiles by longitude."""
    unique_positions = sites.groupBy(key, "position").agg(F.min("site").alias("site"))
    count = F.count("*").over(Window.partitionBy(key))
    tile_sites = F.greatest(F.sqrt(count), F.lit(min_tile_sites))
    lat_rank = F.row_number().over(Window.partitionBy(key).orderBy("position")) - 1
    strips = unique_positions.withColumns(
        {
            "tile_sites": tile_sites,
            "strip": F.floor(lat_rank / F.sqrt(count * tile_sites)),
        }
    )
    lng_rank = (
        F.row_number().over(
            Window.partitionBy(key, "strip").orderBy("position.lng", "position.lat")
        )
        - 1
    )
    tiles = (
        strips.withColumn(
            "tile", F.shiftleft("strip", 32) + F.floor(lng_rank / F.col("tile_sites"))
        )
        .groupBy(key, "tile")
        .agg(F.sort_array(F.collect_list(F.struct("position", "site"))).alias("sites"))
        .withColumn("anchor", F.expr("sites[int(size(sites) / 2)].position"))
    )
    anchor_distances = F.transform(
        "sites", lambda site: great_circle_km(F.col("anchor"), site["position"])
    )
    return tiles.withColumn("radius", F.array_max(anchor_distances))
