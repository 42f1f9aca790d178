"""Geometric median per key: the location that minimizes the mean distance to the key's points."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup, union_all
from quayside.session import materialize

# Grid cells per doubling of the distance from the centre. The highest density always meets the tolerance.
GRID_DENSITIES = (8, 32, 256)
RELATIVE_TOLERANCE = 0.005
ABSOLUTE_TOLERANCE = 5e-7


def geometric_medians(
    points_df: DataFrame, key: str, densities: Sequence[int] = GRID_DENSITIES
) -> DataFrame:
    """Return the number of ``points``, the geometric median and its ``mean_distance`` for each ``key``.

    ``x`` and ``y`` must be finite. The mean distance is within 1% of the optimum. To avoid collecting a
    key's points in one task, they are aggregated into the weighted centroids of a grid that is fine near
    the key's coordinate-wise median and coarse far from it. The number of cells therefore depends on
    the spread of the points, not on their count.

    The mean distance to the centroids is a lower bound on the true mean distance. A solution is accepted
    if the two are within tolerance; the few remaining keys are retried on a finer grid.
    """
    results = []
    for density in densities:
        medians_df = materialize(_solve_on_grid(points_df, key, density), "medians")
        threshold = (
            F.col("cell_distance") * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
        )
        retry_df = medians_df.filter(F.col("mean_distance") > threshold)
        if density == densities[-1] or retry_df.isEmpty():
            results.append(medians_df)
            break
        results.append(medians_df.filter(F.col("mean_distance") <= threshold))
        points_df = lookup(points_df, retry_df.select(key), key, "semi")
    return union_all(results).select(key, "points", "x", "y", "mean_distance")


def _solve_on_grid(points_df: DataFrame, key: str, density: int) -> DataFrame:
    centres_df = points_df.groupBy(key).agg(
        *(F.percentile_approx(axis, 0.5, 1000).alias(f"{axis}0") for axis in "xy")
    )
    dx = F.col("x") - F.col("x0")
    dy = F.col("y") - F.col("y0")
    grid_level = F.floor(
        F.log2(F.greatest(F.abs(dx), F.abs(dy), F.lit(ABSOLUTE_TOLERANCE)))
    )
    cell_size = F.pow(F.lit(2.0), grid_level) / density
    cells_df = (
        lookup(points_df, centres_df, key, "inner")
        .groupBy(key, grid_level, F.floor(dx / cell_size), F.floor(dy / cell_size))
        .agg(
            F.struct(
                F.avg("x").alias("x"),
                F.avg("y").alias("y"),
                F.count("*").alias("weight"),
            ).alias("cell")
        )
    )
    medians_df = (
        cells_df.groupBy(key)
        .agg(F.collect_list("cell").alias("cells"))
        .select(key, _weiszfeld("cells").alias("at"))
    )
    distance = F.hypot(F.col("x") - F.col("at.x"), F.col("y") - F.col("at.y"))
    return (
        lookup(points_df, medians_df, key, "inner")
        .select(key, distance.alias("distance"), "at.*")
        .groupBy(key, "x", "y", "cell_distance")
        .agg(F.count("*").alias("points"), F.avg("distance").alias("mean_distance"))
    )


def _weiszfeld(
    cells_column: str, tolerance: float = 5e-4, max_iterations: int = 20_000
) -> Column:
    """Compute the weighted geometric median of each list of cells, vectorized across each batch.

    Distances are smoothed by ``tolerance`` times their mean, so an estimate that coincides with a point
    needs no special case. A list converges once the gradient norm of its mean distance is within ``tolerance``.
    """

    @F.arrow_udf("x double, y double, cell_distance double")
    def solve(cell_lists: pa.Array) -> pa.Array:
        cells, sizes = cell_lists.flatten(), cell_lists.value_lengths().to_numpy()
        centroids = cells.field("x").to_numpy() + 1j * cells.field("y").to_numpy()
        weights = cells.field("weight").to_numpy().astype(float)

        def sum_per_list(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(sizes) - sizes)

        weights = weights / np.repeat(sum_per_list(weights), sizes)
        median = sum_per_list(weights * centroids)
        mean_distance = np.zeros(len(sizes))
        active = np.arange(len(sizes))
        for _ in range(max_iterations):
            offsets = centroids - np.repeat(median[active], sizes)
            mean_distance[active] = sum_per_list(weights * np.abs(offsets))
            scaled_weights = weights / np.hypot(
                np.abs(offsets),
                np.repeat(tolerance * mean_distance[active], sizes) + 1e-9,
            )
            neg_gradient = sum_per_list(scaled_weights * offsets)
            unconverged = np.abs(neg_gradient) > tolerance
            if not unconverged.any():
                break
            median[active[unconverged]] += (
                neg_gradient / sum_per_list(scaled_weights)
            )[unconverged]
            cell_mask = np.repeat(unconverged, sizes)
            active, sizes, centroids, weights = (
                active[unconverged],
                sizes[unconverged],
                centroids[cell_mask],
                weights[cell_mask],
            )
        return pa.StructArray.from_arrays(
            [median.real, median.imag, mean_distance], ["x", "y", "cell_distance"]
        )

    return solve(cells_column)
