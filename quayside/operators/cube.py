"""Cube aggregation with exact distinct counts for every grouping set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    distinct_columns: Mapping[str, str],
) -> DataFrame:
    """Sum ``measures`` and count distinct non-null values for every grouping set of ``dimensions``.

    ``distinct_columns`` maps output names to the columns to count, which must all have the same type.
    ``level`` identifies the grouping set in the same way as ``grouping_id``.

    ``DataFrame.cube`` would shuffle every ID once per grouping set. Instead, each ID's few dimension
    combinations are collected first and expanded locally, so only partial counts are shuffled afterwards.
    IDs are expanded one at a time, so no task holds state for every combination of ID and grouping set.
    """
    metric_index = F.col("_kind")
    cell = F.struct(*dimensions)
    dtypes = dict(df.dtypes)
    # Sums use an extra metric index, with a null ID and one group per combination of dimensions.
    is_sum = metric_index == len(distinct_columns)
    ids_df = df.select(
        *dimensions,
        *measures,
        F.posexplode(F.array(*distinct_columns.values(), F.lit(None))).alias(
            "_kind", "_id"
        ),
    )
    per_id_df = (
        ids_df.filter(is_sum | F.col("_id").isNotNull())
        .groupBy("_kind", "_id", F.when(is_sum, cell).alias("_cell"))
        .agg(
            F.collect_set(cell).alias("_cells"),
            *(F.sum(F.when(is_sum, F.col(name))).alias(name) for name in measures),
        )
    )

    def roll_up_cell(values: Column) -> Column:
        is_grouped = {
            name: F.getbit("level", F.lit(bit)) == 0
            for bit, name in enumerate(dimensions[::-1])
        }
        return F.struct(
            *(F.when(is_grouped[name], values[name]).alias(name) for name in dimensions)
        )

    levels_df = per_id_df.withColumn(
        "level", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    )
    subtotals_df = levels_df.select(
        "_kind",
        "level",
        *measures,
        F.inline(F.array_distinct(F.transform("_cells", roll_up_cell))),
    )
    return subtotals_df.groupBy("level", *dimensions).agg(
        *(F.sum(name).cast(dtypes[name]).alias(name) for name in measures),
        *(
            F.count_if(metric_index == index).alias(name)
            for index, name in enumerate(distinct_columns)
        ),
    )
