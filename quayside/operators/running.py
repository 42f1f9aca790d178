"""Running totals over a global sort order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize, create_small_df

SLICE_COLUMN = "_slice"


def running_totals(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, object]]:
    """Add a cumulative sum column for each named amount; also return the grand totals.

    Rows are range-partitioned by ``order_by``, which must not have ties. Cumulative sums are computed
    within each partition and then offset by the total of all preceding partitions.
    """
    # Materialize because the range boundaries are sampled and must be the same in both passes.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )
    subtotals = partitioned_df.groupBy(SLICE_COLUMN).agg(
        *(F.sum(amount).alias(f"_before_{name}") for name, amount in amounts.items())
    )

    offsets, totals = [], dict.fromkeys(amounts, 0)
    for partition_id, *sums in sorted(subtotals.collect()):
        offsets.append((partition_id, *totals.values()))
        totals = {
            name: acc + (subtotal or 0)
            for (name, acc), subtotal in zip(totals.items(), sums)
        }

    # Safe to broadcast: at most one row per shuffle partition.
    offsets_df = F.broadcast(
        create_small_df(df.sparkSession, offsets, subtotals.schema)
    )
    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = [
        (
            F.col(f"_before_{name}") + F.coalesce(F.sum(amount).over(window), F.lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    ]
    return (
        partitioned_df.join(offsets_df, SLICE_COLUMN).select(
            *df.columns, *cumulative_sums
        ),
        totals,
    )
