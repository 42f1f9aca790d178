"""Collapse each key's observations into intervals of unchanged state (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup
from quayside.session import materialize


def compute_state_intervals(
    observations: DataFrame, key: str, time_column: str, state_columns: Sequence[str]
) -> DataFrame:
    """Return each interval's first observation, number (``spell``), end (``until``) and ``observations`` count.

    A key may have at most one observation per timestamp. To spread a hot key over multiple tasks,
    the observations are range-partitioned by key and time. State changes are detected within each
    partition, and only one summary row per key and partition is compared across partitions.
    """
    partition_window = Window.partitionBy(key, "_range").orderBy(time_column)
    state = F.col("_state")
    # Materialize because the range boundaries are sampled and must be the same when a task is retried.
    partitioned_df = materialize(
        observations.repartitionByRange(key, time_column).withColumn(
            "_range", F.spark_partition_id()
        ),
        "cut",
    )
    flagged_df = partitioned_df.withColumn("_state", F.struct(*state_columns))
    flagged_df = flagged_df.withColumn(
        "_changed",
        F.coalesce(F.lag(state).over(partition_window) != state, F.lit(False)),
    )
    flagged_df = flagged_df.withColumn(
        "_changes", F.count_if("_changed").over(partition_window)
    )

    # A segment is the part of an interval that falls within one partition.
    segments = flagged_df.groupBy(key, "_range", "_changes", "_state").agg(
        F.min_by(F.struct(*observations.columns), time_column).alias("opening"),
        F.count("*").alias("observations"),
    )
    segments = materialize(segments, "spell-pieces")
    summaries = segments.groupBy(key, "_range").agg(
        F.min_by("_state", "_changes").alias("first_state"),
        F.max_by("_state", "_changes").alias("last_state"),
        F.max("_changes").alias("changes"),
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    starts_interval = (
        ~F.lag("last_state").over(key_window).eqNullSafe(F.col("first_state"))
    ).cast("long")
    summaries = summaries.withColumn("opened", starts_interval + F.col("changes"))
    first_interval = F.sum("opened").over(key_window) - F.col("changes")
    summaries = summaries.select(key, "_range", first_interval.alias("first_spell"))

    intervals = (
        lookup(segments, summaries, [key, "_range"], "inner")
        .groupBy(
            key, (F.col("first_spell") + F.col("_changes")).cast("int").alias("spell")
        )
        .agg(
            F.min_by("opening", "_range").alias("opening"),
            F.sum("observations").alias("observations"),
        )
    )
    end_times = intervals.select(
        key,
        (F.col("spell") - 1).alias("spell"),
        F.col("opening")[time_column].alias("until"),
    )
    return intervals.join(end_times, [key, "spell"], "left").select(
        "opening.*", "spell", "until", "observations"
    )
