"""Frequent values (heavy hitters) of a stream in bounded memory.

Uses a Misra-Gries sketch, merged as in Agarwal et al., "Mergeable Summaries" (2012).
With k counters over n rows, counts are never overestimated and are underestimated by at most n / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_COUNTERS = 1_000


def build_frequency_sketch(
    df: DataFrame, num_counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Summarise (``value``, ``weight``) rows as a single row with a ``counters`` array.

    Weights are summed exactly across the cluster, then the largest weight outside the top ``num_counters``
    is subtracted from each retained counter. The input may include counters from earlier sketches.
    """
    totals_df = df.groupBy("value").agg(F.sum("weight").alias("weight"))
    top_df = totals_df.orderBy(F.desc("weight"), "value").limit(num_counters + 1)
    ranked_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct("weight", "value")), asc=False).alias(
            "ranked"
        )
    )
    threshold = F.coalesce(F.get("ranked", num_counters)["weight"], F.lit(0))
    decremented = F.transform(
        "ranked",
        lambda counter: counter.withField("weight", counter["weight"] - threshold),
    )
    return ranked_df.select(
        F.filter(decremented, lambda counter: counter["weight"] > 0).alias("counters")
    )
