"""Column profiles, each computed in a single pass over a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import union_all
from quayside.session import create_small_df

# 2**14 registers per sketch: 16 KB at most, for a standard error of 0.8%.
SKETCH_BITS = 14


def _label_metrics(
    metrics: DataFrame, keys: Iterable[tuple], label_schema: str
) -> DataFrame:
    """Return one row per key, left-joined to the metrics whose ``number`` is the key's index."""
    indexed_keys = [(index, *key) for index, key in enumerate(keys)]
    labels = create_small_df(
        metrics.sparkSession, indexed_keys, f"number int, {label_schema}"
    )
    return labels.join(metrics, "number", "left").drop("number")


def table_sizes(
    tables: Mapping[tuple, DataFrame],
    label_schema: str,
    amount_columns: Mapping[tuple, str] | None = None,
) -> DataFrame:
    """Return each table's ``row_count``, and its total ``amount`` if it has an entry in ``amount_columns``.

    The keys of ``tables`` are tuples of label values matching ``label_schema``. All tables are
    scanned in one stage.
    """
    combined_df = union_all(
        df.selectExpr(
            f"{index} AS number",
            f"CAST({(amount_columns or {}).get(key, 'NULL')} AS DECIMAL(12,2)) AS amount",
        )
        for index, (key, df) in enumerate(tables.items())
    )
    sizes = combined_df.groupBy("number").agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("amount")
    )
    return _label_metrics(sizes, tables, label_schema).fillna(0, "row_count")


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column, with the table's ``row_count`` and the column's ``null_count``."""
    profiles = (
        f"struct('{column}' AS column_name, count(*) AS row_count, count_if(`{column}` IS NULL) AS null_count)"
        for column in df.columns
    )
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").select(
        F.inline("profiles")
    )


def text_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, non-null, distinct and character counts per table and string column."""
    columns = [(name, column) for name, df in tables.items() for column in df.columns]

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        column_offset = columns.index((name, df.columns[0]))
        return df.select(F.posexplode(F.array("*"))).selectExpr(
            f"pos + {column_offset} AS number", "col AS value"
        )

    value_counts = (
        union_all(unpivot_table(name, df) for name, df in tables.items())
        .groupBy("number", "value")
        .count()
    )
    metrics = value_counts.groupBy("number").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count) FILTER (WHERE value IS NOT NULL) AS filled_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("sum(count * length(value)) AS total_chars"),
    )
    return _label_metrics(
        metrics, columns, "table_name string, column_name string"
    ).fillna(0)


def distinct_sketch(column: str) -> Column:
    """Build a mergeable, bounded-size HyperLogLog sketch of a column's distinct non-null values."""
    # Hash first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def sketched_text_profile(
    df: DataFrame, columns: Sequence[str], group_by: str
) -> DataFrame:
    """Return exact null counts and lengths, and an approximate distinct count, per group and string column."""
    profiles = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.min(F.length(column)).alias("min_length"),
            F.max(F.length(column)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_values"),
        )
        for column in columns
    )
    return (
        df.groupBy(group_by)
        .agg(F.array(*profiles).alias("profiles"))
        .select(group_by, F.inline("profiles"))
    )
