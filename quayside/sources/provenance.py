"""Provenance columns that trace each stored row to its source file and ingestion run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Avoid '_metadata': a filter on a stored column with that name resolves to Spark's hidden column instead.
SOURCE_METADATA = "_source_metadata"
INGEST_RUN = "_ingest_run"
RESERVED_COLUMNS = ("_metadata", "_batch", SOURCE_METADATA, INGEST_RUN)

SOURCE_METADATA_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("file_name", StringType()),
        StructField("file_size", LongType()),
        StructField("file_modification_time", TimestampType()),
    ]
)


def decode_file_name_sql(name_expr: str) -> str:
    """Build a SQL expression that decodes a file name, which Spark reports percent-encoded."""
    return f"IF(contains({name_expr}, '%'), url_decode(replace({name_expr}, '+', '%2B')), {name_expr})"


def source_metadata(column: str = "_metadata") -> Column:
    """Return a struct with the path, name, size and modification time of each row's source file."""
    file_name_sql = decode_file_name_sql(f"{column}.file_name") + " AS file_name"
    return F.expr(
        f"struct({column}.file_path, {file_name_sql}, {column}.file_size, {column}.file_modification_time) {SOURCE_METADATA}"
    )


def summarize_source_files(bronze_df: DataFrame) -> DataFrame:
    """Return the path, name, size, modification time and row count of each source file in a bronze table."""
    return (
        bronze_df.select(f"{SOURCE_METADATA}.*")
        .groupBy(*SOURCE_METADATA_SCHEMA.names)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "file_modification_time",
            F.timestamp_seconds(F.unix_seconds("file_modification_time")),
        )
    )
