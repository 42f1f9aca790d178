"""Shared helpers for corpus operators: table reads, row keys and training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.folders import escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def utf8(column: Column | str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def row_key() -> Column:
    """Return a non-null key that identifies a row by its ``doc_id`` and a hash of its ``text``."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn("n_chars", F.length("text").cast("long"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of at most ``max_rows`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are ignored, and an id with multiple
    labels uses the maximum. Ids are sampled by hash, so the result is independent of partitioning and
    row order. The sample size is bounded, so the ids are broadcast to avoid shuffling the text.
    """
    deduplicated_df = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Downsample first so that each task doesn't emit its own ``max_rows`` candidates.
    stride = max(deduplicated_df.count() // (2 * max_rows), 1)
    candidates_df = deduplicated_df.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0
    )
    sample_df = candidates_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
