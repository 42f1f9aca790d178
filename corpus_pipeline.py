"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the ``documents`` schema. Each operator defines its own edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import configure_arrow_batch_size
from quayside.llm.corpus import read_table
from quayside.llm.line_rules import clean_documents
from quayside.llm.mixing import MixtureConfig, resample_documents
from quayside.llm.packing import pack_examples
from quayside.llm.pii import redact_personal_data
from quayside.llm.queries import LANGUAGE_WEIGHTS, fit_language_classifier
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.tokens import read_tokenizer
from quayside.session import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the row with the smallest id per group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped, and text without PII is unchanged."""
    return redact_personal_data(docs)


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages and sources to their target weights. Never upsamples; drops documents with no tokens."""
    configure_arrow_batch_size(spark)
    classifier = fit_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    return resample_documents(
        docs, classifier, MixtureConfig(LANGUAGE_WEIGHTS, budget=None, max_rate=1.0)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences, with a checksum per segment. Null text is treated as empty."""
    configure_arrow_batch_size(spark)
    return pack_examples(docs, read_tokenizer()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", balance),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
