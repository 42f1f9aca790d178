"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import configure_arrow_batch_size
from quayside.llm.corpus import read_table
from quayside.llm.domains import DomainClassifier, fit_domain_classifier
from quayside.llm.licenses import fit_license_model, scan_licenses
from quayside.llm.line_rules import apply_line_rules
from quayside.llm.main_text import extract_main_text, fit_block_classifier
from quayside.llm.mixing import MixtureConfig, compute_mixing_rates
from quayside.llm.packing import pack_examples
from quayside.llm.pii import DISCOVERED_KIND, SEED_RULES, find_personal_data
from quayside.llm.quality_model import fit_quality_model, score_quality
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.tokens import read_tokenizer
from quayside.llm.toxicity import fit_toxicity_model, score_toxicity
from quayside.operators.joins import lookup

DECISION_THRESHOLD = 0.3
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _to_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _to_predictions(score_quality(docs, model), held_out)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by the seed rules."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    counts = map(count_spans, SEED_RULES)
    digest = F.sha2(
        serialize_spans(F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)),
        256,
    )
    annotated = find_personal_data(_read_texts(spark, data_dir))
    return annotated.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def fit_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a language classifier on the documents that ``labels`` marks as high quality."""
    high_quality_ids = labels.filter(F.col("quality") == 1).select(
        F.col("doc_id").cast("long")
    )
    languages = docs.select(F.col("doc_id").cast("long"), F.col("lang").alias("label"))
    training_labels = lookup(
        languages, high_quality_ids.distinct(), "doc_id", "left_semi"
    )
    return fit_domain_classifier(
        docs, training_labels, list(LANGUAGE_WEIGHTS), read_tokenizer()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count.

    The resampled corpus keeps its size, with the target language shares and a flatter source distribution.
    """
    configure_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_language_classifier(docs, read_table(spark, data_dir, "labels"))
    posteriors = {
        lang: F.col("posteriors")[i] for i, lang in enumerate(classifier.domains)
    }
    shares = {
        f"share_{lang}": posteriors.get(lang, F.lit(0.0)) for lang in LANGUAGE_WEIGHTS
    }
    return (
        compute_mixing_rates(docs, classifier, MixtureConfig(LANGUAGE_WEIGHTS))
        .withColumns(shares)
        .drop("posteriors")
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, the lines removed by cleaning, and whether it is kept."""
    results = apply_line_rules(_read_texts(spark, data_dir))
    return results.withColumn(
        "cleaned_chars", F.length("cleaned_text").cast("long")
    ).drop("text", "cleaned_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of four folds from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(4, 2)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _to_predictions(score_toxicity(docs, model), held_out)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families and the paragraphs that declare them."""
    docs = _read_texts(spark, data_dir)
    return scan_licenses(docs, fit_license_model(docs)).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    configure_arrow_batch_size(spark)
    chunks = pack_examples(_read_texts(spark, data_dir), read_tokenizer())
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
