"""Soft assignment of documents to domains using a naive Bayes classifier over token ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.corpus import sample_labelled_documents, utf8
from quayside.llm.logistic import softmax
from quayside.llm.tokens import Encoder

MAX_TRAINING_ROWS = 5_000
WINDOW_TOKENS = 64
# Smoothing weight for interpolating each domain's token frequencies with the mean across domains.
SHARED_WEIGHT = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes domain classifier. ``log_likelihoods`` has a row per token id and a column per domain."""

    domains: tuple[str, ...]
    tokenizer: str
    log_likelihoods: np.ndarray

    def posteriors(self, ids: np.ndarray) -> np.ndarray:
        """Return a text's expected domain proportions. Windows are scored independently to handle mixed-domain text."""
        if not len(ids):
            return np.full(len(self.domains), 1 / len(self.domains))
        starts = np.arange(0, len(ids), WINDOW_TOKENS)
        window_posteriors = softmax(
            np.add.reduceat(self.log_likelihoods.take(ids, axis=0), starts).astype(
                float
            )
        )
        return (
            np.minimum(len(ids) - starts, WINDOW_TOKENS) @ window_posteriors / len(ids)
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    tokenizer: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DomainClassifier:
    """Fit on at most ``max_rows`` documents whose ``label`` in ``labels`` is one of ``domains``.

    Only counts per token id and domain are collected to the driver. Domains without labelled text are dropped.
    If no domain has labelled text, all are retained and the classifier predicts a uniform distribution.
    """
    domains, vocab_size = list(domains), Tokenizer.from_str(tokenizer).get_vocab_size()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        partition_counts = np.zeros((len(domains), vocab_size), np.int64)
        for batch in batches:
            for label, ids in zip(
                batch["label"].to_pylist(), encoder.encode(batch["text"])
            ):
                np.add.at(partition_counts[domains.index(label)], ids, 1)
        flat_indices = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            [flat_indices, partition_counts.ravel()[flat_indices]], ["cell", "uses"]
        )

    sample_df = sample_labelled_documents(
        docs, labels.filter(F.col("label").isin(domains)), max_rows
    )
    # Repartition the sample to avoid loading the tokenizer in every corpus partition for just a few rows.
    texts_df = sample_df.select("label", utf8().alias("text")).repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    partial_counts_df = texts_df.mapInArrow(count_tokens, "cell long, uses long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros((len(domains), vocab_size))
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    observed_mask = counts.any(axis=1)
    if not observed_mask.any():
        return DomainClassifier(
            tuple(domains), tokenizer, np.zeros((vocab_size, len(domains)), np.float32)
        )

    frequencies = counts[observed_mask] / counts[observed_mask].sum(
        axis=1, keepdims=True
    )
    smoothed = (
        (1 - SHARED_WEIGHT) * frequencies
        + SHARED_WEIGHT * frequencies.mean(axis=0)
        + 1e-9
    )
    observed_domains = tuple(
        domain for domain, is_observed in zip(domains, observed_mask) if is_observed
    )
    return DomainClassifier(
        observed_domains,
        tokenizer,
        np.ascontiguousarray(np.log(smoothed).T, np.float32),
    )


def domain_profile(text: Column | str, classifier: DomainClassifier) -> Column:
    """Return a struct of the full text's ``n_tokens`` and ``posteriors`` (uniform for null or empty text)."""
    arrow_type = pa.struct(
        [("n_tokens", pa.int64()), ("posteriors", pa.list_(pa.float64()))]
    )

    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(classifier.tokenizer)
        for texts in batches:
            yield pa.array(
                [
                    (len(ids), classifier.posteriors(ids))
                    for ids in encoder.encode(texts)
                ],
                arrow_type,
            )

    return F.arrow_udf(profile, "struct<n_tokens:long,posteriors:array<double>>")(
        utf8(text)
    )
