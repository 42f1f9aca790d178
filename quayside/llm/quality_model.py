"""A quality classifier: gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

import string
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import elementwise_udf, iter_text_chunks
from quayside.llm.boosting import BoostingConfig, BoostedTrees, fit_boosted_trees
from quayside.llm.corpus import sample_labelled_documents, utf8

MAX_TRAINING_ROWS = 50_000

BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "bars": b"|",
    "symbols": b"#$%&*+<=>@\\^_`~",
    "brackets": b"()[]{}",
}
BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()], float
)


def _encode_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as integer ids to save memory. Return the id sequence and the word length for each id."""
    vocabulary: dict[bytes, int] = defaultdict(count().__next__)
    word_ids = np.fromiter(
        map(
            vocabulary.__getitem__,
            chain.from_iterable(map(bytes.split, iter_text_chunks(text))),
        ),
        np.int64,
    )
    return word_ids, np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))


def compute_text_statistics(text: bytes) -> dict[str, float]:
    """Compute length, repetition, line and character statistics that need no word list."""
    word_ids, lengths = _encode_words(text)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    counts = np.bincount(word_ids)
    base = len(lengths) | 1
    trigrams = np.sort((word_ids[:-2] * base + word_ids[1:-1]) * base + word_ids[2:])
    n_words, n_lines, n_bytes = (
        max(len(items), 1) for items in (word_ids, lines, text)
    )
    byte_counts = sum(
        np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
        for chunk in iter_text_chunks(text)
    )
    return {
        "words": len(word_ids),
        "words_per_line": len(word_ids) / n_lines,
        "mean_word_length": counts @ lengths / n_words,
        "short_words": counts @ (lengths <= 3) / n_words,
        "long_words": counts @ (lengths > 20) / n_words,
        "distinct_words": len(counts) / n_words,
        "single_words": np.count_nonzero(counts == 1) / max(len(counts), 1),
        "commonest_word": counts.max(initial=0) / n_words,
        "word_entropy": counts @ np.log(n_words / counts) / n_words,
        "stutters": np.count_nonzero(word_ids[1:] == word_ids[:-1]) / n_words,
        "repeated_triples": np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "closed_lines": sum(line[-1] in b'.!?"' for line in lines) / n_lines,
        **dict(zip(BYTE_CLASSES, BYTE_CLASS_MASKS @ byte_counts / n_bytes)),
    }


N_FEATURES = len(compute_text_statistics(b""))


def _extract_features(text: bytes) -> np.ndarray:
    return np.fromiter(compute_text_statistics(text).values(), float)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit the model on at most ``max_rows`` documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Features are computed on the executors, so no text is collected to the driver. An id with
    several texts counts once. Null labels are ignored; with no labels, every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_rows)
    featurized = sample.withColumn(
        "features", elementwise_udf(_extract_features, "array<double>")(utf8())
    )
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    return fit_boosted_trees(
        features, examples["label"].to_numpy().astype(float), config
    )


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Return the probability of label 1 for the full, untruncated text. Null is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = np.reshape(
            [_extract_features(text.as_py()) for text in texts], (-1, N_FEATURES)
        )
        return pa.array(model.probabilities(features))

    return F.arrow_udf(score_batch, "double")(utf8(text))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the ``score`` column using ``quality_score``, without a shuffle.

    Identical texts get the same score, duplicate rows are preserved, and empty input gives empty output.
    """
    return docs.withColumn("score", quality_score("text", model))
