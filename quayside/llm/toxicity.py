"""Toxicity classification by compression distance: compare text windows' sizes under two zstandard dictionaries.

Most words in a toxic document are non-toxic. Two design choices keep them from diluting the signal:

- Each dictionary is trained on discriminative words. The toxic dictionary holds words whose stems
  are far more common in toxic documents. The ordinary one holds words from non-toxic documents,
  prioritizing those that the toxic dictionary would also compress.
- A window is one word, or a slice of a longer token, so each saving is independent of the surrounding text.

Windows that save at least one, two, three... bytes are counted. A logistic regression, fitted on
documents held out from dictionary training, converts these per-threshold counts into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import elementwise_udf, iter_text_chunks
from quayside.llm.corpus import sample_labelled_documents, utf8
from quayside.llm.logistic import fit_logistic, sigmoid
from quayside.operators.joins import lookup
from quayside.session import materialize

MAX_TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 6_000
CALIBRATION_FOLDS = 4

WINDOW_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]{1,32}")
STEM_BYTES = range(4, 13)
# A toxic stem needs this share of its occurrences in toxic documents, and this log-likelihood ratio (in nats).
MIN_TOXIC_SHARE = 0.75
MIN_EVIDENCE = 10.0

LEVEL, MIN_MATCH = 6, 5
# Zstandard leaves very short input uncompressed. A compressible suffix forces it to encode the window too.
PADDING_SUFFIX = b"\1" * 40
SAVED_BYTES = np.arange(1, 6)
MAX_CACHED_WINDOWS = 500_000


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    weights: np.ndarray


def _extract_windows(text: bytes) -> list[bytes]:
    return WINDOW_PATTERN.findall(text.decode(errors="replace").lower().encode())


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        source_size=len(PADDING_SUFFIX),
        dict_size=len(dictionary),
        min_match=MIN_MATCH,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


class CompressionSavings(dict):
    """Bounded cache of the bytes saved per window by the toxic dictionary relative to the ordinary one."""

    def __init__(self, dictionaries: CompressionDictionaries):
        super().__init__()
        self._toxic = _make_compressor(dictionaries.toxic)
        self._ordinary = _make_compressor(dictionaries.ordinary)

    def __missing__(self, window: bytes) -> int:
        if len(self) >= MAX_CACHED_WINDOWS:
            self.clear()
        padded = b" " + window + b" " + PADDING_SUFFIX
        bytes_saved = self[window] = len(self._ordinary(padded)) - len(
            self._toxic(padded)
        )
        return bytes_saved

    def features(self, text: bytes) -> np.ndarray:
        """Return log-scaled features: intercept, text size, and distinct window count and density per threshold."""
        windows = Counter(
            chain.from_iterable(map(_extract_windows, iter_text_chunks(text)))
        )
        meets_threshold = (
            np.fromiter(map(self.__getitem__, windows), int, len(windows))
            >= SAVED_BYTES[:, None]
        )
        counts = np.fromiter(windows.values(), float, len(windows))
        density_pct = 100 * (meets_threshold @ counts) / (counts.sum() + 20)
        return np.log1p(
            [np.e - 1, len(windows) / 100, *meets_threshold.sum(axis=1), *density_pct]
        )


def _make_compression_udf(
    dictionaries: CompressionDictionaries,
    func: Callable[[CompressionSavings, bytes], object],
    return_type: str,
) -> Callable:
    """Build an Arrow UDF that applies ``func`` to each value, reusing one pair of compressors per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        savings = CompressionSavings(dictionaries)
        for batch in batches:
            yield pa.array([func(savings, value.as_py()) for value in batch])

    return F.arrow_udf(process_batches, return_type)


def _build_example(text: bytes) -> dict:
    """Return a text's windows and a MinHash signature that near-duplicates usually share."""
    windows = _extract_windows(text)
    shingles = map(
        b" ".join, zip(*(windows[offset:] for offset in range(min(5, len(windows)))))
    )
    signature = sorted(set(map(zlib.crc32, shingles)))[:2]
    return {
        "signature": signature,
        "text": b" ".join(windows),
        "words": list(dict.fromkeys(windows)),
    }


def _rank_toxic_words(word_counts: DataFrame) -> DataFrame:
    """Rank words that have a toxic stem and occur mostly in toxic documents, strongest evidence first."""
    toxic_count, total_count = word_counts.agg(F.sum("toxic"), F.sum("uses")).first()
    base_rate = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    padded = F.concat("word", F.lit(b" "))
    stemmed = word_counts.withColumn(
        "stem",
        F.explode(
            F.array_distinct(F.array(*(padded.substr(1, n) for n in STEM_BYTES)))
        ),
    )

    share = F.sum("toxic") / F.sum("uses")
    non_toxic_term = F.coalesce(
        (1 - share) * F.log((1 - share) / (1 - base_rate)), F.lit(0)
    )
    evidence = F.sum("uses") * (share * F.log(share / base_rate) + non_toxic_term)
    stems = stemmed.groupBy("stem").agg(
        F.when(share >= max(MIN_TOXIC_SHARE, base_rate), evidence).alias("evidence")
    )
    toxic_stems = stems.filter(F.col("evidence") >= MIN_EVIDENCE)
    toxic_words = lookup(
        stemmed.filter(2 * F.col("toxic") > F.col("uses")), toxic_stems, "stem", "inner"
    )
    return (
        toxic_words.groupBy("word")
        .agg(F.max("evidence").alias("evidence"))
        .orderBy(F.desc("evidence"), "word")
    )


def _train_dictionaries(examples: DataFrame, max_words: int) -> CompressionDictionaries:
    occurrences = examples.select(F.explode("words").alias("word"), "label")
    word_counts = occurrences.groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count("*").alias("uses")
    )
    word_counts = materialize(word_counts, "labelled-words")
    toxic_content = _build_dictionary_content(_rank_toxic_words(word_counts), max_words)

    has_savings = (
        _make_compression_udf(
            CompressionDictionaries(toxic_content, b""),
            CompressionSavings.__getitem__,
            "long",
        )("word")
        > 0
    )
    ordinary_words = word_counts.filter(2 * F.col("toxic") <= F.col("uses")).withColumn(
        "shortened", has_savings
    )
    return CompressionDictionaries(
        toxic_content,
        _build_dictionary_content(
            ordinary_words.orderBy(F.desc("shortened"), F.desc("uses"), "word"),
            max_words,
        ),
    )


def _build_dictionary_content(ranked_words: DataFrame, max_words: int) -> bytes:
    """Concatenate the top words with the highest ranked last, where back-references are cheapest."""
    return b"".join(
        b" %b " % row.word for row in reversed(ranked_words.take(max_words))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    dictionary_words: int = DICTIONARY_WORDS,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Exact duplicates and most near-duplicates count once. A quarter of the sample is held out to calibrate
    dictionaries trained on the rest. The final dictionaries, of up to ``dictionary_words`` words each, use
    the full sample. Null labels are ignored. If there are no toxic labels, every score is low.
    """
    parse_udf = elementwise_udf(
        _build_example, "struct<signature:array<long>,text:binary,words:array<binary>>"
    )
    parsed = sample_labelled_documents(docs, labels, max_rows).select(
        "label", parse_udf(utf8()).alias("example")
    )
    deduplicated = parsed.groupBy("label", "example.signature").agg(
        F.min("example").alias("example")
    )
    examples = materialize(
        deduplicated.select("label", "example.*"), "toxicity-examples"
    )

    is_calibration = F.pmod(F.xxhash64("signature"), F.lit(CALIBRATION_FOLDS)) == 0
    trial_dictionaries = _train_dictionaries(
        examples.filter(~is_calibration), dictionary_words
    )
    features = _make_compression_udf(
        trial_dictionaries, CompressionSavings.features, "array<double>"
    )("text").alias("features")
    calibration_set = (
        examples.filter(is_calibration)
        .select(features, "label", "signature")
        .orderBy("signature", "label")
    )
    calibration_set = calibration_set.take(max_rows)
    prior = np.array([-3.0, 0.0, *np.full(2 * len(SAVED_BYTES), 0.5)])
    feature_matrix = np.reshape(
        [row.features for row in calibration_set], (-1, len(prior))
    )
    weights = fit_logistic(
        feature_matrix,
        np.array([row.label for row in calibration_set]),
        np.ones(len(feature_matrix)),
        prior,
        l2=1.0,
    )
    return ToxicityModel(_train_dictionaries(examples, dictionary_words), weights)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability of label 1, using every window without truncation. Null is scored as empty text."""

    def predict_probability(savings: CompressionSavings, value: bytes) -> float:
        return float(sigmoid(savings.features(value) @ model.weights))

    return _make_compression_udf(model.dictionaries, predict_probability, "double")(
        utf8(text)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column using ``toxicity_score``, without a shuffle.

    Identical texts get the same score, duplicate rows are preserved, and empty input gives empty output.
    """
    return docs.withColumn("score", toxicity_score("text", model))
