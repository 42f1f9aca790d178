"""Detect licence notices with a paragraph classifier and validate them against templates.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a known
licence family, another licence or ordinary text. The softmax temperature and the probability threshold
below which a notice is ``unknown`` are calibrated on held-out rows and licences. A family is reported
only if the paragraph also contains most of the n-grams in one of that family's templates.

A paragraph can declare multiple licences, so unless it is ordinary text, each sentence and each match
of a catalog name or notice is also classified separately.

The scan is a single row-level Spark expression with no shuffle or Python UDF. The model is embedded in
the query plan as a hash table whose size depends only on the catalog.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import license_catalog as catalog
from quayside.llm.corpus import sample_labelled_documents, text_or_empty
from quayside.llm.expressions import (
    nested_literal,
    let,
    named_struct,
    with_struct_fields,
    word_windows,
)
from quayside.llm.logistic import fit_sparse_softmax, softmax

FAMILIES = tuple(catalog.LICENSE_NAMES)
UNKNOWN, ORDINARY = "unknown", "ordinary"
CLASSES = (*FAMILIES, UNKNOWN, ORDINARY)

# A paragraph ends at a blank line or a line break after a sentence. Other line breaks are treated as wrapping.
PARAGRAPH_BREAK_PATTERN = r"(?<=[.!?])[ \t\r]*+\n|\n[ \t\r]*+\n"
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s++"
WORD_PATTERN = r"[\p{L}\p{N}]+"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"
# These names appear without the word "License" in lists of licences.
SHORT_NAME_PATTERN = r"(?-i:Apache|BSD|MIT)"
CONJUNCTION_PATTERN = r"(?:\s?/\s?|,\s|\s(?:and|or)\s(?:the\s)?)"
# Sampled paragraphs with none of these keywords are used as negative examples.
LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyr|right|recht|droit|derecho|permi[st]|distribut|prohibit|domain|commons|gpl|\bcc"

MAX_NEGATIVE_ROWS = 1_000
MIN_TEMPLATE_OVERLAP = 0.8
NOTICE_VARIANTS = 16
NGRAM_DROPOUT_RATE = 0.1
NGRAM_NOISE_RATE = 0.2
NUM_BUCKETS = 4096


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier.

    ``bias`` and each n-gram's ``weights`` hold one calibrated logit per class. ``templates`` is indexed by family.
    """

    bias: list[float]
    weights: dict[str, list[float]]
    min_probability: float
    templates: list[list[list[str]]]


def _extract_ngrams(paragraph: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        return F.concat(
            words, word_windows(words, 2, lambda _, *pair: F.concat_ws(" ", *pair))
        )

    return let(
        F.regexp_extract_all(F.lower(paragraph), F.lit(WORD_PATTERN), 0), append_bigrams
    )


def _collect_ngrams_by_text(
    spark: SparkSession, texts: set[str]
) -> dict[str, list[str]]:
    texts_df = spark.range(1, numPartitions=1).select(
        F.explode(nested_literal(sorted(texts), "array<string>")).alias("text")
    )
    return dict(
        texts_df.select(
            "text", F.array_distinct(_extract_ngrams(F.col("text")))
        ).collect()
    )


def _generate_catalog_examples() -> Iterator[tuple[str, str, bool]]:
    """Yield ``(text, label, is_holdout)`` examples. A third of the ``unknown`` licences are held out entirely."""
    versions = cycle(catalog.VERSION_SUFFIXES)
    holdout_flags = cycle([False] * 4 + [True])
    for label, names in {
        **catalog.LICENSE_NAMES,
        UNKNOWN: catalog.OTHER_LICENSE_NAMES,
    }.items():
        for i, name in enumerate(names):
            for template in catalog.DECLARATION_TEMPLATES * 2:
                is_holdout = i % 3 == 1 if label == UNKNOWN else next(holdout_flags)
                yield template.format(name + next(versions)), label, is_holdout
    for label, notices in {
        **catalog.LICENSE_NOTICES,
        ORDINARY: ("", *catalog.HARD_NEGATIVES),
    }.items():
        for notice in notices:
            yield from (
                (notice, label, next(holdout_flags)) for _ in range(NOTICE_VARIANTS)
            )


def _sample_negative_examples(
    docs: DataFrame, vocabulary: list[str], max_rows: int
) -> list[list[str]]:
    """Return the in-vocabulary n-grams of sampled paragraphs that contain no legal keywords.

    ``max_rows`` limits both the documents sampled and the paragraphs returned.
    """
    sample_df = sample_labelled_documents(
        docs, docs.select("doc_id", F.lit(ORDINARY).alias("label")), max_rows
    )
    paragraphs_df = sample_df.select(
        F.explode(F.split("text", PARAGRAPH_BREAK_PATTERN)).alias("text")
    )
    known_ngrams = F.array_intersect(
        _extract_ngrams(F.col("text")), nested_literal(vocabulary, "array<string>")
    )
    negatives_df = paragraphs_df.filter(~F.col("text").rlike(LEGAL_KEYWORD_PATTERN))
    ngrams_df = negatives_df.select(
        F.xxhash64("text").alias("draw"), known_ngrams.alias("grams")
    )
    return [row.grams for row in ngrams_df.distinct().orderBy("draw").take(max_rows)]


def fit_license_model(
    docs: DataFrame, max_negative_rows: int = MAX_NEGATIVE_ROWS
) -> LicenseModel:
    """Fit the classifier on catalog notices and up to ``max_negative_rows`` ordinary paragraphs from ``docs``.

    Notices are augmented with random n-gram dropout, and half are embedded in an ordinary paragraph.
    A few random unigrams from each notice form an extra negative example. If ``docs`` is empty, the
    model is fitted on the catalog alone.
    """
    examples = list(_generate_catalog_examples())
    templates = [
        [*catalog.LICENSE_NAMES[family], *catalog.LICENSE_NOTICES.get(family, ())]
        for family in FAMILIES
    ]
    ngrams_by_text = _collect_ngrams_by_text(
        docs.sparkSession, {text for text, _, _ in examples}.union(*templates)
    )
    vocabulary = sorted(set().union(*ngrams_by_text.values()))
    negatives = _sample_negative_examples(docs, vocabulary, max_negative_rows)
    contexts = negatives + [ngrams_by_text[text] for text in catalog.HARD_NEGATIVES]

    rng = np.random.RandomState(0)
    rows = [(ngrams, ORDINARY, i % 5 == 0) for i, ngrams in enumerate(negatives)]
    for text, label, is_holdout in examples:
        retained = [
            ngram for ngram in ngrams_by_text[text] if rng.rand() >= NGRAM_DROPOUT_RATE
        ]
        context = contexts[rng.randint(len(contexts))] if rng.rand() < 0.5 else []
        rows.append((retained + context, label, is_holdout))
        rows.append(
            (
                [
                    ngram
                    for ngram in retained
                    if " " not in ngram and rng.rand() < NGRAM_NOISE_RATE
                ],
                ORDINARY,
                is_holdout,
            )
        )

    # Feature 0 is the bias.
    feature_index = {ngram: i for i, ngram in enumerate(vocabulary, 1)}
    features = [
        np.unique([0, *map(feature_index.get, ngrams)]) for ngrams, _, _ in rows
    ]
    labels = np.array([CLASSES.index(label) for _, label, _ in rows])
    holdout_mask = np.array([is_holdout for _, _, is_holdout in rows])
    train_features = [
        row for row, is_holdout in zip(features, holdout_mask) if not is_holdout
    ]
    weights = fit_sparse_softmax(
        train_features, labels[~holdout_mask], (len(feature_index) + 1, len(CLASSES))
    )
    logits = np.array([weights[row].sum(axis=0) for row in features])
    temperature, min_probability = _calibrate(
        logits[holdout_mask], labels[holdout_mask]
    )
    bias, *ngram_weights = (weights / temperature).round(3).tolist()
    template_ngrams = [
        [ngrams_by_text[text] for text in family] for family in templates
    ]
    return LicenseModel(
        bias, dict(zip(vocabulary, ngram_weights)), min_probability, template_ngrams
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the softmax temperature that minimises log loss, and a probability threshold.

    The threshold is the lowest one that best separates correct from incorrect family predictions.
    """
    label_idx = np.arange(len(labels)), labels
    temperature = max(
        np.geomspace(0.5, 4, 22),
        key=lambda t: np.log(softmax(logits / t)[label_idx] + 1e-12).sum(),
    )
    family_probs = softmax(logits / temperature)[:, : len(FAMILIES)]
    is_correct = family_probs.argmax(axis=1) == labels
    threshold = max(
        np.arange(30, 96) / 100,
        key=lambda t: ((family_probs.max(axis=1) >= t) == is_correct).sum(),
    )
    return float(temperature), float(threshold)


def _predict_probabilities(ngrams: Column, model: LicenseModel) -> Column:
    buckets: list[dict[str, int]] = [{} for _ in range(NUM_BUCKETS)]
    for i, ngram in enumerate(model.weights):
        buckets[zlib.crc32(ngram.encode()) % NUM_BUCKETS][ngram] = i
    index_lookup = nested_literal(buckets, "array<map<string,int>>")
    weights = nested_literal(list(model.weights.values()), "array<array<double>>")

    def normalise(exp_logits: Column) -> Column:
        exp_sum = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            exp_sum,
            lambda denominator: F.transform(exp_logits, lambda x: x / denominator),
        )

    def apply_softmax(logits: Column) -> Column:
        exp_logits = let(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )
        return let(exp_logits, normalise)

    ngram_indices = F.transform(
        ngrams,
        lambda ngram: index_lookup[(F.crc32(ngram) % NUM_BUCKETS).cast("int")][ngram],
    )
    return F.aggregate(
        F.array_compact(F.array_distinct(ngram_indices)),
        nested_literal(model.bias, "array<double>"),
        lambda logits, i: F.zip_with(
            logits, weights[i], lambda logit, weight: logit + weight
        ),
        apply_softmax,
    )


def _classify_paragraph(
    paragraph_idx: Column, ngrams: Column, model: LicenseModel, min_overlap: float
) -> Column:
    """Return the predicted licence notice for a paragraph, or null if it is ordinary text."""
    templates = nested_literal(model.templates, "array<array<array<string>>>")

    def classify(probabilities: Column) -> Column:
        probability = F.array_max(F.slice(probabilities, 1, len(FAMILIES)))
        best_idx = (F.array_position(probabilities, probability) - 1).cast("int")
        nearest_family = F.lit(list(FAMILIES))[best_idx]
        overlaps = F.transform(
            templates[best_idx],
            lambda t: F.size(F.array_intersect(ngrams, t)) / F.size(t),
        )

        def build_notice(overlap: Column) -> Column:
            is_confirmed = (probability >= model.min_probability) & (
                overlap >= min_overlap
            )
            return named_struct(
                paragraph=paragraph_idx,
                family=F.when(is_confirmed, nearest_family).otherwise(UNKNOWN),
                nearest=nearest_family,
                probability=probability,
                template_share=overlap,
            )

        return F.when(
            probabilities[CLASSES.index(ORDINARY)] < 0.5,
            let(F.array_max(overlaps), build_notice),
        )

    return let(_predict_probabilities(ngrams, model), classify)


def _build_catalog_pattern() -> str:
    """Build a regex matching any catalog name or notice, longest first so that CC BY does not match in CC BY-SA."""
    texts = chain(
        *catalog.LICENSE_NAMES.values(),
        *catalog.LICENSE_NOTICES.values(),
        catalog.OTHER_LICENSE_NAMES,
    )
    phrases = "|".join(
        sorted(
            (WORD_SEPARATOR_PATTERN.join(re.findall(r"\w+", text)) for text in texts),
            key=len,
            reverse=True,
        )
    )
    leading_name = f"{SHORT_NAME_PATTERN}(?={CONJUNCTION_PATTERN}(?:{phrases}|{SHORT_NAME_PATTERN}))"
    trailing_name = rf"\G(?:[\s-]v?[0-9.]++)?{CONJUNCTION_PATTERN}{SHORT_NAME_PATTERN}"
    return rf"(?iu)(?:(?<![\p{{L}}\p{{N}}])(?:{phrases}|{leading_name})|{trailing_name})(?!{WORD_PATTERN})"


def _detect_notices(
    paragraph_idx: Column, paragraph: Column, model: LicenseModel, min_overlap: float
) -> Column:
    """Return all licence notices in a paragraph, deduplicated by family, or null if it is ordinary text."""
    catalog_pattern = _build_catalog_pattern()

    def classify(text: Column) -> Column:
        return let(
            _extract_ngrams(text),
            lambda ngrams: _classify_paragraph(
                paragraph_idx, ngrams, model, min_overlap
            ),
        )

    def append_if_new_family(acc: Column, notice: Column) -> Column:
        return F.when(F.array_contains(acc.family, notice.family), acc).otherwise(
            F.array_append(acc, notice)
        )

    def add_segment_notices(paragraph_notice: Column) -> Column:
        matches = F.array_distinct(
            F.regexp_extract_all(paragraph, F.lit(catalog_pattern), 0)
        )
        declarations = F.transform(
            matches,
            lambda match: F.format_string("Licensed under the %s license", match),
        )

        def classify_sentence(text: Column) -> Column:
            # If the paragraph has a confirmed licence, treat legal text naming no other licence as part of its terms.
            allow_unknown = (paragraph_notice.family == UNKNOWN) & ~text.rlike(
                catalog_pattern
            )
            return let(
                classify(text),
                lambda notice: F.when(
                    (notice.family != UNKNOWN) | allow_unknown, notice
                ),
            )

        def merge_notices(notices: Column) -> Column:
            any_confirmed = F.exists(notices, lambda notice: notice.family != UNKNOWN)
            should_override = any_confirmed & ~F.array_contains(
                notices.family, paragraph_notice.family
            )
            return F.aggregate(
                notices,
                F.array(
                    F.when(should_override, F.get(notices, 0)).otherwise(
                        paragraph_notice
                    )
                ),
                append_if_new_family,
            )

        sentence_notices = F.transform(
            F.split(paragraph, SENTENCE_BREAK_PATTERN), classify_sentence
        )
        return let(
            F.array_compact(
                F.concat(sentence_notices, F.transform(declarations, classify))
            ),
            merge_notices,
        )

    return let(
        classify(paragraph),
        lambda notice: F.when(notice.isNotNull(), add_segment_notices(notice)),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_overlap: float = MIN_TEMPLATE_OVERLAP
) -> DataFrame:
    """Classify each paragraph of ``text`` and add ``licenses`` and ``notices`` columns.

    ``licenses`` is a sorted array of the distinct families in ``notices``. Each notice holds its
    ``paragraph`` index, its ``family`` (or ``unknown``), the most likely family (``nearest``) with its
    ``probability``, and ``template_share``, the fraction of that family's best-matching template found
    in the paragraph. Ties for ``nearest`` are broken by catalog order. A paragraph has at most one
    notice per family, and a notice detected in a segment of the paragraph carries that segment's scores.

    Null or empty text produces no notices, and long text is never truncated. Rows are classified
    independently, so duplicate rows get identical results and empty input gives empty output. Existing
    ``licenses`` and ``notices`` columns are replaced, and all other columns are preserved.
    """

    def scan_paragraph(paragraph: Column, paragraph_idx: Column) -> Column:
        return _detect_notices(paragraph_idx, paragraph, model, min_overlap)

    def summarise(notices: Column) -> Column:
        return named_struct(
            licenses=F.sort_array(F.array_distinct(notices.family)), notices=notices
        )

    paragraph_notices = F.array_compact(
        F.transform(F.split(text_or_empty(), PARAGRAPH_BREAK_PATTERN), scan_paragraph)
    )
    return with_struct_fields(docs, let(F.flatten(paragraph_notices), summarise))
