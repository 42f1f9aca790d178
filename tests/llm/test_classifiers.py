"""Tests for the quality and toxicity classifiers. The junk and toxic texts are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.boosting import BoostingConfig, fit_boosted_trees
from quayside.llm.corpus import sample_labelled_documents
from quayside.llm.quality_model import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from quayside.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_prose
from tests.support import collect_rows

INSULTS = ["blockhead", "nincompoop", "numbskull", "dunderhead"]


def make_junk_text(rng: Random) -> str:
    words = make_prose(rng, rng.randint(20, 200)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words[:9] * 9))]
    )


def make_toxic_text(rng: Random, insults=INSULTS) -> str:
    words = make_prose(rng, rng.randint(20, 200)).split() + rng.sample(insults, 3)
    rng.shuffle(words)
    return " ".join(words)


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    points = np.random.RandomState(0).rand(4000, 5)
    targets = ((points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)).astype(float)
    model = fit_boosted_trees(points[:3000], targets[:3000], BoostingConfig(depth=3))
    assert ((model.probabilities(points[3000:]) > 0.5) == targets[3000:]).mean() > 0.97

    def traverse_tree(point, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = np.array(
        [
            model.bias + sum(traverse_tree(point, *tree) for tree in trees)
            for point in points[:50]
        ]
    )
    assert model.probabilities(points[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_sample_is_bounded_and_independent_of_partitioning(corpus, labels):
    docs = corpus((n, "text") for n in range(500))
    doc_labels = labels([*((n, 0) for n in range(500)), (None, 1), (3, None)])
    sample = collect_rows(sample_labelled_documents(docs, doc_labels, 20))
    assert len(sample) == 20 and sample == collect_rows(
        sample_labelled_documents(docs.repartition(3), doc_labels.union(doc_labels), 20)
    )


def test_word_statistics_match_reference_counts():
    rng = Random(19)
    for text in [
        *(text or "" for _, text in EDGE_CASE_ROWS),
        *(make_junk_text(rng) for _ in range(20)),
        LONG_TEXT * 2,
    ]:
        words = text.encode().split()
        trigrams = list(zip(words, words[1:], words[2:]))
        totals = {
            "mean_word_length": sum(map(len, words)),
            "short_words": sum(len(word) <= 3 for word in words),
            "long_words": sum(len(word) > 20 for word in words),
            "distinct_words": len(set(words)),
            "stutters": sum(
                word == next_word for word, next_word in zip(words, words[1:])
            ),
            "repeated_triples": len(trigrams) - len(set(trigrams)),
        }
        expected = {name: total / max(len(words), 1) for name, total in totals.items()}
        assert expected.items() <= compute_text_statistics(text.encode()).items()


def test_quality_model_classifies_held_out_documents(corpus, labels):
    rng = Random(9)
    docs = corpus(
        (n, make_prose(rng, rng.randint(20, 200)) if n % 4 else make_junk_text(rng))
        for n in range(600)
    )
    model = fit_quality_model(docs, labels((n, int(n % 4 > 0)) for n in range(400)))
    scores = collect_rows(
        score_quality(docs.filter("doc_id >= 400"), model).select("doc_id", "score")
    )
    assert all((score > 0.5) == (doc_id % 4 > 0) for doc_id, score in scores)


def test_toxicity_model_classifies_held_out_documents_inflections_and_long_text_endings(
    corpus, labels
):
    rng = Random(10)
    texts = [
        make_prose(rng, rng.randint(20, 200)) if n % 5 else make_toxic_text(rng)
        for n in range(600)
    ]
    inflected = make_toxic_text(rng, ["BLOCKHEADS", "nincompoopery", "numbskulled"])
    docs = corpus(
        [
            *enumerate(texts),
            (1000, inflected),
            (1001, LONG_TEXT),
            (1005, f"{LONG_TEXT} {' '.join(INSULTS)}"),
        ]
    )
    model = fit_toxicity_model(docs, labels((n, int(n % 5 == 0)) for n in range(400)))
    scores = collect_rows(
        score_toxicity(docs.filter("doc_id >= 400"), model).select("doc_id", "score")
    )
    assert [
        doc_id for doc_id, score in scores if (score >= 0.3) != (doc_id % 5 == 0)
    ] == []


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
@pytest.mark.parametrize(
    "marks",
    [[], [(901, 1), (902, 0), (904, 0), (904, 1), (905, 1), (906, None), (None, 1)]],
)
def test_scores_edge_case_rows_with_few_or_no_labels(corpus, labels, fit, score, marks):
    docs = corpus(EDGE_CASE_ROWS).withColumns(
        {"score": F.lit("old"), "label": F.lit("mine")}
    )
    model = fit(docs, labels(marks))
    scored = collect_rows(score(docs, model))
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 < value < 1 and label == "mine" for _, _, value, label in scored
    )
    assert len({(text or "", value) for _, text, value, _ in scored}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert score(corpus([]), model).isEmpty()
