from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.domains import fit_domain_classifier
from quayside.llm.mixing import MixtureConfig, resample_documents, compute_mixing_rates
from quayside.llm.tokens import Encoder
from quayside.session import create_small_df
from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, source string, label string"
DOMAINS = {"en": 0.4, "de": 0.3, "fr": 0.3}
SOURCES = {"big": 2, "small": 1, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng, records = Random(17), []
    for doc_id in range(600):
        language = rng.choices(list(DOMAINS), [6, 2, 2])[0]
        source = rng.choices([*SOURCES], [6, 2, 2])[0]
        records.append(
            (doc_id, make_prose(rng, rng.randint(20, 120), language), source, language)
        )
    records.append(
        (
            600,
            make_prose(rng, 900, "de") + " " + make_prose(rng, 900, "fr"),
            "big",
            None,
        )
    )
    return create_small_df(spark, records, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def classifier(docs, tokenizer):
    return fit_domain_classifier(
        docs, docs.filter("doc_id < 100"), [*DOMAINS, "unseen"], tokenizer
    )


def expected_shares(plan) -> tuple[list[float], list[float], float]:
    """Return the expected token shares by domain and by source, and the output size relative to the corpus."""
    sampled_tokens = np.array([row.rate * row.n_tokens for row in plan])
    domain_shares = (
        sampled_tokens @ [row.posteriors for row in plan] / sampled_tokens.sum()
    )
    source_shares = [
        sampled_tokens @ [row.source == name for row in plan] / sampled_tokens.sum()
        for name in SOURCES
    ]
    return (
        domain_shares.tolist(),
        source_shares,
        sampled_tokens.sum() / sum(row.n_tokens for row in plan),
    )


def test_expected_shares_match_domain_and_source_targets(docs, classifier):
    plan = sorted(
        compute_mixing_rates(
            docs, classifier, MixtureConfig(DOMAINS, SOURCES, budget=1.5)
        ).collect()
    )
    assert classifier.domains == tuple(DOMAINS)
    predicted = [classifier.domains[np.argmax(row.posteriors)] for row in plan[100:600]]
    assert predicted == [row.label for row in sorted(docs.collect())[100:600]]
    assert plan[600].posteriors == pytest.approx([0, 0.5, 0.5], abs=0.1)
    domain_shares, source_shares, size_ratio = expected_shares(plan)
    assert [*domain_shares, *source_shares, size_ratio] == pytest.approx(
        [0.4, 0.3, 0.3, 0.5, 0.25, 0.25, 1.5], abs=1e-3
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan)
    assert sum(row.copies for row in plan) == pytest.approx(
        sum(row.rate for row in plan), rel=0.05
    )


def test_budget_shrinks_to_meet_targets_without_upsampling(docs, classifier):
    plan = compute_mixing_rates(
        docs, classifier, MixtureConfig(DOMAINS, SOURCES, budget=None, max_rate=1)
    ).collect()
    domain_shares, source_shares, size_ratio = expected_shares(plan)
    assert [*domain_shares, *source_shares] == pytest.approx(
        [0.4, 0.3, 0.3, 0.5, 0.25, 0.25], abs=1e-3
    )
    assert 0.4 < size_ratio < 1 and 0.9 < max(row.rate for row in plan) <= 1


def make_uniform_docs(spark, groups):
    """Create `count` documents for each (language, source, count) group, reusing one text per language."""
    texts = {language: make_prose(Random(19), 30, language) for language in DOMAINS}
    records = [
        (texts[language], source, language)
        for language, source, count in groups
        for _ in range(count)
    ]
    return create_small_df(
        spark, [(doc_id, *record) for doc_id, record in enumerate(records)], SCHEMA
    ).coalesce(2)


def test_single_null_source_row_barely_changes_output_size(spark, classifier):
    groups = [("en", f"s{i}", 100) for i in range(20)]
    config = MixtureConfig({"en": 1}, budget=None, max_rate=1)
    baseline_plan, null_source_plan = (
        compute_mixing_rates(
            make_uniform_docs(spark, groups + extra_groups), classifier, config
        ).collect()
        for extra_groups in ([], [("en", None, 1)])
    )
    assert expected_shares(null_source_plan)[2] == pytest.approx(
        expected_shares(baseline_plan)[2], abs=0.005
    )
    assert [
        row.rate for row in null_source_plan if row.source is None
    ] == pytest.approx([1], abs=0.01)


def test_rare_language_is_fully_retained_and_others_keep_target_ratio(
    spark, classifier
):
    imbalanced = make_uniform_docs(
        spark, [("en", "big", 600), ("de", "big", 395), ("fr", "big", 5)]
    )
    plan = compute_mixing_rates(
        imbalanced, classifier, MixtureConfig(DOMAINS, budget=None, max_rate=1)
    ).collect()
    (en_share, de_share, _), _, size_ratio = expected_shares(plan)
    assert size_ratio > 0.8 and en_share / de_share == pytest.approx(4 / 3, abs=0.01)
    assert [row.rate for row in plan if row.doc_id >= 995] == pytest.approx(
        [1] * 5, abs=0.01
    )


def test_every_source_meets_its_target_under_skew(spark, classifier):
    sizes = {"big": 300, None: 2} | {f"s{i}": 1 + i % 3 for i in range(300)}
    skewed = make_uniform_docs(spark, [("en", *source) for source in sizes.items()])
    shares = Counter()
    for row in compute_mixing_rates(
        skewed, classifier, MixtureConfig({"en": 1})
    ).collect():
        shares[row.source] += row.rate / sum(sizes.values())
    total_weight = sum(size**0.7 for size in sizes.values())
    assert dict(shares) == pytest.approx(
        {name: size**0.7 / total_weight for name, size in sizes.items()}, rel=1e-3
    )


def test_rates_stay_within_bounds_when_targets_are_infeasible(docs, classifier):
    plan = compute_mixing_rates(
        docs, classifier, MixtureConfig({"de": 1}, {None: 1}, max_rate=2)
    ).collect()
    assert all(0 <= row.rate <= 2 for row in plan) and all(
        row.rate == 2 for row in plan if row.posteriors[1] > 0.9
    )


def test_resamples_edge_case_rows_as_planned_and_preserves_columns(spark, classifier):
    records = [
        (doc_id, text, [None, "a"][len(text or "") % 2], None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    df = (
        create_small_df(spark, records, SCHEMA)
        .withColumns({"copies": F.lit("mine"), "key": F.lit(1)})
        .coalesce(1)
    )
    config = MixtureConfig({"en": 1}, source_exponent=1, budget=2.5)
    plan = compute_mixing_rates(df, classifier, config).collect()
    expected = Counter()
    for row in plan:
        expected[row.doc_id, "mine", 1] += row.copies
    assert (
        len(plan) == len(EDGE_CASE_ROWS)
        and expected[901, "mine", 1] == expected[902, "mine", 1] == 0
    )
    resampled = resample_documents(df, classifier, config)
    assert (
        resampled.columns == df.columns
        and Counter(collect_rows(resampled.select("doc_id", "copies", "key")))
        == +expected
        != {}
    )


def test_handles_empty_input_and_no_labels(docs, tokenizer):
    classifier = fit_domain_classifier(
        docs.limit(0), docs.limit(0), list(DOMAINS), tokenizer
    )
    assert resample_documents(
        docs.limit(0), classifier, MixtureConfig(DOMAINS)
    ).isEmpty()
    _, source_shares, _ = expected_shares(
        compute_mixing_rates(
            docs, classifier, MixtureConfig(DOMAINS, SOURCES)
        ).collect()
    )
    assert source_shares == pytest.approx([0.5, 0.25, 0.25], abs=1e-3)


def test_fit_loads_tokenizer_at_most_once_per_core_regardless_of_partitioning(
    spark, tokenizer, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    loads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "quayside.llm.domains.Encoder",
        lambda tokenizer_json: loads.add(1) or Encoder(tokenizer_json),
    )
    df = spark.range(0, 6 * cores, numPartitions=3 * cores)
    df = df.selectExpr("id AS doc_id", "concat('text ', id) AS text", "'en' AS label")
    assert fit_domain_classifier(df, df, ["en", "de"], tokenizer).domains == ("en",)
    assert 0 < loads.value <= cores
