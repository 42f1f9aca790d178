"""Tests for the corpus queries and pipeline with production settings on sample data. The injected email is fake."""

import zlib
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.corpus import read_table
from quayside.session import materialize, create_small_df
from tests.llm.test_line_rules import MEASURES, reference_measures
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.llm.test_simhash import plain_simhash
from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from tests.support import assert_rows_equal, collect_rows, sample_archive

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_f1_on_held_out_labels(spark, query, label, least):
    folder = sample_archive("sf0.1")
    predictions = (
        query(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    assert (
        predictions.selectExpr(
            f"2 * sum(predicted * {label}) / sum(predicted + {label})"
        ).first()[0]
        >= least
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, folds, fold):
    folder = sample_archive("sf0.01")
    (tmp_path / "documents.parquet").symlink_to(Path(folder, "documents.parquet"))
    is_held_out = f"crc32(string(doc_id)) % {folds} = {fold}"
    flipped_labels = (
        f"IF({is_held_out}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    read_table(spark, folder, "labels").selectExpr(
        "doc_id", *flipped_labels
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_rows(query(spark, str(tmp_path))) == collect_rows(
        query(spark, folder)
    )


def test_sample_digests_match_reference_implementations(spark, tokenizer):
    folder = sample_archive("sf0.001")
    reference_tokenizer = Tokenizer.from_str(tokenizer)
    hashes = []
    measures = []
    pii_findings = []
    chunks = []
    for doc_id, text in collect_rows(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ):
        spans, ids = reference_spans(text), np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        digest = sha256(
            ",".join("{kind}:{start}:{end}".format(**span) for span in spans).encode()
        ).hexdigest()
        hashes.append((doc_id, f"{plain_simhash(text) % 2**64:016x}"))
        measures.append((doc_id, *reference_measures(text)))
        pii_findings.append(
            (
                doc_id,
                *(
                    sum(span["kind"] == kind for span in spans)
                    for kind in REFERENCE_RULES
                ),
                digest,
            )
        )
        chunks += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]), len(ids))
            for start in range(0, len(ids), 2048)
        ]
    assert_rows_equal(
        queries.simhash_groups(spark, folder).drop("component_id"), hashes
    )
    assert_rows_equal(
        queries.line_rule_verdicts(spark, folder).select("doc_id", *MEASURES), measures
    )
    assert_rows_equal(queries.personal_data(spark, folder).drop("spans"), pii_findings)
    assert_rows_equal(
        queries.packed_documents(spark, folder).select(
            "doc_id", "start", "ids_crc32", "doc_tokens"
        ),
        chunks,
    )


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(18)
    folder = sample_archive("sf0.001")
    texts = [make_prose(rng, 90) + " Write to someone@example.org." for _ in range(120)]
    texts += [texts[0], texts[1].upper(), " | ".join(texts[2].split()), "Too short."]
    records = [
        (n, text, "en", "small" if n % 6 == 0 else "big", len(text))
        for n, text in enumerate(texts)
    ]
    results = [create_small_df(spark, records, DOCUMENTS_SCHEMA)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    _, cleaned, deduplicated, redacted, mixed, packed = (
        sorted(row.doc_id for row in result.collect()) for result in results
    )
    assert cleaned == list(range(122)) and deduplicated == redacted == list(range(120))
    assert 60 < len(set(mixed)) == len(mixed) < 110 and packed == mixed
    assert (
        results[4]
        .filter("NOT endswith(text, 'Write to [EMAIL].') OR n_chars != length(text)")
        .isEmpty()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    folder = sample_archive("sf0.001")
    colliding_columns = dict.fromkeys(
        ["key", "copy", "copies", "report", "spans", "label", "start"], F.lit("mine")
    )
    docs = create_small_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    ).withColumns(colliding_columns)
    result = stage(spark, docs.coalesce(1), folder)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert {row.doc_id for row in result.collect()} <= {
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    }
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_full_pipeline_packs_sequences_efficiently(spark):
    chunks = corpus_pipeline.run(spark, sample_archive("sf0.001"))
    assert (
        chunks.selectExpr("sum(length) / count(DISTINCT sequence_id) / 2048").first()[0]
        > 0.9
    )
