import tracemalloc
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.fingerprints import (
    fingerprint,
    fingerprints,
    estimate_jaccard_similarity,
    parse_phrase_levels,
    parse_in_chunks,
    extract_phrases,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_prose
from tests.support import collect_rows


def parse_levels(*texts: bytes):
    offsets = np.cumsum([0, *map(len, texts)])
    return list(parse_phrase_levels(np.frombuffer(b"".join(texts), np.uint8), offsets))


def reference_boundaries(symbols: list[int]) -> list[int]:
    """Compute one level's phrase boundaries with non-vectorized deterministic coin tossing."""
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    labels = [(symbol + length * 0x9E3779B97F4A7C15) % 2**64 for symbol, length in runs]
    for _ in range(4):
        bits = [
            0,
            *(
                ((left ^ right) & -(left ^ right)).bit_length() - 1
                for left, right in zip(labels, labels[1:])
            ),
        ]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    assert max(labels) < 6 and all(
        left != right for left, right in zip(labels, labels[1:])
    )
    peaks = [
        i
        for i in range(2, len(labels) - 1)
        if labels[i - 1] < labels[i] > labels[i + 1]
    ]
    return [sum(length for _, length in runs[:i]) for i in (0, *peaks)]


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"ab",
        b"aaaa",
        b"ab" * 70,
        b"\0\0\1\0",
        make_prose(Random(1), 200).encode(),
    ],
)
def test_phrase_boundaries_match_reference_at_every_level(text):
    symbols, starts = list(text), list(range(len(text)))
    for level in parse_levels(text):
        assert level.starts.tolist() == [
            starts[i] for i in reference_boundaries(symbols)
        ]
        assert level.ends.tolist() == [*level.starts[1:], len(text)]
        symbols, starts = level.names.tolist(), level.starts.tolist()
    assert len(symbols) == 1


def flatten_levels(levels) -> list[tuple]:
    return sorted(
        (height, *phrase)
        for height, level in levels
        for phrase in zip(*(field.tolist() for field in level))
    )


@pytest.mark.parametrize("stretch_bytes", [1, 2, 7, 64, 1000])
def test_chunked_parse_matches_full_parse(stretch_bytes):
    rng = Random(stretch_bytes)
    texts = [b"", b"a", b"ab", b"a" * 300, b"abc" * 200, make_prose(rng, 150).encode()]
    texts += [
        b"".join(rng.choices([b"a", b"b", b"\0", b"a" * 9, b"ab" * 9], k=size))
        for size in range(1, 60, 4)
    ]
    for text in texts:
        chunked_levels = parse_in_chunks(np.frombuffer(text, np.uint8), stretch_bytes)
        assert flatten_levels(chunked_levels) == flatten_levels(
            enumerate(parse_levels(text), 1)
        )


def test_chunked_parse_uses_bounded_memory():
    data = np.random.RandomState(0).randint(97, 123, 8 << 20, np.uint8)
    tracemalloc.start()
    n_roots = sum(level.is_root.sum() for _, level in parse_in_chunks(data))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_roots == 1 and peak < 20 << 20


def test_long_text_fingerprint_matches_full_parse_in_mixed_length_batch(corpus):
    tree = flatten_levels(enumerate(parse_levels(LONG_TEXT.encode()), 1))
    min_hashes = sorted(
        {
            phrase_hash >> 32
            for _, phrase_hash, start, end, _ in tree
            if end - start >= 8
        }
    )[:64]
    docs = corpus(enumerate(["Before.", LONG_TEXT, "After.", ""])).coalesce(1)
    actual = dict(collect_rows(docs.select("doc_id", fingerprint("text"))))
    assert actual[1] == f"{tree[-1][1]:016x}:" + ".".join(
        f"{phrase_hash:08x}" for phrase_hash in min_hashes
    )


def test_interior_phrases_are_shift_invariant(corpus):
    rng = Random(2)
    passage = make_prose(rng, 1500)
    docs = [
        (shift, "x" * shift + passage + make_prose(rng, shift))
        for shift in (0, 1, 2, 7, 100, 1001)
    ]
    phrase_rows = collect_rows(extract_phrases(corpus(docs), min_bytes=8))
    interior_phrases = [
        {
            (level, start - shift, phrase_hash)
            for doc_id, level, start, end, phrase_hash in phrase_rows
            if doc_id == shift
            and level <= 4
            and 2000 < start - shift
            and end - shift < len(passage) - 2000
        }
        for shift, _ in docs
    ]
    assert len(interior_phrases[0]) > 300 and all(
        phrases == interior_phrases[0] for phrases in interior_phrases
    )


def test_fingerprints_are_unique_per_text_and_independent_of_partitioning(corpus):
    edited_text = LONG_TEXT[:-9] + "X" + LONG_TEXT[-8:]
    docs = corpus(
        [*EDGE_CASE_ROWS, (1, edited_text), (2, "a" * 5001), (3, "ab"), (4, "ba")]
    )
    actual = set(collect_rows(docs.coalesce(1).select("text", fingerprint("text"))))
    assert actual == set(
        collect_rows(docs.repartition(5).select("text", fingerprint("text")))
    )
    by_text = dict(actual)
    assert by_text.pop(None) == by_text[""] == "0" * 16 + ":"
    assert len(set(by_text.values())) == len(by_text) == len(actual) - 1


def test_jaccard_estimate_reflects_text_overlap(spark):
    rng = Random(3)
    first, second, third = (make_prose(rng, 2000) for _ in range(3))
    pairs = [
        (first, first),
        (first + second, third + first),
        (first, second),
        ("", None),
        ("", first),
    ]
    fingerprint_pairs = spark.createDataFrame(pairs, "one string, other string").select(
        fingerprints("one", "other").alias("found")
    )
    identical, partial_overlap, unrelated, both_empty, one_empty = (
        row[0]
        for row in fingerprint_pairs.select(
            estimate_jaccard_similarity(F.col("found")[0], F.col("found")[1])
        ).collect()
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert 0.2 < partial_overlap < 0.55 and unrelated < 0.15


def test_extract_phrases_handles_edge_case_rows_and_empty_input(corpus):
    docs = corpus(EDGE_CASE_ROWS).withColumns({"name": F.lit("x"), "start": F.lit("y")})
    roots = collect_rows(
        extract_phrases(docs, min_bytes=10**9).select("doc_id", "start", "end")
    )
    assert sorted(roots, key=repr) == sorted(
        ((doc_id, 0, len(text.encode())) for doc_id, text in EDGE_CASE_ROWS if text),
        key=repr,
    )
    assert (
        extract_phrases(corpus([])).isEmpty()
        and corpus([]).select(fingerprint("text")).isEmpty()
    )
