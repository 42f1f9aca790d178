import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quayside.llm.batches import CHUNK_BYTES
from quayside.llm.covering import covering_masks, find_hamming_edges
from quayside.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from quayside.session import clone_session, create_small_df
from tests.llm.texts import EDGE_CASE_ROWS, make_prose
from tests.support import assert_rows_equal, collect_rows


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def pairs_within_hamming_radius(fingerprints, radius=4):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def test_shingles_span_chunk_boundaries(corpus):
    wide_gap = " " * (2 * CHUNK_BYTES + 1)
    long_word = "X" * (CHUNK_BYTES + 1)
    texts = [
        wide_gap.join("abcdefg"[:n_words]) + wide_gap for n_words in (0, 1, 3, 4, 5, 7)
    ]
    texts += [f"a {long_word} b\n{long_word}\tc d", make_prose(Random(5), 50_000)]
    result = corpus(enumerate(texts)).select("doc_id", simhash("text"))
    assert_rows_equal(result, list(enumerate(map(plain_simhash, texts))))


@pytest.mark.parametrize(("radius", "seed"), [(0, 0), (1, 0), (3, 2), (4, 0), (4, 1)])
def test_masks_cover_every_bit_difference_within_radius(radius, seed):
    bits = np.uint64(1) << np.array(list(combinations(range(64), radius)), np.uint64)
    masks = np.array(covering_masks(radius, seed)).view(np.uint64)
    assert (bits.sum(axis=1, dtype=np.uint64)[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("bucket_size", [2048, 100])
def test_connected_components_match_brute_force_with_skewed_buckets(spark, bucket_size):
    rng = Random(4)
    centre = rng.getrandbits(64)
    ignored_bits = ~covering_masks(4)[0] % 2**64
    hot_bucket = [
        centre ^ rng.getrandbits(64) & rng.getrandbits(64) & ignored_bits
        for _ in range(700)
    ]
    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 4, 5])))
        )
    fingerprints = sorted(set(map(signed, hot_bucket + chain)))
    small_batch_session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 300}
    )
    df = create_small_df(small_batch_session, zip(fingerprints), "fingerprint long")
    expected = reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints)
    )
    assert (
        reference_components(
            fingerprints, collect_rows(find_hamming_edges(df, 4, bucket_size))
        )
        == expected
    )
    assert 50 < len(set(expected.values())) < len(fingerprints) - 200


@pytest.fixture(scope="module")
def documents():
    rng, docs = Random(5), []
    for _ in range(12):
        words = make_prose(rng, 700).split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            docs.append(" ".join(words))
    docs += [
        docs[0].upper().replace(" ", "\n"),
        *["A third of the rows are this one."] * 40,
    ]
    rng.shuffle(docs)
    return [*enumerate(docs), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected(documents):
    hashed = [(doc_id, plain_simhash(text)) for doc_id, text in documents]
    groups = reference_components(
        [value for _, value in hashed],
        pairs_within_hamming_radius(value for _, value in hashed),
    )

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in hashed
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    assert any(len(group) > 2 for group in groups.values())
    return [(doc_id, value, get_min_doc_id(value)) for doc_id, value in hashed]


def test_near_duplicate_groups_match_brute_force(corpus, documents, expected):
    assert_rows_equal(
        find_near_duplicate_groups(
            corpus(documents).withColumn("fingerprint", F.lit("x"))
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    corpus, documents, expected
):
    docs = corpus(documents).withColumns({"key": F.lit("k"), "Copy": F.lit(7)})
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    # doc_id 905 has two unrelated texts, which form separate groups with the same group id.
    assert_rows_equal(
        deduplicated.drop("text"),
        [(min_id, "k", 7) for min_id in (*{min_id for _, _, min_id in expected}, 905)],
    )


def test_handles_empty_input(corpus):
    assert (
        find_near_duplicate_groups(corpus([])).isEmpty()
        and drop_near_duplicates(corpus([])).isEmpty()
    )
