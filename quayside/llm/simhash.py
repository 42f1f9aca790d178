"""Near-duplicate documents by SimHash (Charikar, 2002), with no link missed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import elementwise_udf, iter_text_chunks
from quayside.llm.corpus import row_key, unused_column_name, utf8
from quayside.llm.covering import BUCKET_SIZE, find_hamming_edges
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup
from quayside.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """All shingles, a stretch of the text at a time, so that the words of a long text are never held at once."""
    words: list[bytes] = []
    for stretch in iter_text_chunks(text):
        if arrived := stretch.lower().split():
            words = words[max(len(words) - shingle_words + 1, 0) :] + arrived
            yield map(b" ".join, zip(*(words[skip:] for skip in range(shingle_words))))
    if 0 < len(words) < shingle_words:
        yield [b" ".join(words)]


def _simhash(text: bytes, shingle_words: int) -> int:
    votes, n_shingles = np.zeros(64, np.uint32), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return np.packbits(votes > n_shingles // 2).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The bits that are set in the XXH64 of over half of a text's word shingles.

    A to Z are lower-cased, and words end at ASCII white space. A text with too few words is one
    shingle. A null text, or one without words, has fingerprint 0.
    """
    return elementwise_udf(partial(_simhash, shingle_words=shingle_words), "long")(
        utf8(text)
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Per row: ``doc_id``, ``key``, ``fingerprint`` and the ``first`` row of its group."""
    hashed = docs.select(
        "doc_id",
        row_key().alias("key"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    hashed = materialize(hashed, "simhashes")
    # From here on, any number of copies is one row.
    precedence = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(precedence).alias("first")),
        "distinct-simhashes",
    )

    components = connected_components(
        find_hamming_edges(distinct, max_distance, bucket_size)
    )
    placed = lookup(
        distinct, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    placed = materialize(
        placed.withColumn("component", F.coalesce("component", "fingerprint")),
        "components",
    )
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"))
    return lookup(
        hashed, lookup(placed.drop("first"), firsts, "component"), "fingerprint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """One row per input row: ``doc_id``, its ``fingerprint`` and the ``component_id`` of its group.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and a group
    is named by the smallest ``doc_id`` that links reach. Texts without words have fingerprint 0 and
    link like any other. A null id never names a group unless all its ids are null. Repeated rows
    are each returned, an empty table gives no rows, and other columns are ignored. Only
    fingerprints are shuffled, so the length of a text matters only while it is hashed.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_size)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Exactly one row, with all its columns, of each of the ``near_duplicate_groups``: that with the smallest id.

    Rows that tie on the id are told apart by a hash of their content.
    """
    key = unused_column_name(docs, "key")
    copy = unused_column_name(docs, "copy")
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_size)
    firsts = grouped.select(F.col("first.key").alias(key)).distinct()
    rest = F.to_json(F.struct("*").dropFields("text"))
    # The rank filter also runs before the shuffle, which the join then shares.
    once = docs.withColumns({key: row_key(), copy: F.xxhash64(rest)})
    once = once.withColumn(
        copy, F.row_number().over(Window.partitionBy(key).orderBy(copy))
    ).filter(F.col(copy) == 1)
    return once.join(firsts, key).drop(key, copy)
