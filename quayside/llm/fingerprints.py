"""Document fingerprinting using locally consistent parsing.

A text is parsed bottom-up into a tree of phrases. At each level, symbols are run-length encoded,
deterministic coin tossing (Cole and Vishkin, 1986) reduces them to six labels, and a phrase starts
at every local maximum of the labels. A phrase is identified by a hash of its children (its ``name``).
Each boundary depends only on a few neighbouring symbols, so a passage has the same interior phrases
regardless of its position (Mehlhorn, Sundar and Uhrig, 1997). For the same reason, a long text can
be parsed in chunks with bounded memory and still produce the same tree.

A fingerprint has the format ``<root>:<hash>.<hash>...``. The root hash covers the whole text and
identifies exact duplicates. The rest is a bottom-k sketch of the phrase hashes from all levels, used
to estimate the similarity of two texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import byte_sizes, flatten_binary_array, slice_by_size
from quayside.llm.corpus import utf8
from quayside.llm.expressions import let

SKETCH_SIZE = 64
# Shorter phrases are word fragments, which even unrelated texts share.
MIN_PHRASE_BYTES = 8
# Four rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 labels.
COIN_TOSS_ROUNDS = 4
SUB_BATCH_BYTES = 1 << 17

RUN_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_HASH_MULTIPLIER = np.uint64(0xD1B54A32D192ED03)


class PhraseLevel(NamedTuple):
    """The phrases at one tree level across concatenated texts. ``names`` holds the phrase hashes."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_root: np.ndarray


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def _deterministic_coin_toss(labels: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit that differs from its left neighbour."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[is_first] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _find_phrase_starts(symbols: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the start index of each phrase. Adjacent symbols within a text must differ.

    Every phrase has at least two symbols, unless its text has only one.
    """
    labels = symbols
    for _ in range(COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, is_first)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return np.flatnonzero(
        is_first | is_local_max & ~np.roll(is_first, 1) & ~np.roll(is_first, -1)
    )


def _hash_phrases(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of the symbols in each phrase, given the phrase start indices."""
    positions = np.arange(len(symbols)) - np.repeat(
        starts, np.diff(starts, append=len(symbols))
    )
    return np.add.reduceat(
        _splitmix64_finalize(
            symbols + positions.view(np.uint64) * POSITION_HASH_MULTIPLIER
        ),
        starts,
    )


def parse_phrase_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[PhraseLevel]:
    """Yield the phrase levels of all texts in ``data`` bottom-up, dropping each text once its root is emitted."""
    symbols, starts = data, np.arange(len(data), dtype=np.int32)
    ends = starts + 1
    is_first = np.zeros(len(data), bool)
    is_first[offsets[offsets < len(data)]] = True
    while len(symbols):
        run_starts = np.flatnonzero(is_first | (symbols != np.roll(symbols, 1)))
        run_hashes = (
            symbols[run_starts]
            + np.diff(run_starts, append=len(symbols)).view(np.uint64)
            * RUN_HASH_MULTIPLIER
        )
        boundaries = _find_phrase_starts(run_hashes, is_first[run_starts])
        symbols = _hash_phrases(run_hashes, boundaries)

        boundaries = run_starts[boundaries]
        starts, ends, is_first = (
            starts[boundaries],
            ends[np.roll(boundaries, -1) - 1],
            is_first[boundaries],
        )
        is_root = is_first & np.roll(is_first, -1)
        yield PhraseLevel(symbols, starts, ends, is_root)
        if is_root.any():
            symbols, starts, ends, is_first = (
                values[~is_root] for values in (symbols, starts, ends, is_first)
            )


class _StreamingLevel:
    """Incremental parser for one tree level of a text of ``size`` bytes.

    Buffers only the incomplete phrase and the few runs that precede it.
    """

    def __init__(self, size: int):
        self._size, self._head = size, 0
        self._names = np.empty(0, np.uint64)
        self._starts = self._lengths = np.empty(0, np.int64)

    def extend(
        self, symbols: np.ndarray, starts: np.ndarray, is_last: bool
    ) -> PhraseLevel:
        """Append one or more symbols and return the phrases that later input can no longer change."""
        lengths = np.append(self._lengths, np.ones(len(symbols), np.int64))
        symbols, starts = np.append(self._names, symbols), np.append(
            self._starts, starts
        )
        run_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        symbols, starts, lengths = (
            symbols[run_starts],
            starts[run_starts],
            np.add.reduceat(lengths, run_starts),
        )
        run_hashes = symbols + lengths.view(np.uint64) * RUN_HASH_MULTIPLIER
        candidates = _find_phrase_starts(run_hashes, run_starts == 0)
        # The last run may still grow, which could also change whether the previous run is a local maximum.
        confirmed = (
            np.append(candidates, len(run_starts))
            if is_last
            else candidates[candidates < len(run_starts) - 2]
        )
        boundaries = np.append(self._head, confirmed[confirmed > self._head])
        byte_offsets = np.append(starts, self._size)[boundaries]

        keep_from = max(boundaries[-1] - COIN_TOSS_ROUNDS - 1, 0)
        self._names, self._starts, self._lengths = (
            values[keep_from:].copy() for values in (symbols, starts, lengths)
        )
        self._head = boundaries[-1] - keep_from
        phrase_hashes = _hash_phrases(
            run_hashes[boundaries[0] : boundaries[-1]], boundaries[:-1] - boundaries[0]
        )
        return PhraseLevel(
            phrase_hashes,
            byte_offsets[:-1],
            byte_offsets[1:],
            np.diff(byte_offsets) == self._size,
        )


def parse_in_chunks(
    data: np.ndarray, chunk_bytes: int = SUB_BATCH_BYTES
) -> Iterator[tuple[int, PhraseLevel]]:
    """Parse one text in chunks, yielding the same phrases as ``parse_phrase_levels`` with their tree height.

    Memory usage scales with the chunk size rather than the text length.
    """
    levels = defaultdict(lambda: _StreamingLevel(len(data)))
    for start in range(0, len(data), chunk_bytes):
        end = min(start + chunk_bytes, len(data))
        symbols = data[start:end]
        starts = np.arange(start, end)
        for height in count(1):
            level = levels[height].extend(symbols, starts, end == len(data))
            yield height, level
            symbols = level.names[~level.is_root]
            starts = level.starts[~level.is_root]
            if not len(symbols):
                break


def _slice_text_batch(texts: pa.Array) -> Iterator[slice]:
    """Yield sub-batch slices that group short texts for parsing and isolate each long text."""
    sizes = byte_sizes(texts)
    for sub_batch in slice_by_size(sizes, SUB_BATCH_BYTES):
        if (
            sizes[sub_batch.start] > SUB_BATCH_BYTES
            and sub_batch.stop > sub_batch.start + 1
        ):
            yield from (
                slice(sub_batch.start, sub_batch.start + 1),
                slice(sub_batch.start + 1, sub_batch.stop),
            )
        else:
            yield sub_batch


def _iter_selected_phrases(
    texts: pa.Array, min_bytes: int
) -> Iterator[tuple[int, np.ndarray, PhraseLevel]]:
    """Yield ``(height, text indices, phrases)`` for roots and phrases of at least ``min_bytes``.

    Phrase offsets are relative to the start of each text.
    """
    data, offsets = flatten_binary_array(texts)
    for height, level in (
        parse_in_chunks(data)
        if len(texts) == 1
        else enumerate(parse_phrase_levels(data, offsets), 1)
    ):
        selected = np.flatnonzero(
            level.is_root | (level.ends - level.starts >= min_bytes)
        )
        hashes, starts, ends, is_root = (values[selected] for values in level)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        yield height, text_idx, PhraseLevel(
            hashes, starts - offsets[text_idx], ends - offsets[text_idx], is_root
        )


def _sorted_distinct(arrays: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(arrays))
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def _compute_fingerprints(
    texts: pa.Array, sketch_names: int, min_bytes: int
) -> Iterator[str]:
    root_hashes = np.zeros(len(texts), np.uint64)
    packed_keys = [np.empty(0, np.uint64)]
    for _, text_idx, level in _iter_selected_phrases(texts, min_bytes):
        root_hashes[text_idx[level.is_root]] = level.names[level.is_root]
        packed_keys.append(text_idx.view(np.uint64) << 32 | level.names >> 32)
        if len(texts) == 1:
            packed_keys = [_sorted_distinct(packed_keys)[:sketch_names]]
    sorted_keys = _sorted_distinct(packed_keys)
    boundaries = np.searchsorted(
        sorted_keys, np.arange(1, len(texts), dtype=np.uint64) << 32
    )
    for root_hash, keys in zip(root_hashes.tolist(), np.split(sorted_keys, boundaries)):
        yield f"{root_hash:016x}:{keys[:sketch_names].astype('>u4').tobytes().hex('.', 4)}"


def fingerprints(
    *texts: Column | str,
    sketch_names: int = SKETCH_SIZE,
    min_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return an array with one fingerprint per column in ``texts``. Duplicates within a batch are parsed once.

    Each fingerprint depends only on its own full text. Null is treated as empty text, which has root
    hash 0 and an empty sketch. Apart from the input itself, memory usage is independent of text length.
    """

    def fingerprint_batch(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        distinct_texts, results = encoded.dictionary, []
        for sub_batch in _slice_text_batch(distinct_texts):
            results += _compute_fingerprints(
                distinct_texts[sub_batch], sketch_names, min_bytes
            )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * num_columns
        return pa.ListArray.from_arrays(
            offsets, pa.array(results, pa.string()).take(encoded.indices)
        )

    num_columns = len(texts)
    return F.arrow_udf(fingerprint_batch, "array<string>")(F.array(*map(utf8, texts)))


def fingerprint(
    text: Column | str,
    sketch_names: int = SKETCH_SIZE,
    min_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return the fingerprint of a single text column. See ``fingerprints``."""
    return fingerprints(text, sketch_names=sketch_names, min_bytes=min_bytes)[0]


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, sketch_names: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Identical texts score 1, including empty ones.
    """

    def estimate(sketches: Column) -> Column:
        bottom_k = F.slice(
            F.sort_array(F.array_union(sketches[0], sketches[1])), 1, sketch_names
        )
        intersection = F.array_intersect(sketches[0], sketches[1])
        return let(
            bottom_k,
            lambda sample: F.size(F.array_intersect(sample, intersection))
            / F.size(sample),
        )

    return let(
        F.array(
            *(
                F.split(F.substring_index(column, ":", -1), r"\.")
                for column in (left, right)
            )
        ),
        estimate,
    )


def extract_phrases(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return each document's phrase tree as ``doc_id``, ``level``, ``start``, ``end`` and ``name`` columns.

    ``start`` and ``end`` are UTF-8 byte offsets, and ``name`` is the phrase hash. The output includes
    the root and all phrases of at least ``min_bytes``. Group by ``name`` to find passages shared
    between documents. Null and empty texts produce no phrases, duplicate rows produce duplicate
    phrases, and other columns are ignored.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _slice_text_batch(batch["text"]):
                for height, text_idx, level in _iter_selected_phrases(
                    batch["text"][sub_batch], min_bytes
                ):
                    ids = batch["doc_id"][sub_batch].take(text_idx)
                    heights = np.full(len(text_idx), height, np.int32)
                    columns = [
                        ids,
                        heights,
                        level.starts,
                        level.ends,
                        level.names.view(np.int64),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "level", "start", "end", "name"]
                    )

    texts_df = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    return texts_df.mapInArrow(
        parse_batches, "doc_id long, level int, start long, end long, name long"
    )
