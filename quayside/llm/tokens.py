"""Batch tokenization with a fragment cache.

A byte-level BPE never merges across the whitespace before a word or the punctuation after it, and words
repeat throughout a corpus. Texts are therefore split at those boundaries, each distinct fragment is
encoded once, and Arrow reassembles the token ids. The result is identical to encoding each text whole,
which is the fallback for any other kind of tokenizer.

Most distinct words are rare, and the tokenizer's per-text overhead exceeds the cost of encoding one word.
Uncached fragments are therefore concatenated into runs, and token lengths map the ids back to their fragments.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.batches import byte_sizes, flatten_binary_array, slice_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
SUB_BATCH_BYTES = 1 << 19
REMEMBERED_FRAGMENTS = 600_000
MAX_CACHE_BYTES = 64 << 20
SLOT_BITS = 21
# Byte budget per tokenizer call, and the per-fragment overhead that counts against it.
ENCODED_BYTES, FRAGMENT_OVERHEAD = 1 << 19, 128
RUN_FRAGMENTS = 64
PUNCTUATION = ".,;:!?"


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, by default the byte-level BPE in ``TOKENIZER_DIR``.

    The definition is shipped with the tasks, so only the driver needs the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _binary_array_from_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _decode_utf8(fragments: pa.Array) -> pa.Array:
    """Decode binary values to strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return fragments.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [fragment.decode(errors="replace") for fragment in fragments.to_pylist()],
            pa.large_string(),
        )


def _slots(fragments: pa.Array) -> np.ndarray:
    """Hash each fragment's size and its first and last eight bytes to a cache slot of ``SLOT_BITS`` bits."""
    data, offsets = flatten_binary_array(fragments)
    starts, sizes = offsets[:-1], np.diff(offsets)
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=(1,))
    masks = np.array([256**size - 1 for size in range(9)], np.uint64).take(
        sizes, mode="clip"
    )
    first = windows[starts] & masks
    last = windows[np.maximum(starts, offsets[1:] - 8)] & masks
    mixed = first * 0x9E3779B97F4A7C15 + last + sizes.view(np.uint64)
    return ((mixed ^ mixed >> 32) * 0xC2B2AE3D27D4EB4F >> (64 - SLOT_BITS)).view(
        np.int64
    )


class Encoder:
    """A per-task tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = self._safe_cuts()
        self._token_bytes = self._token_sizes()
        self._forget()

    def _forget(self) -> None:
        """Reset the cache by pointing every slot at an empty sentinel fragment, which no text produces."""
        self._fragments = self._ids = pa.array([b""], pa.large_binary())
        self._places = np.zeros(1 << SLOT_BITS, np.int32)

    def _safe_cuts(self) -> np.ndarray:
        """Build a byte-pair lookup table: 1 if a text may be split before the pair, 2 if within it, else 0."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        splits_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        spans_whitespace = any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        split_table = np.zeros((256, 256), np.uint8)
        if splits_words and not spans_whitespace and self._tokenizer.normalizer is None:
            # Bytes that can start a UTF-8 whitespace character or an added token.
            unsafe_bytes = {
                *range(0x21),
                0xC2,
                0xE1,
                0xE2,
                0xE3,
                *(token.content.encode()[0] for token in added_tokens),
            }
            split_table[np.ix_(list(b" \n"), list(set(range(256)) - unsafe_bytes))] = 1
            for mark in set(PUNCTUATION).difference(
                *(token.content for token in added_tokens)
            ):
                split_table[list(string.ascii_letters.encode()), ord(mark)] = 2
        return split_table.ravel()

    def _token_sizes(self) -> np.ndarray | None:
        """Return each token's byte length, or None unless texts can be split and their tokens reproduce them exactly."""
        model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_plain_bpe = (
            isinstance(model, BPE)
            and not model.continuing_subword_prefix
            and not model.end_of_word_suffix
        )
        all_literal = all(
            token.content.isascii() and not token.lstrip for token in added_tokens
        )
        if not (self._may_cut.any() and is_plain_bpe and all_literal) or None in map(
            model.token_to_id, ByteLevel.alphabet()
        ):
            return None
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must be a binary array of UTF-8 without nulls."""
        for batch_slice in slice_by_size(byte_sizes(texts), SUB_BATCH_BYTES):
            data, offsets = flatten_binary_array(texts[batch_slice])
            split_types = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[:-2] = split_types == 1
            is_boundary[1:-1] |= split_types == 2
            # Ignore byte pairs that span two adjacent texts.
            is_boundary[offsets - 1] = False
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            ids, id_offsets = flatten_binary_array(
                self._look_up(_binary_array_from_offsets(data, boundaries))
            )
            pa.default_memory_pool().release_unused()
            yield from np.split(
                ids.view(ID_TYPE),
                id_offsets[np.searchsorted(boundaries, offsets[1:-1])]
                // ID_TYPE.itemsize,
            )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids. On a cache miss, encode the fragment and overwrite its slot."""
        if not len(fragments):
            return fragments
        if (
            len(self._ids) > REMEMBERED_FRAGMENTS
            or self._fragments.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._forget()
        slots = _slots(fragments)
        cache_indices = self._places.take(slots)
        # Compare sizes first, or a long fragment colliding with a frequent word would be copied for every occurrence.
        cache_indices[
            byte_sizes(self._fragments).take(cache_indices) != byte_sizes(fragments)
        ] = 0
        misses = np.flatnonzero(
            pc.not_equal(self._fragments.take(cache_indices), fragments)
        )
        uncached = fragments.take(misses).dictionary_encode()
        cache_indices[misses] = self._places[slots[misses]] = (
            len(self._ids) + uncached.indices.to_numpy()
        )

        batch_slices = slice_by_size(
            byte_sizes(uncached.dictionary) + FRAGMENT_OVERHEAD, ENCODED_BYTES
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode_new(_decode_utf8(uncached.dictionary[s]))
                    for s in batch_slices
                ),
            ]
        )
        self._fragments = pa.concat_arrays([self._fragments, uncached.dictionary])
        return self._ids.take(cache_indices)

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        if self._token_bytes is None:
            return _binary_array_from_offsets(*self._tokenize(fragments))
        data, offsets = flatten_binary_array(fragments)
        starts = offsets[:-1]
        # A fragment may continue a run only if its start is a safe split point after any text.
        first_pairs = data[starts].astype(np.uint16) << 8 | data.take(
            starts + 1, mode="clip"
        )
        is_run_start = (self._may_cut[first_pairs] != 1) | (np.diff(offsets) < 2)
        is_run_start[::RUN_FRAGMENTS] = True
        ids, _ = self._tokenize(
            _decode_utf8(
                _binary_array_from_offsets(
                    data, np.append(starts[is_run_start], len(data))
                )
            )
        )
        return _binary_array_from_offsets(
            ids, np.searchsorted(self._token_bytes.take(ids).cumsum(), offsets, "right")
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize strings and return the flattened token ids with per-string offsets."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy().astype(ID_TYPE, copy=False), ids.offsets.to_numpy()
