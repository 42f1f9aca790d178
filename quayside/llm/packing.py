"""Pack examples into training sequences subject to token, segment and loss-token limits.

Each example consumes tokens, one segment, and some tokens that contribute to the loss. The dot-product
heuristic for vector bin packing (Panigrahy et al., 2011) fills one sequence at a time, always choosing
the example whose demand vector best aligns with the remaining capacity.

Each task tokenizes and packs its own partition using a bounded pool, so tokens are never shuffled and
each task leaves at most one sequence unfinished. ``pack_examples`` returns the placement of each
segment, and ``build_training_sequences`` returns the same sequences padded and ready for training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.corpus import utf8
from quayside.llm.tokens import ID_TYPE, Encoder

END_ID, PAD_ID = 1, 0
POOL_SEGMENTS = 4096
SEQUENCES_PER_BATCH = 512
PLACEMENT_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
)
PLACEMENT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in PLACEMENT_INT_COLUMNS), ("ids", pa.binary())]
)
PADDED_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "segment_lengths": pa.list_(pa.int32()),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


class Segment(NamedTuple):
    partition: int
    doc_id: int | None
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the row indices of ``demands`` assigned to each bin, breaking ties by lowest index."""
    demands_by_resource = np.ascontiguousarray(demands.T, float)
    # Give more weight to resources with high total demand relative to capacity.
    weights = demands_by_resource.sum(axis=1) / capacity.astype(float) ** 3
    is_placed = np.zeros(len(demands), bool)
    while not is_placed.all():
        remaining_capacity = capacity.astype(float)
        row_indices = []
        while (
            fits := ~is_placed
            & (demands_by_resource <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best_index = int(
                (fits * ((weights * remaining_capacity) @ demands_by_resource)).argmax()
            )
            row_indices.append(best_index)
            remaining_capacity -= demands_by_resource[:, best_index]
            is_placed[best_index] = True
        yield row_indices


def _split_example(
    n_prompt: int, n_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, loss_tokens)`` for the longest segments that fit in an empty sequence."""
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt)
        end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end, max(end - loss_start, 0)
        start = end


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    limits: SequenceLimits,
    end_id: int,
) -> Iterator[Segment]:
    end_ids = np.array([end_id], ID_TYPE)
    for batch in batches:
        doc_keys = zip(batch["partition"].to_pylist(), batch["doc_id"].to_pylist())
        for doc_key, prompt_ids, text_ids in zip(
            doc_keys, encoder.encode(batch["prompt"]), encoder.encode(batch["text"])
        ):
            ids = np.concatenate([prompt_ids, text_ids, end_ids])
            for start, end, loss_tokens in _split_example(
                len(prompt_ids), len(ids), limits
            ):
                yield Segment(*doc_key, start, len(ids), loss_tokens, ids[start:end])


def _pack_segments(
    segments: Iterator[Segment], limits: SequenceLimits, pool_pieces: int
) -> Iterator[list[Segment]]:
    """Pack segments one pool at a time. Each pool's last sequence may not be full, so it carries over to the next."""
    capacity = np.array(astuple(limits))
    carryover: list[Segment] = []
    while new_segments := list(islice(segments, pool_pieces)):
        pool = carryover + new_segments
        demands = np.array(
            [(len(segment.ids), 1, segment.loss_tokens) for segment in pool]
        )
        *completed_sequences, carryover = (
            [pool[i] for i in row_indices]
            for row_indices in pack_bins(demands, capacity)
        )
        yield from completed_sequences
    if carryover:
        yield carryover


def _iter_placement_rows(sequence: list[Segment], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for _, doc_id, start, doc_tokens, loss_tokens, ids in sequence:
        yield doc_id, start, len(
            ids
        ), doc_tokens, loss_tokens, sequence_id, offset, ids.tobytes()
        offset += len(ids)


def padded_length(n_tokens: int, limits: SequenceLimits) -> int:
    """Return the length after padding: ``n_tokens`` if it is a power of two, otherwise the token limit."""
    return n_tokens if n_tokens.bit_count() == 1 else limits.tokens


def _pack_partitions(
    examples: DataFrame,
    prompt: str | None,
    packer: Callable[[Iterator[pa.RecordBatch]], Iterator[list[Segment]]],
    build_rows: Callable[[list[Segment], int], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Pack each partition with ``packer``, then convert each sequence and its ID to output rows with ``build_rows``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences_with_ids = (
            (sequence, sequence[0].partition << 32 | i)
            for i, sequence in enumerate(packer(batches))
        )
        while rows := [
            row
            for pair in islice(sequences_with_ids, SEQUENCES_PER_BATCH)
            for row in build_rows(*pair)
        ]:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    sorted_examples = examples.select(
        F.col("doc_id").cast("long"),
        utf8(prompt or F.lit("")).alias("prompt"),
        utf8().alias("text"),
    ).sortWithinPartitions(F.xxhash64("doc_id"), "prompt", "text")
    return sorted_examples.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, from_arrow_schema(schema)
    )


def _make_packer(
    tokenizer: str, limits: SequenceLimits, end_id: int, pool_pieces: int
) -> Callable:
    return lambda batches: _pack_segments(
        _iter_segments(batches, Encoder(tokenizer), limits, end_id), limits, pool_pieces
    )


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    end_id: int = END_ID,
    pool_pieces: int = POOL_SEGMENTS,
) -> DataFrame:
    """Pack examples into sequences and return one row per segment with its placement.

    An example consists of the token IDs of the optional ``prompt`` column, followed by those of
    ``text``, then ``end_id``. All non-prompt tokens contribute to the loss. An example is split only
    if it exceeds a limit on its own, in which case it is cut into the longest segments that fit.
    ``tokenizer`` comes from ``read_tokenizer``.

    The output columns are ``doc_id``; ``start``, ``length`` and the example's ``doc_tokens``;
    ``loss_tokens``, counted from the end of the segment; ``sequence_id``, unique but not consecutive;
    ``offset``, contiguous from 0; and ``ids``, encoded as little-endian unsigned 32-bit integers.

    A null text or prompt is treated as empty, so an example with neither contains only ``end_id``.
    Duplicate rows and rows with a null ID are all packed, empty input gives empty output, and other
    columns are ignored. Each partition is sorted first, so a retried task breaks ties the same way
    and builds the same sequences.
    """
    return _pack_partitions(
        examples,
        prompt,
        _make_packer(tokenizer, limits, end_id, pool_pieces),
        _iter_placement_rows,
        PLACEMENT_SCHEMA,
    )


def build_training_sequences(
    examples: DataFrame,
    tokenizer: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    end_id: int = END_ID,
    pool_pieces: int = POOL_SEGMENTS,
    pad_id: int = PAD_ID,
) -> DataFrame:
    """Return one row per padded sequence, without a shuffle. See ``pack_examples`` for packing rules and edge cases.

    ``input_ids`` is padded with ``pad_id`` to ``padded_length``. ``loss_mask`` has the same length and is
    false for prompt and padding tokens. ``doc_ids`` and ``segment_lengths`` list the segments in order,
    so the trainer can mask attention across segment boundaries.
    """

    def pad_sequence(sequence: list[Segment], sequence_id: int) -> Iterator[tuple]:
        lengths = [len(segment.ids) for segment in sequence]
        padded_size = padded_length(sum(lengths), limits)
        input_ids = np.full(padded_size, pad_id, np.int32)
        loss_mask = np.zeros(padded_size, bool)
        for segment, end in zip(sequence, np.cumsum(lengths)):
            input_ids[end - len(segment.ids) : end] = segment.ids
            loss_mask[end - segment.loss_tokens : end] = True
        yield sequence_id, [
            segment.doc_id for segment in sequence
        ], lengths, input_ids, loss_mask

    return _pack_partitions(
        examples,
        prompt,
        _make_packer(tokenizer, limits, end_id, pool_pieces),
        pad_sequence,
        PADDED_SEQUENCE_SCHEMA,
    )
