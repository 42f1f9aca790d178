"""Utilities for processing Arrow batches in Python with bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_BYTES = 1 << 17
WHITESPACE_PATTERN = re.compile(rb"\s")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already sets a batch size.

    Each batch is copied several times outside the executor heap, and by default it can reach 64 MB.
    """
    if spark.conf.get(BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_SIZE_CONFIG_KEY, str(2 << 20))


def elementwise_udf(function: Callable, return_type: str) -> Callable[[Column], Column]:
    """Wrap ``function`` in an Arrow UDF that converts values to Python objects one at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    return F.arrow_udf(apply, return_type)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's first item, is at most ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // limit, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(sizes)]):
        yield slice(start, end)


def iter_text_chunks(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield consecutive text chunks, each split at the first ASCII whitespace after ``chunk_bytes`` bytes."""
    start = 0
    while match := WHITESPACE_PATTERN.search(text, start + chunk_bytes):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
