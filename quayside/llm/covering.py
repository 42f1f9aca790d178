"""Hamming-radius search over 64-bit fingerprints using covering locality-sensitive hashing (LSH).

The method is from Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit
position is assigned a vector of ``radius + 1`` bits, and each non-zero vector ``v`` defines a mask: the
positions whose vector has an odd dot product with ``v``. For any ``radius`` positions, some ``v`` is
orthogonal to all of their vectors. Its mask excludes those positions, so every pair within the radius
hashes to the same bucket under at least one mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import nested_literal
from quayside.operators.joins import lookup, union_all
from quayside.session import materialize

BUCKET_SIZE = 2048
# Expected sample count for a bucket of ``bucket_size`` members when detecting oversized buckets.
MEMBER_SAMPLE_SIZE = 64
BUCKET_KEY_COLUMNS = ["visible", "mask"]


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` signed 64-bit masks. Any ``radius`` bits are masked out by at least one."""
    vectors = np.arange(1, 2 ** (radius + 1))
    position_vectors = np.random.RandomState(seed).permutation(
        np.resize(vectors, max(len(vectors), 64))
    )[:64]
    bits = np.bitwise_count(vectors[:, None] & position_vectors) & 1
    return np.packbits(bits, axis=1).view(np.int64).ravel().tolist()


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the connected components formed by pairs within ``radius``.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column. Each bucket is compared within
    one task and emits only a spanning forest. Buckets with more than about ``bucket_size`` members
    are first split recursively, by combining their mask with new ones, until they are small enough.
    The covering guarantee holds at every level, so there are no false negatives.
    """
    members_df = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    stride = max(bucket_size // MEMBER_SAMPLE_SIZE, 1)
    small_bucket_dfs = []
    for level in count():
        sample_df = members_df.filter(
            F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0
        )
        sizes_df = (
            _assign_buckets(sample_df, radius, level)
            .groupBy(BUCKET_KEY_COLUMNS)
            .count()
        )
        oversized_df = materialize(
            sizes_df.filter(F.col("count") * stride > bucket_size), "crowded-buckets"
        )
        bucketed_df = _assign_buckets(members_df, radius, level)
        if oversized_df.isEmpty():
            break
        small_bucket_dfs.append(
            lookup(bucketed_df, oversized_df, BUCKET_KEY_COLUMNS, "left_anti")
        )
        members_df = materialize(
            lookup(bucketed_df, oversized_df, BUCKET_KEY_COLUMNS, "left_semi")
            .drop("visible")
            .distinct(),
            "members",
        )

    masked_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    buckets_df = union_all([*small_bucket_dfs, bucketed_df]).select(
        "fingerprint", "mask"
    )
    sorted_df = buckets_df.repartition(masked_value, "mask").sortWithinPartitions(
        masked_value, "mask", "fingerprint"
    )
    return sorted_df.mapInArrow(
        lambda batches: _iter_bucket_edges(batches, radius), "one long, other long"
    )


def _assign_buckets(members_df: DataFrame, radius: int, level: int) -> DataFrame:
    exploded_df = members_df.withColumn(
        "added", F.explode(nested_literal(covering_masks(radius, level), "array<long>"))
    )
    mask = F.col("mask").bitwiseOR(F.col("added"))
    return exploded_df.select(
        "fingerprint",
        mask.alias("mask"),
        F.col("fingerprint").bitwiseAND(mask).alias("visible"),
    )


def _iter_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by bucket. Buffer each batch's last bucket, as it may continue in the next."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["fingerprint"].to_numpy(), batch["mask"].to_numpy()]]
        )
        values, masks = rows
        bucket_ids = np.cumsum(
            (np.diff(masks, prepend=0) != 0) | (np.diff(values & masks, prepend=0) != 0)
        )
        last_bucket_start = np.count_nonzero(bucket_ids < bucket_ids.max(initial=0))
        yield _build_spanning_edges(
            values[:last_bucket_start], bucket_ids[:last_bucket_start], radius
        )
        pending = rows[:, last_bucket_start:]
    yield _build_spanning_edges(
        pending[0], np.zeros(pending.shape[1], np.int64), radius
    )


def _build_spanning_edges(
    values: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Run union-find within each bucket and link each value to the first value in its connected component."""
    indices = np.arange(len(values))
    max_offsets = np.searchsorted(bucket_ids, bucket_ids, "right") - indices - 1
    roots, left = indices.copy(), indices
    for offset in range(1, max_offsets.max(initial=0) + 1):
        left = left[max_offsets[left] >= offset]
        matches = left[
            np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
            <= radius
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            endpoint_roots = roots[matches], roots[matches + offset]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
    is_child = roots != indices
    return pa.record_batch(
        [values[is_child], values[roots[is_child]]], ["one", "other"]
    )
