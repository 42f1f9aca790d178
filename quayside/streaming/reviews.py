"""Deduplicate the review stream so that each review is written exactly once, even if redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import fingerprint
from quayside.sources.feeds import FEEDS
from quayside.sources.tables import AppendTable
from quayside.streaming.runner import process_available_batches

NUM_BUCKETS = 64


def deduplicate_stream(stream: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Drop exact duplicate rows from a stream.

    A duplicate can arrive arbitrarily late, so the state has no watermark; it stores a 32-byte
    fingerprint rather than the row. Streaming deduplication has no map-side reduction, so rows are
    first deduplicated within ``num_buckets`` salt buckets to spread a hot key across tasks.
    """
    salted = stream.withColumns(
        {
            "_fingerprint": fingerprint(*stream.columns),
            "_lane": F.spark_partition_id() % num_buckets,
        }
    )
    return (
        salted.dropDuplicates(["_fingerprint", "_lane"])
        .dropDuplicates(["_fingerprint"])
        .select(*stream.columns)
    )


def append_new_reviews(reviews: DataFrame, unique_reviews: AppendTable) -> None:
    """Append previously unseen silver reviews, ignoring landing time when comparing them.

    Create the stream in a ``stateful_session``, which keeps its unbounded state on disk.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if unique_reviews.has(batch_id):
            # The rows are already committed, but the state store only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            unique_reviews.append(batch, batch_id)

    process_available_batches(
        deduplicate_stream(reviews.select(*FEEDS["order_reviews"])),
        unique_reviews,
        append_batch,
    )
