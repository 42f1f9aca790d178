"""Run streaming queries until all available input is processed."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.session import clone_session, get_shuffle_partitions
from quayside.sources.tables import Table

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# PySpark starts its callback server when the first batch handler is registered, which is not thread-safe.
_REGISTRATION_LOCK = threading.Lock()


def process_available_batches(
    stream: DataFrame,
    target: Table,
    handler: Callable[[DataFrame, int], None],
    reread: bool = False,
) -> None:
    """Pass all available input to ``handler`` in micro-batches, then stop. The checkpoint is stored with ``target``.

    On restart, an unfinished batch is replayed with the same ID and rows. ``handler`` must therefore
    be idempotent; writing through the table classes by batch ID ensures this. Set ``reread`` if the
    handler reads its batch more than once, to cache the batch for the duration of the call.
    """
    checkpoint = target.progress / "stream"
    if not checkpoint.exists() and any(
        not name.startswith(("_", ".")) for name in target.folder.names()
    ):
        # Batch IDs would restart at 0, and new rows would be skipped as already committed.
        raise RuntimeError(
            f"{target.folder.path} holds rows, but its progress is gone. Restore it or start afresh."
        )

    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    with _REGISTRATION_LOCK:
        writer = stream.writeStream.foreachBatch(handle_cached if reread else handler)
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint.path
    ).awaitTermination()


def stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a RocksDB state store, for streams whose unbounded state must stay off the heap."""
    return clone_session(
        spark,
        {
            **ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
        },
    )
