"""Spark session setup, shared scratch storage and helpers for running jobs concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

THREADS = 32

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single load generates several times more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` with the given SQL settings overridden, leaving the caller's session unchanged."""
    cloned_session = spark.newSession()
    inherited_settings = cloned_session.conf.getAll
    caller_overrides = {
        name: value
        for name, value in spark.conf.getAll.items()
        if inherited_settings.get(name) != value and spark.conf.isModifiable(name)
    }
    for name, value in {**caller_overrides, **settings}.items():
        cloned_session.conf.set(name, str(value))
    return cloned_session


def session_for_many_files(spark: SparkSession) -> SparkSession:
    """Return a session tuned for reading many small files, cloning ``spark`` unless it is already configured.

    By default Spark launches a task per file just to look up its size, and packs few files into each task.
    The returned session also treats column names as case-sensitive and formats timestamps in UTC.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.caseSensitive": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    is_configured = all(
        spark.conf.get(name, None) == str(value) for name, value in settings.items()
    )
    return spark if is_configured else clone_session(spark, settings)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for storage and streaming state: the configured value or default parallelism."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(configured)
        if configured and configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_checkpoint_dir()


@cache
def _local_checkpoint_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="quayside-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/quayside/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    This truncates lineage and the result survives executor loss. Unlike a checkpoint, it also
    gives downstream plans column pruning and accurate size statistics for choosing a join strategy.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an independent Spark job per item concurrently. Wait for all to finish before raising the first failure."""
    with ThreadPoolExecutor(THREADS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
