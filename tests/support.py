"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quayside.sources.feeds import FEEDS
from quayside.sources.folders import Folder


def sample_archive(scale: str) -> str:
    """Return the path of the sample archive for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample archives.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_archive(folder: Path, **feeds: Iterable[Mapping[str, object]]) -> str:
    """Write rows to a Parquet archive and return its path. Omitted columns are null and omitted feeds are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed, columns in FEEDS.items():
        schema = pa.schema(
            [
                *((column, pa.string()) for column in columns),
                ("landed_at", pa.timestamp("us")),
            ]
        )
        records = [
            {"landed_at": datetime(2017, 6, 1), **row} for row in feeds.get(feed, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"raw_{feed}.parquet"
        )
    return str(folder)


def write_landing_files(
    landing_dir: Path, suffix: str, feeds: Mapping[str, Iterable[Mapping]]
) -> None:
    """Write each feed's rows to ``<feed>_<suffix>.csv`` in the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    for feed, records in feeds.items():
        with open(
            landing_dir / f"{feed}_{suffix}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, FEEDS[feed], extrasaction="ignore")
            writer.writeheader()
            writer.writerows(records)


@contextmanager
def stopped_at(path_part: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure on commit to a path containing ``path_part`` and assert that the enclosed job raises."""
    original_commit = Folder.commit_as

    def failing_commit(staged: Folder, target: Folder) -> None:
        if path_part not in target.path or after_commit:
            original_commit(staged, target)
        if path_part in target.path:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "commit_as", failing_commit)
        yield


@contextmanager
def shuffling_under(spark, limit: int) -> Iterator[None]:
    """Assert that the enclosed jobs shuffle some data, but fewer than ``limit`` bytes. Requires a local session."""
    executor_metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_counter = executor_metrics.METRIC_SHUFFLE_BYTES_WRITTEN()
    baseline_bytes = shuffle_counter.getCount()
    yield
    shuffled_bytes = shuffle_counter.getCount() - baseline_bytes
    assert (
        0 < shuffled_bytes < limit
    ), f"{shuffled_bytes} bytes were shuffled, not under {limit}"


def connect_duckdb(
    archive: str, landed_before: datetime | None = None, empty_as_null: bool = False
):
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table in Path(archive).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        feed, columns, condition = table.stem.removeprefix("raw_"), "*", "true"
        if table.stem.startswith("raw_") and empty_as_null:
            columns = (
                ", ".join(f"nullif({column}, '') AS {column}" for column in FEEDS[feed])
                + ", landed_at"
            )
        if table.stem.startswith("raw_") and landed_before:
            condition = f"landed_at < TIMESTAMP '{landed_before:%Y-%m-%d %H:%M:%S}'"
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT {columns} FROM '{files}' WHERE {condition}"
        )
    return connection


def _to_arrow(result) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table if isinstance(table, pa.Table) else table.to_arrow_table()
    naive_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def _sort_records(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        exact_values = [repr(value) for value in record if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6g}" if isinstance(value, float) else "" for value in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def collect_rows(result) -> list[tuple]:
    """Collect the rows of a Spark or DuckDB result in deterministic order, with timestamps as naive UTC."""
    return _sort_records(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns))
    )


def assert_rows_equal(actual, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    _assert_equal(collect_rows(actual), _sort_records(expected))


def assert_frames_equal(actual, expected) -> None:
    """Assert that two results have the same column names, types and rows, ignoring row order."""
    left = _to_arrow(actual)
    right = _to_arrow(expected)
    assert left.schema.names == right.schema.names
    assert (
        left.schema.types == right.schema.types
    ), f"{left.schema.types} != {right.schema.types}"
    _assert_equal(
        *(
            _sort_records(zip(*(column.to_pylist() for column in table.columns)))
            for table in (left, right)
        )
    )


def _assert_equal(actual: list[tuple], expected: list[tuple]) -> None:
    def is_close(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
