from datetime import datetime

import pytest

from quayside.operators.history import DuplicateKeysError, HistoryTable, versions_as_of
from quayside.session import create_small_df
from quayside.sources.tables import VersionedTable
from tests.support import assert_rows_equal, collect_rows, stopped_at

JANUARY, FEBRUARY, MARCH = (datetime(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def history(folder):
    return HistoryTable(VersionedTable(folder), "id", ["city"])


@pytest.fixture
def merge(spark, history):
    def run_merge(run_time, *records):
        history.merge(
            create_small_df(spark, records, "id string, zip string, city string"),
            ["zip", "city"],
            run_time,
        )

    return run_merge


def test_only_tracked_column_changes_create_new_versions(history, merge):
    merge(
        JANUARY,
        ("moves", "1", "a"),
        ("rezoned", "1", "a"),
        ("found", "1", None),
        ("unknown", "1", None),
        ("gone", "1", "a"),
    )
    merge(
        FEBRUARY,
        ("moves", "2", "b"),
        ("rezoned", "2", "a"),
        ("found", "1", "a"),
        ("unknown", "2", None),
        (None, "1", "a"),
    )
    february_closed_files = history.table.read(["closed-20200201-000000"]).inputFiles()
    merge(MARCH, ("moves", "1", "a"), ("new", "1", "a"))
    assert_rows_equal(
        history.read().drop("scd_id"),
        [
            ("moves", "1", "a", JANUARY, FEBRUARY),
            ("moves", "2", "b", FEBRUARY, MARCH),
            ("moves", "1", "a", MARCH, None),
            ("rezoned", "1", "a", JANUARY, None),
            ("found", "1", None, JANUARY, FEBRUARY),
            ("found", "1", "a", FEBRUARY, None),
            ("unknown", "1", None, JANUARY, None),
            ("gone", "1", "a", JANUARY, None),
            ("new", "1", "a", MARCH, None),
        ],
    )
    assert february_closed_files and set(february_closed_files) < set(
        history.read().inputFiles()
    )
    as_of_df = versions_as_of(
        history.read().filter("id = 'moves'"),
        ["2019-12-31", "2020-01-31 23:59:59", FEBRUARY],
    )
    assert_rows_equal(
        as_of_df.select("as_of", "city"),
        [(datetime(2020, 1, 31, 23, 59, 59), "a"), (FEBRUARY, "b")],
    )


def test_rerun_merges_late_arriving_records(history, merge):
    merge(JANUARY, ("back", "1", "x"), ("on", "1", "x"), ("stays", "1", "x"))
    merge(FEBRUARY, ("back", "1", "y"), ("on", "1", "y"), ("stays", "1", "y"))
    merge(FEBRUARY, ("back", "1", "x"), ("on", "1", "z"), ("new", "1", "x"))
    assert_rows_equal(
        history.read().drop("scd_id", "zip"),
        [
            ("back", "x", JANUARY, None),
            ("on", "x", JANUARY, FEBRUARY),
            ("on", "z", FEBRUARY, None),
            ("stays", "x", JANUARY, FEBRUARY),
            ("stays", "y", FEBRUARY, None),
            ("new", "x", FEBRUARY, None),
        ],
    )


def test_repeated_empty_rejected_and_failed_merges_leave_history_unchanged(
    history, merge
):
    merge(datetime(2019, 1, 1))
    merge(JANUARY, ("a", "1", "x"))
    rows_before = collect_rows(history.read())
    merge(JANUARY, ("a", "1", "x"))
    merge(FEBRUARY)
    with pytest.raises(ValueError, match="already reaches"):
        merge(JANUARY, ("a", "1", "y"))
    with pytest.raises(DuplicateKeysError) as exc_info:
        merge(MARCH, ("a", "1", "y"), ("b", "1", "y"), ("b", "1", "y"))
    assert_rows_equal(exc_info.value.keys, [("b", 2)])
    with stopped_at("version="):
        merge(MARCH, ("a", "1", "y"))
    assert len(rows_before) == 1 and collect_rows(history.read()) == rows_before
