"""Check that every job with a reference SQL definition returns the same result as that SQL."""

import pytest

from quayside.cli import main
from quayside.definitions import list_definition_names, load_sql_definition
from quayside.jobs import JOBS
from quayside.plans.dimensions import CALENDAR
from tests.support import assert_frames_equal, connect_duckdb, sample_archive

DEFINED_JOBS = sorted(JOBS.keys() & list_definition_names())


@pytest.fixture(scope="module")
def results(spark, odd_archive, run_ahead):
    return run_ahead(
        "test_on_odd_rows", lambda name: JOBS[name](spark, odd_archive).toArrow()
    )


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_on_odd_rows(results, odd_archive, name):
    assert_frames_equal(
        results[name].result(),
        connect_duckdb(odd_archive).sql(load_sql_definition(name)),
    )


@pytest.mark.parametrize(
    "name",
    ["fct_order_items", "fct_order_payments", "fct_order_reviews", "star_revenue"],
)
def test_job_matches_sql_on_sample_archive(spark, name):
    archive = sample_archive("sf0.01")
    assert_frames_equal(
        JOBS[name](spark, archive),
        connect_duckdb(archive).sql(load_sql_definition(name)),
    )


def test_calendar_matches_dim_date_sql(spark, empty_archive):
    assert_frames_equal(
        CALENDAR.days(spark),
        connect_duckdb(empty_archive).sql(load_sql_definition("dim_date")),
    )


def test_trial_command_output_matches_sql(spark, odd_archive, tmp_path):
    assert (
        main(
            ["trial", odd_archive, "dim_product", "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "result")),
        connect_duckdb(odd_archive).sql(load_sql_definition("dim_product")),
    )
