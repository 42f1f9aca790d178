"""Compare reports that have no exact SQL equivalent with exact results, within their documented tolerances."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from quayside.definitions import load_sql_definition
from quayside.jobs import REPORTS
from quayside.quality.audits import approx_bronze_profile
from quayside.reports.customers import approx_distinct_buyers
from quayside.reports.geography import (
    LOCATION_COLUMN_PREFIXES,
    conform_city_names,
    zip_geometric_median,
)
from quayside.reports.orders import approx_delivery_percentiles
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    sample_archive,
)


def assert_estimates_close(estimated_rows, exact_rows):
    """Assert that rows match, allowing the last column to differ by the larger of 5% or 2. A true 0 must be exact."""
    estimates, expected = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - exact) <= (max(2, 0.05 * exact) if exact else 0)
        for key, exact in expected.items()
    )


def test_approx_distinct_buyers_per_period_are_within_tolerance(spark):
    archive = sample_archive("sf0.1")
    exact = connect_duckdb(archive).sql(load_sql_definition("exact_distinct_buyers"))
    assert_estimates_close(
        collect_rows(approx_distinct_buyers(spark, archive)), collect_rows(exact)
    )


def test_bronze_profile_is_exact_except_for_distinct_counts(spark, odd_archive):
    exact = connect_duckdb(odd_archive).sql(load_sql_definition("exact_bronze_profile"))
    assert_estimates_close(
        collect_rows(approx_bronze_profile(spark, odd_archive)), collect_rows(exact)
    )


def test_delivery_percentiles_are_within_rank_tolerance(spark):
    archive = sample_archive("sf0.1")
    groups = connect_duckdb(archive).sql(load_sql_definition("delivery_times"))
    exact = {(state, year): seconds for state, year, seconds in collect_rows(groups)}
    for state, year, order_count, *estimates in collect_rows(
        approx_delivery_percentiles(spark, archive)
    ):
        seconds = sorted(exact.pop((state, year)))
        assert order_count == len(seconds) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [rank for rank, value in enumerate(seconds, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * order_count) for rank in ranks)
                <= 0.005 * order_count + 1
            )
    assert not exact


def test_city_names_conform_to_most_frequent_spelling(spark, odd_archive):
    city_counts = Counter()
    for feed, prefix in LOCATION_COLUMN_PREFIXES.items():
        locations = (
            connect_duckdb(odd_archive)
            .sql(load_sql_definition(f"silver_{feed}"))
            .select(f"{prefix}_state", f"{prefix}_city")
        )
        city_counts.update(
            location for location in collect_rows(locations) if location[1] is not None
        )
    spellings = defaultdict(list)
    for (state, city), count in city_counts.items():
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", city)
            if not unicodedata.combining(char)
        )
        spellings[state, " ".join(unaccented.lower().split())].append((-count, city))
    expected = [
        (state, city, key, min(variants)[1], -count)
        for (state, key), variants in spellings.items()
        for count, city in variants
    ]
    assert_rows_equal(conform_city_names(spark, odd_archive), expected)


def test_zip_median_mean_distance_is_no_worse_than_medoid(spark, odd_archive):
    points_by_zip = defaultdict(list)
    for prefix, lat, lng, *_ in collect_rows(
        connect_duckdb(odd_archive).sql(load_sql_definition("silver_geolocation"))
    ):
        if None not in (prefix, lat, lng):
            points_by_zip[prefix].append(complex(lat, lng))
    for prefix, count, _, _, mean_distance in collect_rows(
        zip_geometric_median(spark, odd_archive)
    ):
        points = points_by_zip.pop(prefix)
        assert count == len(points)
        assert (
            mean_distance
            <= 1.01
            * min(sum(abs(point - other) for other in points) for point in points)
            / count
            + 1e-6
        )
    assert not points_by_zip


@pytest.fixture(scope="module")
def empty_results(spark, empty_archive, run_ahead):
    return run_ahead(
        "test_every_report_copes_without_any_rows",
        lambda name: collect_rows(REPORTS[name](spark, empty_archive)),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_copes_without_any_rows(empty_results, name):
    expected_row_counts = {"daily_revenue_trend": 1461, "calendar_coverage": 1461}
    expected_row_counts |= {"cast_failure_audit": 21, "feed_freshness": 9}
    assert len(empty_results[name].result()) == expected_row_counts.get(name, 0)
