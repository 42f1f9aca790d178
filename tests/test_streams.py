"""Test that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from quayside.cli import main
from quayside.definitions import load_sql_definition
from quayside.plans import catalog
from quayside.plans.mart import Mart
from quayside.plans.warehouse import Warehouse
from quayside.session import create_small_df
from quayside.sources.feeds import FEEDS, REPLAY_RUNS, schedule_runs
from quayside.sources.tables import AppendTable, VersionedTable
from quayside.streaming.live import LiveTables
from quayside.streaming.matching import LineMatcher
from quayside.streaming.sales import (
    approx_heavy_hitters,
    find_heavy_hitters,
    track_frequent_values,
)
from tests.support import (
    assert_rows_equal,
    assert_frames_equal,
    connect_duckdb,
    collect_rows,
    stopped_at,
    write_archive,
)


@pytest.fixture(scope="module")
def live(spark, odd_archive, tmp_path_factory):
    """Build the live tables in three runs, crashing every job right after its first commit in the second run."""
    mart = Mart.of_archive(spark, odd_archive)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("streams")))
    for name in ("dim_product", "dim_date"):
        warehouse.gold(name).replace(mart.gold(name))
    for batch_id, run in enumerate(REPLAY_RUNS):
        warehouse.gold("fct_order_payments").replace(
            mart.landed(run.so_far()).gold("fct_order_payments")
        )
        for feed in FEEDS:
            warehouse.silver(feed).append(
                mart.silver(feed).filter(run.new()).repartition(2), batch_id
            )
        if run.number == 2:
            with stopped_at("/live/", after_commit=True):
                LiveTables(warehouse).refresh()
        assert main(["follow", warehouse.root.path]) == 0
    return LiveTables(warehouse)


@pytest.mark.parametrize(
    ("table", "name"),
    [
        ("current_orders", "current_orders"),
        ("daily_orders", "stream_daily_orders"),
        ("unique_reviews", "unique_reviews"),
        ("category_revenue", "stream_category_revenue"),
        ("order_balances", "stream_order_balance"),
    ],
)
def test_results_are_unaffected_by_batching_and_restarts(
    live, odd_archive, table, name
):
    assert_frames_equal(
        getattr(live, table).read(),
        connect_duckdb(odd_archive).sql(load_sql_definition(name)),
    )


@pytest.mark.parametrize(
    ("table", "name"),
    [
        ("customers", "dim_customer"),
        ("item_facts", "fct_order_items"),
        ("monthly_payments", "fct_order_payments"),
    ],
)
def test_incremental_tables_match_full_rebuild(spark, live, odd_archive, table, name):
    catalog.register(live.warehouse, "streams_")
    expected = connect_duckdb(odd_archive).sql(load_sql_definition(name))
    assert_frames_equal(
        spark.table(f"streams_live.{table}").select(*expected.columns), expected
    )


def test_late_orders_are_recorded_exactly_once(live):
    assert (
        live.late_orders.read().count()
        == live.daily_orders.read().agg(F.sum("late_rows")).first()[0]
        > 0
    )


def test_end_of_input_flush_emits_every_line_exactly_once(live, odd_archive):
    for _ in range(2):
        live.matched_lines.release()
        assert_frames_equal(
            live.matched_lines.read(),
            connect_duckdb(odd_archive).sql(load_sql_definition("lines_with_orders")),
        )


def test_current_orders_schema_evolves_with_new_column(spark, folder, odd_archive):
    warehouse = Warehouse(spark, folder.path)
    orders_df = Mart.of_archive(spark, odd_archive).silver("orders")
    in_first_run = REPLAY_RUNS[0].new()
    for batch_id, batch_df in enumerate(
        (
            orders_df.filter(in_first_run),
            orders_df.filter(~in_first_run).withColumn("channel", F.lit("app")),
        )
    ):
        warehouse.silver("orders").append(batch_df, batch_id)
        LiveTables(warehouse).refresh(["current_orders"])
    current_df = LiveTables(warehouse).current_orders.read()
    assert_frames_equal(
        current_df.drop("channel"),
        connect_duckdb(odd_archive).sql(load_sql_definition("current_orders")),
    )
    assert_rows_equal(
        current_df.select(in_first_run, "channel").distinct(),
        [(True, None), (False, "app")],
    )


def test_lines_match_up_to_timeout_then_are_evicted_from_state(spark, tmp_path):
    start = datetime(2018, 1, 1)
    timeout = timedelta(days=30)
    line_arrivals = {
        "just_in_time": start,
        "too_late": start,
        "marker": start + timeout,
        "still_waiting": start + 9 * timeout,
    }
    order_arrivals = {
        "other": start + timeout,
        "just_in_time": start + timeout,
        "too_late": start + timeout + timedelta(seconds=1),
    }
    archive = write_archive(
        tmp_path / "archive",
        order_items=[
            {"order_id": order_id, "price": "1", "landed_at": landed_at}
            for order_id, landed_at in line_arrivals.items()
        ],
        orders=[
            {
                "order_id": order_id,
                "customer_id": "c",
                "order_status": "created",
                "landed_at": landed_at,
            }
            for order_id, landed_at in (
                order_arrivals | {"last": start + 9 * timeout}
            ).items()
        ],
    )
    mart = Mart.of_archive(spark, archive)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    live = LiveTables(warehouse)
    in_first_run = schedule_runs("2018-01-02", "2019-01-01")[0].new()
    in_first_batch = in_first_run | F.col("order_id").isin("other", "marker")
    for batch_id, batch_filter in enumerate((in_first_batch, ~in_first_batch)):
        for feed in ("orders", "order_items"):
            warehouse.silver(feed).append(
                mart.silver(feed).filter(batch_filter), batch_id
            )
        live.refresh(["matched_lines"])
    emitted_df = live.matched_lines.read().select("order_id", "order_status")
    assert_rows_equal(
        emitted_df, [("just_in_time", "created"), ("too_late", None), ("marker", None)]
    )
    assert_rows_equal(
        live.matched_lines.waiting.read().select("order_id"),
        [("still_waiting",), ("last",)],
    )


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_matches_are_independent_of_micro_batch_size(
    spark, folder, odd_archive, files_per_batch
):
    mart = Mart.of_archive(spark, odd_archive)
    matcher = LineMatcher(AppendTable(folder / "matches"))
    sources = {feed: AppendTable(folder / feed) for feed in ("order_items", "orders")}
    for batch_id, run in enumerate(schedule_runs("2019-01-01", "2020-07-01")):
        for feed, source in sources.items():
            source.append(mart.silver(feed).filter(run.new()).repartition(3), batch_id)
        matcher.run(
            *(
                source.stream(files_per_batch=files_per_batch)
                for source in sources.values()
            )
        )
    assert matcher.waiting.read().count() < sources["order_items"].read().count() / 2
    matcher.release()
    assert_frames_equal(
        matcher.read(),
        connect_duckdb(odd_archive).sql(load_sql_definition("lines_with_orders")),
    )


def test_small_frequency_sketch_stays_within_error_bound(spark, folder):
    rng, max_counters = Random(3), 20
    source = AppendTable(folder / "source")
    summaries = VersionedTable(folder / "summaries")
    exact_counts = Counter()
    for batch_id, frequent_value in enumerate(["a", "b", "a", None]):
        values = [
            frequent_value if rng.random() < 0.4 else str(rng.randrange(40))
            for _ in range(500)
        ]
        exact_counts.update(value for value in values if value is not None)
        source.append(
            create_small_df(spark, [(value,) for value in values], "id string"),
            batch_id,
        )
        track_frequent_values(source.stream(), summaries, max_counters)
    assert summaries.read().select(F.size("counters")).first()[0] <= max_counters
    heavy_hitters = collect_rows(find_heavy_hitters(summaries, 0.1, max_counters))
    assert [value for _, value, _, _ in heavy_hitters] == ["a", "b"]
    for _, value, estimate, total in heavy_hitters:
        assert total == exact_counts.total() and 0 < exact_counts[
            value
        ] - estimate <= total / (max_counters + 1)


def test_heavy_hitters_include_all_values_with_at_least_one_percent_frequency(
    spark, odd_archive
):
    heavy_hitters = {
        (column, value): stats
        for column, value, *stats in collect_rows(
            approx_heavy_hitters(spark, odd_archive)
        )
    }
    for column in ("seller_id", "product_id"):
        counts = Counter(
            value
            for (value,) in collect_rows(
                connect_duckdb(odd_archive).sql(f"SELECT {column} FROM raw_order_items")
            )
            if value
        )
        for value, count in counts.items():
            if (column, value) in heavy_hitters:
                assert (
                    heavy_hitters[column, value] == [count, counts.total()]
                    and count >= 0.005 * counts.total()
                )
            else:
                assert count < 0.01 * counts.total()
