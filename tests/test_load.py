"""End-to-end tests for the warehouse load and the CLI commands that read its output."""

from datetime import datetime
from pathlib import Path

import pytest

from quayside.cli import main
from quayside.definitions import load_sql_definition
from quayside.functions.times import to_utc
from quayside.plans import catalog
from quayside.plans.gold import BUILD_STEPS, gold_refresh
from quayside.plans.load import inventory, load_warehouse
from quayside.plans.mart import GOLD_TABLES
from quayside.plans.warehouse import Warehouse
from quayside.quality.audits import cast_failure_audit
from quayside.session import create_small_df
from quayside.sources.feeds import FEEDS, REPLAY_RUNS
from tests.odd_feeds import make_edge_case_feeds
from tests.support import (
    assert_rows_equal,
    assert_frames_equal,
    connect_duckdb,
    write_landing_files,
    collect_rows,
    stopped_at,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Load the edge-case feeds in three runs. The second run fails in the gold layer and is retried."""
    root = tmp_path_factory.mktemp("load")
    warehouse, landing_dir, pending = (
        Warehouse(spark, str(root / "warehouse"), "all_"),
        root / "landing",
        make_edge_case_feeds(),
    )
    for run in REPLAY_RUNS:

        def is_before_cutoff(row: dict) -> bool:
            return (
                run.landed_before is None
                or to_utc(row["landed_at"]) < run.landed_before
            )

        write_landing_files(
            landing_dir,
            str(run.number),
            {
                feed: filter(is_before_cutoff, records)
                for feed, records in pending.items()
            },
        )
        pending = {
            feed: [row for row in records if not is_before_cutoff(row)]
            for feed, records in pending.items()
        }
        if run.number == 2:
            rows_before = collect_rows(warehouse.gold("fct_order_items").read())
            with stopped_at("gold/dim_customer"):
                load_warehouse(warehouse, str(landing_dir), run.time)
            assert collect_rows(warehouse.gold("fct_order_items").read()) == rows_before
        load_warehouse(warehouse, str(landing_dir), run.time)
    return warehouse


@pytest.fixture(scope="module")
def expected(odd_archive):
    connection = connect_duckdb(odd_archive, empty_as_null=True)
    return lambda name: connection.sql(
        f"FROM {name}" if name.startswith("raw_") else load_sql_definition(name)
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_bronze_and_silver_load_each_row_exactly_once(warehouse, expected, feed):
    columns = FEEDS[feed]
    assert_frames_equal(
        warehouse.read_bronze(feed).select(*columns),
        expected(f"raw_{feed}").select(*columns),
    )
    assert_frames_equal(
        warehouse.read_silver(feed).select(*columns),
        expected(f"silver_{feed}").select(*columns),
    )


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_matches_full_rebuild(warehouse, expected, name):
    assert_frames_equal(warehouse.gold(name).read(), expected(name))


def test_customer_history_retains_versions_from_earlier_runs(warehouse, expected):
    assert_frames_equal(
        warehouse.customer_history.read(), expected("customer_snapshot")
    )


def test_inventory_reports_metrics_for_every_table(warehouse, expected):
    metrics_by_table = {
        (layer, name): metrics
        for layer, name, *metrics in collect_rows(inventory(warehouse))
    }
    assert len(metrics_by_table) == 27
    assert [tuple(metrics_by_table["gold", "fct_order_items"])] == collect_rows(
        expected("fct_order_items").aggregate("count(*), sum(price)")
    )
    assert metrics_by_table["bronze", "orders"] == [
        len(make_edge_case_feeds()["orders"]),
        None,
    ]


def test_audit_accepts_warehouse_as_source(spark, warehouse, expected):
    assert_frames_equal(
        cast_failure_audit(spark, warehouse.root.path), expected("cast_failure_audit")
    )


def test_report_and_sql_commands(spark, warehouse, expected, tmp_path):
    assert (
        main(
            [
                "report",
                warehouse.root.path,
                "revenue_by_historic_state",
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "report")),
        expected("revenue_by_historic_state"),
    )
    query_args = ["SELECT * FROM asked_gold.dim_seller", "--register", "asked_"]
    assert (
        main(
            ["sql", warehouse.root.path, *query_args, "--output", str(tmp_path / "sql")]
        )
        == 0
    )
    assert_frames_equal(
        spark.read.parquet(str(tmp_path / "sql")), expected("dim_seller")
    )
    assert_frames_equal(
        spark.table("all_snapshots.snap_dim_customers"), expected("customer_snapshot")
    )
    assert_frames_equal(
        spark.table("all_silver.order_items").select("price"),
        expected("silver_order_items").select("price"),
    )


def test_check_and_superseded_commands(warehouse, capsys):
    assert main(["superseded", warehouse.root.path]) == 0
    versions = [Path(line) for line in capsys.readouterr().out.splitlines()]
    assert [
        path.name for path in versions if path.parent.name == "fct_order_items"
    ] == ["version=1", "version=2"]
    assert main(["check", warehouse.root.path]) == 1


def test_status_command(spark, warehouse, expected, tmp_path):
    def run_status(view: str):
        assert (
            main(
                ["status", warehouse.root.path, view, "--output", str(tmp_path / view)]
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / view))

    assert_frames_equal(run_status("rules"), expected("expectation_metrics"))
    row_counts = [
        (feed, len(records)) for feed, records in make_edge_case_feeds().items()
    ]
    assert_rows_equal(run_status("files").groupBy("feed").sum("row_count"), row_counts)
    assert_frames_equal(run_status("bronze"), expected("bronze_contents"))
    schema_rows = [
        (feed, column, 1, f"{feed}_1.csv", 3, 0)
        for feed, columns in FEEDS.items()
        for column in columns
    ]
    assert_rows_equal(run_status("schemas"), schema_rows)


def test_screen_command_fails_on_field_count_mismatch(spark, tmp_path):
    write_landing_files(tmp_path / "landing", "1", {"sellers": [{"seller_id": "a"}]})
    command = ["screen", str(tmp_path / "warehouse"), str(tmp_path / "landing")]
    assert main(command) == 0
    (tmp_path / "landing" / "sellers_2.csv").write_text("seller_id,seller_city\nb\n")
    assert main(command) == 1


def test_catalog_reflects_new_rows_and_schema_evolution(spark, folder):
    warehouse = Warehouse(spark, folder.path)
    for batch_id, column in enumerate(["seller_id", "tier"]):
        warehouse.bronze("sellers").append(
            create_small_df(spark, [("x",)], f"{column} string"), batch_id
        )
        catalog.register(warehouse, "dev_")
    assert_rows_equal(spark.table("dev_bronze.sellers"), [("x", None), (None, "x")])
    with pytest.raises(catalog.NamespaceConflictError):
        catalog.register(Warehouse.scratch(spark), "dev_")


def test_load_with_fail_on_violation_accepts_empty_input_and_fails_on_invalid_data(
    spark, tmp_path
):
    (tmp_path / "landing").mkdir()
    command = [
        "load",
        str(tmp_path / "warehouse"),
        str(tmp_path / "landing"),
        "--fail-on-violation",
    ]
    command += ["--calendar", "2020-01-01", "2020-01-08"]
    assert main([*command, "--run-time", "2020-01-01"]) == 0
    write_landing_files(
        tmp_path / "landing",
        "1",
        {"sellers": [{"seller_id": "a", "seller_state": "XX"}]},
    )
    assert main([*command, "--run-time", "2020-01-02"]) == 1
    non_empty_tables_df = (
        inventory(Warehouse(spark, str(tmp_path / "warehouse")))
        .filter("row_count > 0")
        .drop("amount")
    )
    assert_rows_equal(
        non_empty_tables_df,
        [("bronze", "sellers", 1), ("silver", "sellers", 1), ("gold", "dim_date", 7)],
    )


def test_gold_refresh_overwrites_previous_run(spark, odd_archive):
    expected = []
    for run, landed_before in ((1, datetime(2019, 1, 1)), (2, None)):
        for name in GOLD_TABLES:
            table = (
                connect_duckdb(odd_archive, landed_before)
                .sql(load_sql_definition(name))
                .to_arrow_table()
            )
            expected += [
                (run, name, column, len(table), table[column].null_count)
                for column in table.column_names
            ]
    assert_rows_equal(gold_refresh(spark, odd_archive), expected)


def test_tables_are_built_in_dependency_order():
    step_by_table = {
        name: index for index, step in enumerate(BUILD_STEPS) for name in step
    }
    assert all(
        step_by_table[dep] < step_by_table[name]
        for name, deps in GOLD_TABLES.items()
        for dep in deps
    )
