"""Tests for maintenance jobs that modify a live warehouse. All records are synthetic."""

import logging
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.cli import main
from quayside.definitions import load_sql_definition
from quayside.operators.expectations import not_null
from quayside.plans.gold import dim_date
from quayside.plans.load import load_warehouse
from quayside.plans.mart import GOLD_TABLES, Mart, with_dependants
from quayside.plans.recovery import erase_persons
from quayside.plans.silver import SilverSpec
from quayside.plans.warehouse import Warehouse
from quayside.quality.builds import GRAINS, build_and_test, gold_build_diff
from quayside.quality.repairs import replay_quarantine
from quayside.session import create_small_df
from quayside.streaming.live import LiveTables
from quayside.streaming.silver import rebuild_silver, refresh_silver
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    write_landing_files,
    collect_rows,
    stopped_at,
    write_archive,
)

ITEMS = "order_items"


def make_purchase_feeds(person_id: str) -> dict[str, list[dict]]:
    """Build feeds for one order, with a line item duplicated at the source and an invalid one that silver drops."""
    order = {"order_id": f"order {len(person_id)}"}
    customer = {"customer_id": f"customer {len(person_id)}"}
    return {
        "customers": [
            {
                **customer,
                "customer_unique_id": person_id,
                "customer_zip_code_prefix": prefix,
            }
            for prefix in ("1", "none")
        ],
        "orders": [{**order, **customer, "order_status": "created"}],
        ITEMS: [{**order, "price": price} for price in ("5", "5", "free")],
        "order_payments": [order],
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix=None)


@pytest.fixture
def add_prices(spark, warehouse):
    def append(*prices: str) -> None:
        bronze = warehouse.bronze(ITEMS)
        bronze.append(
            create_small_df(spark, zip(prices), "price string").coalesce(1),
            bronze.next_batch(),
        )

    return append


def read_prices(table) -> list:
    return [price for (price,) in collect_rows(table.read().select("price"))]


def test_silver_resumes_after_compaction_without_reading_superseded_files(
    warehouse, add_prices
):
    add_prices("1", "1")
    refresh_silver(warehouse, [ITEMS])
    add_prices("2")
    warehouse.bronze(ITEMS).compact()
    for file in (
        file
        for folder in warehouse.superseded()
        for file in Path(folder).glob("*.parquet")
    ):
        file.write_bytes(b"spoilt on purpose")
    add_prices("3")
    assert refresh_silver(warehouse, [ITEMS])[ITEMS].rows_read == 2
    warehouse.bronze(ITEMS).compact()
    assert refresh_silver(warehouse, [ITEMS])[ITEMS].rows_read == 0
    assert read_prices(warehouse.silver(ITEMS)) == [1, 1, 2, 3]


def test_quarantine_replay_is_exactly_once_after_failure_and_intervening_load(
    warehouse, add_prices
):
    add_prices("1", " R$2,50", "free", "R$0")
    refresh_silver(warehouse, [ITEMS])
    with stopped_at("/silver/", after_commit=True):
        replay_quarantine(warehouse)
    add_prices("3", "4,25")
    refresh_silver(warehouse, [ITEMS])
    assert [len(replay_quarantine(warehouse)[ITEMS]) for _ in range(2)] == [1, 0]
    assert read_prices(warehouse.silver(ITEMS)) == [
        1,
        Decimal("2.5"),
        3,
        Decimal("4.25"),
    ]
    assert read_prices(warehouse.quarantine(ITEMS)) == ["R$0", "free"]


def test_rebuild_applies_new_rules_to_existing_rows_and_stream_resumes(
    warehouse, add_prices
):
    lenient_spec = SilverSpec(rules=(not_null("has_price", "price"),))
    add_prices("1", "free", None)
    refresh_silver(warehouse, [ITEMS])
    with stopped_at("/silver/"):
        rebuild_silver(warehouse, ITEMS, lenient_spec)
    assert read_prices(warehouse.silver(ITEMS)) == [1]
    add_prices("unread")
    rebuild_silver(warehouse, ITEMS, lenient_spec)
    add_prices("gift")
    assert (
        refresh_silver(warehouse, [ITEMS], {ITEMS: lenient_spec})[ITEMS].rows_read == 1
    )
    assert read_prices(warehouse.silver(ITEMS)) == ["1", "free", "gift", "unread"]
    assert read_prices(warehouse.quarantine(ITEMS)) == [None]
    counts_df = (
        warehouse.rule_metrics(ITEMS)
        .read()
        .groupBy("rule_name")
        .sum("passed_rows", "failed_rows")
    )
    assert_rows_equal(counts_df, [("has_price", 4, 1)])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load a shared warehouse and register it in the catalog. Each test must leave it in a consistent state."""
    root = tmp_path_factory.mktemp("maintenance")
    warehouse = Warehouse(spark, str(root / "warehouse"), "kept_")
    for person_id in ("ann", "person to forget"):
        write_landing_files(root / "landing", person_id, make_purchase_feeds(person_id))
    load_warehouse(warehouse, str(root / "landing"), datetime(2020, 1, 1))
    return warehouse, root / "landing"


def test_erased_person_remains_only_in_folders_listed_for_expiry(spark, loaded):
    warehouse = loaded[0]
    person_id = "person to forget"
    LiveTables(warehouse).refresh(["customers"])
    paths_to_expire = erase_persons(
        warehouse,
        create_small_df(spark, [(person_id,), (None,)], "customer_unique_id string"),
    )
    LiveTables(warehouse).refresh(["customers"])
    for file in Path(warehouse.root.path).rglob("*.parquet"):
        if not any(map(file.is_relative_to, paths_to_expire)):
            assert person_id not in pq.ParquetFile(file).read().to_pydict().get(
                "customer_unique_id", ()
            ), file
    assert (
        spark.table("kept_live.customers")
        .filter("customer_unique_id LIKE 'ann'")
        .count()
        == 1
    )
    assert (
        spark.table("kept_gold.fct_order_items").filter("sk_customer IS NULL").count()
        == 2
    )


def test_selective_build_reads_unselected_tables_without_rebuilding_them(spark, loaded):
    warehouse, landing_dir = loaded
    write_landing_files(landing_dir, "late", make_purchase_feeds("newcomer"))
    load_warehouse(
        warehouse, str(landing_dir), datetime(2020, 1, 1), layers=["bronze", "silver"]
    )
    files = {name: warehouse.gold(name).read().inputFiles() for name in GOLD_TABLES}
    report_df = build_and_test(
        Mart.of_warehouse(warehouse), warehouse, ["fct_order_payments"]
    )
    assert [
        row.table_name for row in report_df.collect() if row.rebuilt or row.tests
    ] == ["fct_order_payments"]
    assert [
        name
        for name in files
        if warehouse.gold(name).read().inputFiles() != files[name]
    ] == ["fct_order_payments"]
    unmatched_sql = "SELECT * FROM kept_gold.fct_order_payments WHERE order_id = 'order 8' AND sk_customer IS NULL"
    assert spark.sql(unmatched_sql).count() == 1
    main(
        [
            "build",
            warehouse.root.path,
            "--select",
            "dim_customer",
            "--with-dependants",
            "--register",
            "kept_",
        ]
    )
    assert spark.sql(unmatched_sql).isEmpty()
    assert with_dependants(["dim_seller"]) == ["dim_seller", "fct_order_items"]


def test_gold_build_diff_matches_reference_implementation(spark, odd_archive):
    def group_rows_by_key(name, landed_before):
        rows_by_key = defaultdict(list)
        for row in (
            connect_duckdb(odd_archive, landed_before)
            .sql(load_sql_definition(name))
            .to_arrow_table()
            .to_pylist()
        ):
            rounded = {
                column: round(value, 8) if isinstance(value, float) else value
                for column, value in row.items()
            }
            rows_by_key[tuple(row[column] for column in GRAINS[name])].append(
                tuple(rounded.items())
            )
        return rows_by_key

    expected = []
    for name in GOLD_TABLES:
        old, new = group_rows_by_key(name, datetime(2019, 1, 1)), group_rows_by_key(
            name, None
        )
        for key in old.keys() | new.keys():
            if Counter(old[key]) != Counter(new[key]):
                changed_columns = sorted(
                    {
                        column
                        for column, _ in set().union(*old[key]) ^ set().union(*new[key])
                    }
                )
                changed_columns_csv = (
                    ",".join(changed_columns) if old[key] and new[key] else None
                )
                expected.append(
                    (
                        name,
                        *(*key, None)[:2],
                        len(old[key]),
                        len(new[key]),
                        changed_columns_csv,
                    )
                )
    assert_rows_equal(gold_build_diff(spark, odd_archive), expected)


def test_dim_date_warns_about_purchases_outside_calendar_range(spark, tmp_path, caplog):
    order = {"order_id": "o", "customer_id": "c", "order_status": "created"}
    timestamps = [
        "2015-12-31 23:59:59",
        "2019-12-31 23:59:59",
        "2020-01-01",
        "2020-01-01",
        None,
    ]
    archive = write_archive(
        tmp_path,
        orders=[{**order, "order_purchase_timestamp": ts} for ts in timestamps],
    )
    with caplog.at_level(logging.WARNING, "quayside"):
        assert dim_date(spark, archive).count() == 1461
    assert "3 order rows were purchased outside the calendar" in caplog.text
