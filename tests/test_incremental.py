from datetime import date, datetime

from quayside.definitions import load_sql_definition
from quayside.plans.facts import ITEM_FACT_COLUMNS
from quayside.plans.incremental import (
    backfill_months,
    backfill_payment_months,
    incremental_item_facts,
    merge_customers,
    deduplicate_bronze,
    update_item_facts,
)
from quayside.plans.mart import Mart
from quayside.session import create_small_df
from quayside.sources.feeds import FEEDS, REPLAY_RUNS, read_raw
from quayside.sources.tables import AppendTable, KeyedTable, VersionedTable
from tests.support import (
    assert_rows_equal,
    assert_frames_equal,
    connect_duckdb,
    collect_rows,
    stopped_at,
    write_archive,
)


def test_merged_dimension_matches_full_rebuild_after_each_run(
    spark, folder, odd_archive
):
    mart = Mart.of_archive(spark, odd_archive)
    dimension = KeyedTable(folder / "persons", ["customer_unique_id"])
    for run in REPLAY_RUNS:
        batch_dfs = [
            mart.silver(feed).filter(run.new()) for feed in ("customers", "geolocation")
        ]
        if run.number == 2:
            with stopped_at("persons/version="):
                merge_customers(dimension, *batch_dfs, run.number)
        for _ in range(2):
            merge_customers(dimension, *batch_dfs, run.number)
        rebuilt = connect_duckdb(odd_archive, run.landed_before).sql(
            load_sql_definition("dim_customer")
        )
        assert_frames_equal(dimension.read().select(*rebuilt.columns), rebuilt)


def test_incremental_fact_matches_full_rebuild_after_each_run(spark, odd_archive):
    null_counts_sql = ", ".join(
        f"count(*) - count({key})"
        for key in ("order_status", "sk_customer", "sk_product", "sk_seller")
    )
    expected = []
    for run in REPLAY_RUNS:
        rebuilt = connect_duckdb(odd_archive, run.landed_before).sql(
            load_sql_definition("fct_order_items")
        )
        expected += collect_rows(
            rebuilt.aggregate(
                f"{run.number}, sk_date, count(*), {null_counts_sql}, sum(price)",
                "sk_date",
            )
        )
    assert_rows_equal(incremental_item_facts(spark, odd_archive), expected)


def test_late_arriving_parents_update_only_affected_fact_partitions(
    spark, folder, tmp_path
):
    late_arrival = {"landed_at": datetime(2018, 5, 1)}
    order_fields = {"order_status": "created", "order_purchase_timestamp": "2017-01-01"}
    foreign_keys = [
        {"order_id": "late"},
        {"order_id": "early"},
        {"product_id": "late"},
        {"product_id": "early"},
        {"seller_id": "late"},
    ]
    items = [
        {**key, "price": "1", "landed_at": datetime(2017, month, 1)}
        for month, key in enumerate(foreign_keys, 1)
    ]
    archive = write_archive(
        tmp_path / "archive",
        order_items=[
            *items,
            {"seller_id": "early", "price": "1", "landed_at": datetime(2017, 12, 1)},
        ],
        orders=[
            {"order_id": "late", "customer_id": "x", **order_fields, **late_arrival},
            {"order_id": "early", "customer_id": "c", **order_fields},
        ],
        customers=[
            {
                "customer_id": "c",
                "customer_unique_id": "u",
                "customer_zip_code_prefix": "1",
                **late_arrival,
            }
        ],
        products=[
            {"product_id": "late", **late_arrival},
            {"product_id": "early", "product_category_name": "toys"},
        ],
        category_translation=[{"product_category_name": "toys", **late_arrival}] * 2,
        sellers=[
            {"seller_id": "late", **late_arrival},
            {"seller_id": "early"},
            {"seller_id": "early", **late_arrival},
        ],
    )
    mart = Mart.of_archive(spark, archive)
    table = VersionedTable(folder / "fact")
    december_files = []
    for run in (REPLAY_RUNS[0], REPLAY_RUNS[1], REPLAY_RUNS[1]):
        update_item_facts(table, mart.landed(run.so_far()), run.new(), run.number)
        december_files.append(table.read(["2017-12"]).inputFiles())
    assert_frames_equal(
        table.read().select(*ITEM_FACT_COLUMNS),
        connect_duckdb(archive).sql(load_sql_definition("fct_order_items")),
    )
    assert december_files[0] and december_files[0] == december_files[-1]


def test_backfill_overwrites_only_changed_month_partitions(spark, folder):
    def make_df(*records):
        return create_small_df(spark, records, "day date, note string")

    january, february, march, april = (date(2020, month, 9) for month in (1, 2, 3, 4))
    table = VersionedTable(folder)
    backfill_months(
        table,
        make_df((january, None), (february, "a"), (march, "a"), (None, "a")),
        "day",
    )
    january_files = table.read(["2020-01"]).inputFiles()
    source_df = make_df(
        (january, None), (february, "a"), (february, "a"), (march, "b"), (april, "a")
    )
    assert backfill_months(table, source_df, "day") == [
        "2020-02",
        "2020-03",
        "2020-04",
        "undated",
    ]
    assert backfill_months(table, source_df, "day") == []
    assert_frames_equal(table.read(), source_df)
    assert table.read(["2020-01"]).inputFiles() == january_files


def test_payment_backfill_reports_monthly_metrics(spark, odd_archive):
    payments_by_month = {}
    for snapshot_index, landed_before in enumerate((datetime(2019, 1, 1), None)):
        for payment in collect_rows(
            connect_duckdb(odd_archive, landed_before).sql(
                load_sql_definition("fct_order_payments")
            )
        ):
            payments_by_month.setdefault(
                payment[4] and payment[4].replace(day=1), ([], [])
            )[snapshot_index].append(payment)
    expected = [
        (
            month,
            len(before),
            len(after),
            sum(payment[5] or 0 for payment in after),
            before != after,
        )
        for month, (before, after) in payments_by_month.items()
    ]
    assert_rows_equal(backfill_payment_months(spark, odd_archive), expected)


def test_bronze_deduplication_is_atomic_and_idempotent(spark, folder, odd_archive):
    table = AppendTable(folder)
    raw_df = read_raw(spark, odd_archive, "order_items")
    table.append(raw_df, 0)
    with stopped_at("revision="):
        deduplicate_bronze(table, FEEDS["order_items"])
    assert_frames_equal(table.read(), raw_df)
    for _ in range(2):
        deduplicate_bronze(table, FEEDS["order_items"])
        assert_frames_equal(
            table.read(),
            connect_duckdb(odd_archive).sql(
                load_sql_definition("repair_replayed_rows")
            ),
        )
