"""Tests for shuffle volume, storage size and task skew. All IDs and records are synthetic."""

import re
from datetime import datetime
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from quayside.definitions import load_sql_definition
from quayside.models import recommendations
from quayside.operators import joins
from quayside.operators.cube import cube_with_distinct_counts
from quayside.operators.ids import pack_ids, unpack_ids
from quayside.plans.facts import ITEM_FACT_COLUMNS, with_surrogate_key
from quayside.plans.gold import build_gold
from quayside.plans.incremental import update_item_facts
from quayside.plans.mart import GOLD_TABLES, Mart
from quayside.plans.snapshot import customer_snapshot
from quayside.plans.warehouse import Warehouse
from quayside.quality.builds import diff_tables
from quayside.reports.geography import nearest_seller_of_product
from quayside.session import materialize, clone_session, create_small_df
from quayside.sources.feeds import REPLAY_RUNS
from quayside.sources.tables import AppendTable, VersionedTable
from tests.support import (
    assert_rows_equal,
    assert_frames_equal,
    connect_duckdb,
    collect_rows,
    shuffling_under,
    write_archive,
)

NUM_ORDERS = 6000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that treats every table as too large for an automatic broadcast join."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": 1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return clone_session(spark, settings)


def make_hex_id(prefix: str, index: int) -> str:
    return md5(f"{prefix}{index}".encode()).hexdigest()


def test_best_seller_recommendations_avoid_task_skew(large, monkeypatch):
    captured_dfs = []
    original_offers = recommendations._offers
    monkeypatch.setattr(
        recommendations,
        "_offers",
        lambda *dfs: captured_dfs.append(original_offers(*dfs)) or captured_dfs[0],
    )
    purchases = [(make_hex_id("u", i), i % 2, 0) for i in range(20_000)]
    recommendations_df = recommendations.recommend(
        create_small_df(large, purchases, "u string, p int, t int"), 1
    )
    assert_rows_equal(
        recommendations_df.select("group", "other"),
        [(customer, 1 - product) for customer, product, _ in purchases],
    )
    task_counts_df = (
        materialize(captured_dfs[0].withColumn("task", F.spark_partition_id()), "test")
        .groupBy("task")
        .count()
    )
    assert task_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.4


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write three years of single-item, single-payment orders, each with a unique customer, product and seller."""
    id_columns = (
        "order_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
    )
    common_fields = {
        "order_status": "created",
        "price": "1",
        "geolocation_lat": "1",
        "geolocation_lng": "2",
    }
    common_fields |= {
        f"{entity}_zip_code_prefix": "1"
        for entity in ("customer", "seller", "geolocation")
    }
    records = [
        {
            **common_fields,
            **{name: make_hex_id(name, i) for name in id_columns},
            "landed_at": datetime(2017 + i % 3, 6, 1),
        }
        for i in range(NUM_ORDERS)
    ]
    feeds = (
        "orders",
        "customers",
        "order_items",
        "order_payments",
        "products",
        "sellers",
        "geolocation",
    )
    return write_archive(
        tmp_path_factory.mktemp("volumes"), **dict.fromkeys(feeds, records)
    )


def test_packed_ids_round_trip_without_collisions(spark):
    ids = [
        None,
        "",
        "a",
        "61" * 16,
        "a" * 15,
        "a" * 16,
        "a" * 15 + "\0",
        "a" * 16 + "\0",
        "é" * 8,
    ]
    ids += ["ab" * 16, "AB" * 16, "ab" * 16 + "\n", "ab" * 17, "0" * 32]
    packed_df = pack_ids(
        create_small_df(spark, zip(ids), "id string"), ["id"]
    ).distinct()
    assert_rows_equal(unpack_ids(packed_df, ["id"]), zip(ids))


def test_payment_facts_shuffle_packed_ids(large, archive):
    with shuffling_under(large, 160 * NUM_ORDERS):
        facts_df = Mart.of_archive(large, archive).gold("fct_order_payments")
        assert_frames_equal(
            facts_df,
            connect_duckdb(archive).sql(load_sql_definition("fct_order_payments")),
        )


def test_ids_are_stored_compactly(spark, folder):
    ids_df = spark.range(NUM_ORDERS, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("id")
    )
    append_table = AppendTable(folder / "growing")
    versioned_table = VersionedTable(folder / "replaced")
    append_table.append(ids_df, 0)
    append_table.revise(ids_df)
    versioned_table.replace(ids_df)
    assert folder.size() < 3 * 22 * NUM_ORDERS
    assert_frames_equal(append_table.read(), versioned_table.read())


@pytest.mark.parametrize(
    "broadcast_rows, bytes_per_key", [(joins.BROADCAST_ROWS, 110), (0, 155)]
)
def test_diff_tables_does_not_reshuffle_unchanged_rows(
    large, monkeypatch, broadcast_rows, bytes_per_key
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    changed_row, deleted_row, *unchanged_rows = [
        (make_hex_id("o", i), make_hex_id("u", i)) for i in range(NUM_ORDERS)
    ]
    builds = [changed_row, deleted_row, *unchanged_rows], [
        (changed_row[0], None),
        (None, None),
        *unchanged_rows,
    ]
    old_df, new_df = (
        create_small_df(large, records, "order_id string, sk_customer string")
        for records in builds
    )
    with shuffling_under(large, bytes_per_key * NUM_ORDERS):
        diff_df = diff_tables(old_df, new_df, ["order_id"]).withColumn(
            "key", F.col("key.order_id")
        )
        assert_rows_equal(
            diff_df,
            [
                (changed_row[0], 1, 1, "sk_customer"),
                (deleted_row[0], 1, 0, None),
                (None, 0, 1, None),
            ],
        )


def test_customer_snapshot_shuffles_packed_ids(large, archive):
    with shuffling_under(large, 170 * NUM_ORDERS):
        snapshot_df = customer_snapshot(large, archive)
    assert_frames_equal(
        snapshot_df,
        connect_duckdb(archive).sql(load_sql_definition("customer_snapshot")),
    )


def test_lookup_does_not_inflate_shuffled_rows(large):
    ids_df, lookup_df = (
        large.range(10 * NUM_ORDERS + extra_rows, numPartitions=2)
        for extra_rows in (0, 1)
    )
    with shuffling_under(large, 2 * 10 * 10 * NUM_ORDERS):
        assert joins.lookup(ids_df, lookup_df, "id", "inner").count() == 10 * NUM_ORDERS


def test_cube_counts_distinct_without_grouping_by_id_and_level(spark, capsys):
    facts_df = spark.range(500).selectExpr(
        "nullif(id % 3, 0) a", "nullif(id % 5, 0) b", "nullif(id % 40, 0) who", "id n"
    )
    cube_df = cube_with_distinct_counts(facts_df, ["a", "b"], ["n"], {"persons": "who"})
    expected_df = facts_df.cube("a", "b").agg(
        F.grouping_id(), F.sum("n"), F.count_distinct("who")
    )
    assert_rows_equal(
        cube_df.select("a", "b", "level", "n", "persons"), collect_rows(expected_df)
    )
    cube_df.explain()
    grouping_keys = re.findall(r"keys?=\[(.*?)\]", capsys.readouterr().out)
    assert grouping_keys and not any(
        "_id" in key and "level" in key for key in grouping_keys
    )


def test_gold_build_shuffles_order_items_once(large, archive):
    mart = Mart.of_archive(large, archive)
    warehouse = Warehouse.scratch(large)
    build_gold(
        mart, warehouse, [name for name in GOLD_TABLES if not name.startswith("fct")]
    )
    with shuffling_under(large, 335 * NUM_ORDERS):
        built_mart = build_gold(mart, warehouse, ["fct_order_items"])
    assert_frames_equal(
        built_mart.gold("fct_order_items"),
        connect_duckdb(archive).sql(load_sql_definition("fct_order_items")),
    )


def test_gold_matches_reference_sql_on_edge_cases_without_auto_broadcast(
    large, odd_archive
):
    built_mart = build_gold(
        Mart.of_archive(large, odd_archive), Warehouse.scratch(large)
    )
    for name in GOLD_TABLES:
        assert_frames_equal(
            built_mart.gold(name),
            connect_duckdb(odd_archive).sql(load_sql_definition(name)),
        )


@pytest.mark.parametrize(
    "further",
    [[], [("p3", "by hand")], [("p3", make_hex_id("p", 3))] * joins.HOT_KEY_ROWS],
    ids=["hashed", "other", "flood"],
)
def test_with_surrogate_key_matches_left_join_to_dimension(large, further):
    dim_rows = [
        (None, "unknown"),
        *((f"p{i}", make_hex_id("p", i)) for i in (1, 2, 2)),
        *further,
    ]
    dim_df = create_small_df(large, dim_rows, "product_id string, sk_product string")
    items_df = create_small_df(
        large, zip([None, "p0", "p1", "p2", "p2", "p3"]), "product_id string"
    )
    packed_df = pack_ids(items_df, items_df.columns)
    assert_frames_equal(
        unpack_ids(with_surrogate_key(packed_df, packed_df, dim_df), dim_df.columns),
        items_df.join(dim_df, "product_id", "left"),
    )


def test_incremental_fact_update_shuffles_packed_ids(large, archive):
    mart = Mart.of_archive(large, archive)
    table = VersionedTable.scratch(large, "test")
    update_item_facts(table, mart.landed(REPLAY_RUNS[1].so_far()), F.lit(True), 1)
    with shuffling_under(large, 575 * NUM_ORDERS):
        update_item_facts(table, mart, REPLAY_RUNS[2].new(), 2)
    assert_frames_equal(
        table.read().select(*ITEM_FACT_COLUMNS),
        connect_duckdb(archive).sql(load_sql_definition("fct_order_items")),
    )


def test_dim_customer_does_not_shuffle_surrogate_keys(large, archive):
    with shuffling_under(large, 85 * NUM_ORDERS):
        customers_df = Mart.of_archive(large, archive).gold("dim_customer")
        assert_frames_equal(
            customers_df,
            connect_duckdb(archive).sql(load_sql_definition("dim_customer")),
        )


@pytest.mark.parametrize("name", ["dim_customer", "dim_seller"])
def test_join_to_small_stored_geolocation_table_does_not_shuffle_addresses(
    large, archive, capsys, name
):
    build_gold(
        Mart.of_archive(large, archive), Warehouse.scratch(large), ["int_geolocation"]
    ).build(name).explain()
    assert capsys.readouterr().out.count("Exchange hash") == 1


def test_compaction_balances_output_when_input_file_sizes_are_skewed(spark, folder):
    table = AppendTable(folder)
    for batch_id, (num_rows, num_files) in enumerate([(160_000, 8), (100, 100)]):
        table.append(
            spark.range(num_rows, numPartitions=num_files).select(
                F.xxhash64("id").alias("value")
            ),
            batch_id,
        )
    table.compact(file_bytes=400_000)
    rows_per_file = [
        row_count
        for _, row_count in collect_rows(
            table.read()
            .select(F.input_file_name().alias("file"))
            .groupBy("file")
            .count()
        )
    ]
    assert sum(rows_per_file) == 160_100 and max(rows_per_file) < 0.45 * sum(
        rows_per_file
    )


def test_nearest_seller_search_shuffles_packed_keys(large, archive):
    nearest_seller_df = nearest_seller_of_product(large, archive)
    with shuffling_under(large, 410 * NUM_ORDERS):
        assert_frames_equal(
            nearest_seller_df,
            connect_duckdb(archive).sql(
                load_sql_definition("nearest_seller_of_product")
            ),
        )
