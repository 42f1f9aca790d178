"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.operators.joins import lookup, lookup_flooded
from quayside.plans.mart import GOLD_TABLES, Mart
from quayside.reports.orders import order_drill_across, order_fulfilment
from quayside.reports.revenue import star_revenue
from quayside.session import materialize, clone_session, create_small_df
from tests.support import assert_frames_equal, write_archive


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled and low skew detection thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    return clone_session(spark, settings)


def test_skewed_join_is_split_between_aggregations_on_join_key(at_scale, plan):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    facts_df = at_scale.range(200_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    parents_df = at_scale.range(5000).groupBy((F.col("id") % 1000).alias("key")).count()
    totals_df = (
        lookup(facts_df, parents_df, "key")
        .groupBy("key")
        .agg(F.max("value"), F.sum("count"))
    )
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in plan(totals_df)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_skewed_parent_lookup_balances_partitions_and_matches_left_join(at_scale):
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 3 == 1, F.col("id"))
        .alias("key")
    )
    parents_df = materialize(at_scale.range(30_000).select(key, "id"), "test")
    lines_df = create_small_df(
        at_scale,
        [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")],
        "key bigint, line string",
    )
    joined_df = lookup_flooded(lines_df, parents_df, "key", flood_rows=1000)
    assert_frames_equal(joined_df, lines_df.join(parents_df, "key", "left"))
    partition_counts_df = (
        materialize(joined_df.withColumn("task", F.spark_partition_id()), "test")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.25


def test_fact_built_from_archive_spreads_skewed_order_across_partitions(
    at_scale, tmp_path
):
    order_ids = ["flood" if i % 3 == 0 else str(i) for i in range(18_000)]
    orders = [
        {"order_id": order_id, "customer_id": order_id, "order_status": "created"}
        for order_id in order_ids
    ]
    archive = write_archive(
        tmp_path,
        orders=orders,
        order_payments=[{"order_id": order_id} for order_id in set(order_ids)],
    )
    facts_df = Mart.of_archive(at_scale, archive).gold("fct_order_payments")
    partition_counts_df = (
        materialize(facts_df.withColumn("task", F.spark_partition_id()), "test")
        .groupBy("task")
        .count()
    )
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == len(order_ids) and max_partition_rows < 0.15 * total_rows


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_stays_in_jvm_and_broadcasts_only_date_dimension(
    at_scale, odd_archive, plan, name
):
    plan_text = plan(Mart.of_archive(at_scale, odd_archive).gold(name))
    assert not re.search(
        "Python|Cartesian|NestedLoop|Exchange SinglePartition", plan_text
    )
    assert all(
        "sk_date" in line
        for line in plan_text.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_customers_are_partially_deduplicated_before_shuffle(spark, odd_archive, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(Mart.of_archive(spark, odd_archive).gold("dim_customer")),
    )


def test_reports_scan_only_required_tables_and_columns(at_scale, odd_archive, plan):
    scans = [
        line
        for line in plan(star_revenue(at_scale, odd_archive)).splitlines()
        if "FileScan" in line
    ]
    assert scans and not re.search(
        "raw_sellers|raw_geolocation|order_approved_at|order_item_id", "".join(scans)
    )
    assert "raw_customers" not in plan(order_fulfilment(at_scale, odd_archive))


def test_archive_reports_avoid_redundant_parent_joins(at_scale, odd_archive, plan):
    revenue_plan = plan(star_revenue(at_scale, odd_archive))
    assert (
        revenue_plan.count("Exchange hash") <= 14
        and revenue_plan.count("raw_products") == 1
    )
    assert "raw_orders" not in plan(order_drill_across(at_scale, odd_archive))
