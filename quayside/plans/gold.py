"""Silver to gold: rebuild the star schema, replacing each table atomically."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import union_all
from quayside.operators.profile import null_counts
from quayside.plans.catalog import kept_current
from quayside.plans.facts import with_date_key
from quayside.plans.mart import (
    FACTS,
    GOLD_TABLES,
    FEED_DEPENDANTS,
    Mart,
    with_dependants,
)
from quayside.plans.snapshot import snapshot_customers
from quayside.plans.warehouse import Warehouse
from quayside.session import run_in_parallel
from quayside.sources.feeds import LoadRun, schedule_runs

log = logging.getLogger(__name__)

# Tables within a step are independent of each other and are built in parallel.
BUILD_STEPS = (
    ("int_geolocation", "dim_date", "dim_product"),
    ("dim_customer", "dim_seller"),
    ("order_keys",),
    ("fct_order_items", "fct_order_payments", "fct_order_reviews"),
)
# The check for hot keys (heavily duplicated parents) runs in parallel with the first step.
HOT_KEY_CHECK = "flood check"

REBUILD_RUNS = schedule_runs("2019-01-01", "2020-07-01")


def build_gold(
    source: Mart, warehouse: Warehouse, table_names: Collection[str] = GOLD_TABLES
) -> Mart:
    """Rebuild the given gold tables from the silver layer of ``source``, and return the resulting mart.

    Each step reads the output of earlier steps; tables that are not selected are read as they are.
    If a table fails to build, its previous version stays readable and no later step runs.
    """
    if unknown := sorted(set(table_names) - GOLD_TABLES.keys()):
        raise ValueError(f"There is no gold table named {unknown[0]!r}.")
    tables = {name: warehouse.gold(name) for name in GOLD_TABLES} | {
        "order_keys": warehouse.system("order_keys")
    }
    to_build = (
        {*table_names, "order_keys"}
        if set(table_names) & set(FACTS)
        else set(table_names)
    )
    mart = Mart(source.spark, source.silver, tables, source.calendar)

    def run_task(name: str) -> object:
        return (
            mart.multiplying
            if name == HOT_KEY_CHECK
            else tables[name].replace(mart.build(name))
        )

    first_step, *later_steps = (to_build.intersection(step) for step in BUILD_STEPS)
    with kept_current(warehouse, "gold"):
        for step in (
            {*first_step, HOT_KEY_CHECK} if "order_keys" in to_build else first_step,
            *later_steps,
        ):
            run_in_parallel(source.spark, run_task, step)
    return mart


def rebuild_downstream_tables(warehouse: Warehouse, feeds: Iterable[str]) -> None:
    """Rebuild the published gold tables that depend on ``feeds``, after those feeds have been repaired."""
    affected = with_dependants(name for feed in feeds for name in FEED_DEPENDANTS[feed])
    build_gold(
        Mart.of_warehouse(warehouse),
        warehouse,
        [name for name in affected if warehouse.gold(name).exists()],
    )


def gold_refresh(
    spark: SparkSession, location: str, runs: Sequence[LoadRun] = REBUILD_RUNS
) -> DataFrame:
    """Replay the customer snapshot and then the gold build; return each run's row and null counts per gold column."""
    mart = Mart.open(spark, location)
    warehouse = Warehouse.scratch(spark)
    reports = []
    for run in runs:
        source = mart.landed(run.so_far())
        snapshot_customers(warehouse, source.silver("customers"), run.time)
        gold_mart = build_gold(source, warehouse)
        run_no = F.lit(run.number).alias("run_no")
        reports += [
            null_counts(gold_mart.gold(name)).select(
                run_no, F.lit(name).alias("table_name"), "*"
            )
            for name in GOLD_TABLES
        ]
    return union_all(reports)


def _build_scratch_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Build a single gold table into scratch space and read it back."""
    table = Warehouse.scratch(spark).gold(name)
    table.replace(Mart.open(spark, location).build(name))
    return table.read()


def int_geolocation(spark: SparkSession, location: str) -> DataFrame:
    """Build one row per zip prefix, with its coordinates, city and state."""
    return _build_scratch_table(spark, location, "int_geolocation")


def dim_date(spark: SparkSession, location: str) -> DataFrame:
    """Build one row per calendar day, and log the number of order rows purchased outside that range."""
    dates = _build_scratch_table(spark, location, "dim_date")
    purchased_at = F.col("order_purchase_timestamp")
    dated_orders = with_date_key(
        Mart.open(spark, location).silver("orders").filter(purchased_at.isNotNull()),
        purchased_at,
        dates,
    )
    unmatched_count = dated_orders.filter("sk_date IS NULL").count()
    log.log(
        logging.WARNING if unmatched_count else logging.INFO,
        "%d order rows were purchased outside the calendar",
        unmatched_count,
    )
    return dates


def dim_customer(spark: SparkSession, location: str) -> DataFrame:
    """Build one row per unique customer, with the current address, coordinates and surrogate key."""
    return _build_scratch_table(spark, location, "dim_customer")


def dim_seller(spark: SparkSession, location: str) -> DataFrame:
    """Build one row per seller, with its address, coordinates and surrogate key."""
    return _build_scratch_table(spark, location, "dim_seller")


def dim_product(spark: SparkSession, location: str) -> DataFrame:
    """Build the product dimension with English category names and surrogate keys."""
    return _build_scratch_table(spark, location, "dim_product")


def fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Build order line facts with customer, product, seller and purchase date keys."""
    return _build_scratch_table(spark, location, "fct_order_items")


def fct_order_payments(spark: SparkSession, location: str) -> DataFrame:
    """Build payment facts with customer and purchase date keys."""
    return _build_scratch_table(spark, location, "fct_order_payments")


def fct_order_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Build review facts with customer and review date keys."""
    return _build_scratch_table(spark, location, "fct_order_reviews")
