"""Customer history (SCD Type 2): each person's city and state, versioned by the run that detected the change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.history import DuplicateKeysError, versions_as_of
from quayside.plans.catalog import kept_current
from quayside.plans.dimensions import (
    CUSTOMER_ADDRESS,
    PERSON_KEY,
    customer_recency_order,
)
from quayside.plans.mart import Mart
from quayside.plans.warehouse import Warehouse
from quayside.sources.feeds import REPLAY_RUNS, LoadRun

# Before the first run, between runs, exactly at a run time, and after the last run.
AUDIT_INSTANTS = (
    "2017-12-31 23:59:59",
    "2018-06-30 12:00:00",
    "2019-01-01 00:00:00",
    "2021-01-01 00:00:00",
)


def snapshot_customers(
    warehouse: Warehouse, customers: DataFrame, run_time: datetime
) -> None:
    """Merge silver customer records into the history, deduplicating them the same way as the customer dimension."""
    with kept_current(warehouse, "snapshots"):
        warehouse.customer_history.merge(
            customers, CUSTOMER_ADDRESS, run_time, prefer=customer_recency_order()
        )


def customer_snapshot(
    spark: SparkSession, location: str, runs: Sequence[LoadRun] = REPLAY_RUNS
) -> DataFrame:
    """Build the history by replaying ``runs``, each merging all customer records landed so far."""
    warehouse = Warehouse.scratch(spark)
    customers = Mart.open(spark, location).silver("customers")
    for run in runs:
        snapshot_customers(warehouse, customers.filter(run.so_far()), run.time)
    return warehouse.customer_history.read()


def snapshot_partial_source(
    spark: SparkSession, location: str, runs: Sequence[LoadRun] = REPLAY_RUNS
) -> DataFrame:
    """Build the history from only each run's new records. Persons missing from a run keep their open version."""
    warehouse = Warehouse.scratch(spark)
    customers = Mart.open(spark, location).silver("customers")
    for run in runs:
        snapshot_customers(warehouse, customers.filter(run.new()), run.time)
    return warehouse.customer_history.read()


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored customer history, or build it by replay if there is none, as for an archive."""
    history = Warehouse(spark, location).customer_history
    return (
        history.read() if history.table.exists() else customer_snapshot(spark, location)
    )


def snapshot_as_of(
    spark: SparkSession, location: str, timestamps: Sequence[str] = AUDIT_INSTANTS
) -> DataFrame:
    """Return each person's address as of the given UTC timestamps."""
    return versions_as_of(customer_history(spark, location), timestamps).drop(
        "valid_to", "scd_id"
    )


def snapshot_duplicate_guard(
    spark: SparkSession, location: str, runs: Sequence[LoadRun] = REPLAY_RUNS
) -> DataFrame:
    """Report the duplicate keys that cause a merge to fail when customer records are not deduplicated.

    Merges the first run normally, then attempts the last run without deduplication. Each duplicate key is
    listed with its counts of source rows, distinct locations and stored versions, which remain unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    customers = Mart.open(spark, location).silver("customers")
    history = warehouse.customer_history
    snapshot_customers(warehouse, customers.filter(runs[0].so_far()), runs[0].time)
    try:
        history.merge(customers, CUSTOMER_ADDRESS, runs[-1].time)
        duplicate_keys = customers.filter(F.lit(False)).select(
            PERSON_KEY, F.lit(0).cast("long").alias("source_rows")
        )
    except DuplicateKeysError as error:
        duplicate_keys = error.keys
    places = customers.groupBy(PERSON_KEY).agg(
        F.count_distinct(F.struct(*history.tracked)).alias("distinct_places")
    )
    versions = (
        history.read().groupBy(PERSON_KEY).agg(F.count("*").alias("stored_versions"))
    )
    return (
        duplicate_keys.join(places, PERSON_KEY)
        .join(versions, PERSON_KEY, "left")
        .fillna(0, "stored_versions")
    )
