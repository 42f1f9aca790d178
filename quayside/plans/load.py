"""End-to-end warehouse load, from landing files to the star schema."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.operators.calendar import Calendar
from quayside.operators.profile import table_sizes
from quayside.plans.dimensions import CALENDAR
from quayside.plans.gold import build_gold
from quayside.plans.mart import GOLD_TABLES, Mart
from quayside.plans.snapshot import snapshot_customers
from quayside.plans.warehouse import CUSTOMER_HISTORY, LAYERS, Warehouse
from quayside.quality.publish import PUBLISHED, write_audit_publish
from quayside.sources.feeds import FEEDS, text_schema
from quayside.streaming.bronze import ingest_feeds
from quayside.streaming.silver import refresh_silver

log = logging.getLogger(__name__)

# Amount columns used to reconcile silver and gold.
AMOUNT_COLUMNS = {
    ("silver", "order_items"): "price",
    ("silver", "order_payments"): "payment_value",
    ("gold", "fct_order_items"): "price",
    ("gold", "fct_order_payments"): "payment_value",
}


class TablesHeldBack(RuntimeError):
    """Raised when a write-audit-publish load leaves some gold tables unpublished."""


def load_warehouse(
    warehouse: Warehouse,
    landing_path: str,
    run_time: datetime,
    *,
    layers: Collection[str] = LAYERS,
    file_format: str = "csv",
    prefixes: Mapping[str, str] | None = None,
    one_line_feeds: Collection[str] = (),
    calendar: Calendar = CALENDAR,
    fail_on_violation: bool = False,
) -> None:
    """Load new data from the landing folder into the warehouse.

    Ingests new files into bronze, loads new rows into silver, merges the customer history as of
    ``run_time`` and rebuilds gold. Each stage reads the previous stage's stored output and runs only
    if that stage succeeded. An interrupted load can safely be rerun with the same ``run_time``.

    ``layers`` selects the stages to run. With ``fail_on_violation``, gold tables are only
    published if they pass their tests, and ``TablesHeldBack`` is raised if any fail.
    """
    if unknown_layers := sorted(set(layers) - set(LAYERS)):
        raise ValueError(
            f"There is no layer named {unknown_layers[0]!r}; the layers are {', '.join(LAYERS)}."
        )
    if "bronze" in layers:
        ingest_feeds(warehouse, landing_path, file_format, prefixes, one_line_feeds)
        log.info("Bronze holds every file of %s", landing_path)
    if "silver" in layers:
        for feed, counts in refresh_silver(warehouse).items():
            log.info(
                "Silver %s: %d rows read, %d written, %d dropped, %d warned about",
                feed,
                *counts,
            )
    source = Mart(warehouse.spark, warehouse.read_silver, calendar=calendar)
    if "snapshots" in layers:
        snapshot_customers(warehouse, source.silver("customers"), run_time)
        log.info("The customer history reaches %s", run_time)
    if "gold" in layers:
        _refresh_gold(source, warehouse, fail_on_violation)
        log.info("Gold is rebuilt")


def _refresh_gold(source: Mart, warehouse: Warehouse, fail_on_violation: bool) -> None:
    if not fail_on_violation:
        build_gold(source, warehouse)
    elif blocked := [
        decision
        for decision in write_audit_publish(source, warehouse)
        if decision.status != PUBLISHED
    ]:
        raise TablesHeldBack(
            "Not published: "
            + ", ".join(f"{d.table_name} ({d.status})" for d in blocked)
        )


def read_stored_tables(warehouse: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """Return a snapshot of each stored table, keyed by layer and name. Later loads do not affect the result."""
    tables = {
        ("bronze", feed): warehouse.bronze(feed).read(text_schema(columns))
        for feed, columns in FEEDS.items()
    }
    tables |= {("silver", feed): warehouse.read_silver(feed) for feed in FEEDS}
    versioned_tables = {
        ("snapshots", CUSTOMER_HISTORY): warehouse.customer_history.table
    }
    versioned_tables |= {("gold", name): warehouse.gold(name) for name in GOLD_TABLES}
    return tables | {
        name: table.read() for name, table in versioned_tables.items() if table.exists()
    }


def inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored table, with its row count and the total of its amount column, if any."""
    return table_sizes(
        read_stored_tables(warehouse), "layer string, table_name string", AMOUNT_COLUMNS
    )
