"""Warehouse tables updated incrementally from silver streams between gold rebuilds."""

from __future__ import annotations

from collections.abc import Sequence

from quayside.plans.catalog import kept_current
from quayside.plans.dimensions import PERSON_KEY
from quayside.plans.incremental import (
    backfill_months,
    stream_customer_dimension,
    refresh_item_facts,
)
from quayside.plans.warehouse import Warehouse
from quayside.session import run_in_parallel
from quayside.sources.tables import AppendTable, KeyedTable, VersionedTable
from quayside.streaming.matching import LineMatcher
from quayside.streaming.orders import (
    DAILY_COUNTS_KEY,
    count_daily_orders,
    upsert_orders,
)
from quayside.streaming.reviews import append_new_reviews
from quayside.streaming.runner import stateful_session
from quayside.streaming.sales import (
    track_category_revenue,
    track_frequent_values,
    track_order_balances,
)

LIVE_TABLES = (
    "current_orders",
    "daily_orders",
    "matched_lines",
    "unique_reviews",
    "category_revenue",
    "order_balances",
    "frequent_values",
    "customers",
    "item_facts",
    "monthly_payments",
)


class LiveTables:
    """The tables in a warehouse's ``live`` namespace. Each tracks its progress through silver independently."""

    def __init__(self, warehouse: Warehouse) -> None:
        live = warehouse.live
        self.warehouse = warehouse
        self.current_orders = KeyedTable(live / "current_orders", ["order_id"])
        self.daily_orders = KeyedTable(live / "daily_orders", DAILY_COUNTS_KEY)
        self.late_orders = AppendTable(live / "late_orders")
        self.matched_lines = LineMatcher(AppendTable(live / "matched_lines"))
        self.unique_reviews = AppendTable(live / "unique_reviews")
        self.category_revenue = KeyedTable(
            live / "category_revenue", ["window_start", "category"]
        )
        self.order_balances = KeyedTable(live / "order_balances", ["order_id"])
        self.frequent_values = VersionedTable(live / "frequent_values")
        self.customers = KeyedTable(live / "customers", [PERSON_KEY])
        self.item_facts = VersionedTable(live / "item_facts")
        self.monthly_payments = VersionedTable(live / "monthly_payments")

    def refresh(self, tables: Sequence[str] = LIVE_TABLES) -> None:
        """Process new silver rows, then stop. Gold must have been built at least once."""
        warehouse = self.warehouse
        stream_silver = self.warehouse.stream_silver
        stateful_warehouse = Warehouse(
            stateful_session(warehouse.spark), warehouse.root.path
        )
        jobs = {
            "current_orders": lambda: upsert_orders(
                stream_silver("orders"), self.current_orders
            ),
            "daily_orders": lambda: count_daily_orders(
                stream_silver("orders"), self.daily_orders, self.late_orders
            ),
            "matched_lines": lambda: self.matched_lines.run(
                stream_silver("order_items"), stream_silver("orders")
            ),
            "unique_reviews": lambda: append_new_reviews(
                stateful_warehouse.stream_silver("order_reviews"), self.unique_reviews
            ),
            "category_revenue": lambda: track_category_revenue(
                stream_silver("order_items"),
                warehouse.gold("dim_product").read(),
                self.category_revenue,
            ),
            "order_balances": lambda: track_order_balances(
                stream_silver("order_items"),
                stream_silver("order_payments"),
                self.order_balances,
            ),
            "frequent_values": lambda: track_frequent_values(
                stream_silver("order_items").select("seller_id", "product_id"),
                self.frequent_values,
            ),
            "customers": lambda: stream_customer_dimension(
                self.customers, stream_silver("customers"), stream_silver("geolocation")
            ),
            "item_facts": lambda: refresh_item_facts(self.item_facts, warehouse),
            "monthly_payments": lambda: backfill_months(
                self.monthly_payments,
                warehouse.gold("fct_order_payments").read(),
                "sk_date",
            ),
        }
        with kept_current(warehouse, "live"):
            run_in_parallel(warehouse.spark, lambda table: jobs[table](), tables)
