"""Access to silver and gold tables by name, whether stored in a warehouse or derived from an archive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from quayside.operators.calendar import Calendar
from quayside.operators.joins import (
    LookupJoin,
    broadcast_if_small,
    can_broadcast,
    flooded_keys,
    lookup,
    lookup_flooded,
    union_all,
)
from quayside.plans import dimensions, facts
from quayside.plans.dimensions import CALENDAR
from quayside.plans.silver import SILVER_SPECS
from quayside.plans.warehouse import Warehouse
from quayside.session import materialize
from quayside.sources.feeds import read_raw
from quayside.sources.tables import VersionedTable

# Gold tables in build order, mapped to their upstream gold dependencies.
GOLD_TABLES = {
    "int_geolocation": (),
    "dim_date": (),
    "dim_product": (),
    "dim_customer": ("int_geolocation",),
    "dim_seller": ("int_geolocation",),
    "fct_order_items": ("dim_customer", "dim_date", "dim_product", "dim_seller"),
    "fct_order_payments": ("dim_customer", "dim_date"),
    "fct_order_reviews": ("dim_customer", "dim_date"),
}

# The gold tables that read each feed directly.
FACTS = ("fct_order_items", "fct_order_payments", "fct_order_reviews")
FEED_DEPENDANTS = {
    "customers": ("dim_customer", *FACTS),
    "orders": FACTS,
    "order_items": ("fct_order_items",),
    "order_payments": ("fct_order_payments",),
    "order_reviews": ("fct_order_reviews",),
    "products": ("dim_product",),
    "sellers": ("dim_seller",),
    "geolocation": ("int_geolocation",),
    "category_translation": ("dim_product",),
}

# Feeds whose duplicate join keys cause fan-out in the fact tables.
PARENT_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "category_translation": "product_category_name",
}


def with_dependants(table_names: Iterable[str]) -> list[str]:
    """Return the given gold tables and all their direct or transitive dependants, in build order."""
    selected = set(table_names)
    for name, dependencies in GOLD_TABLES.items():
        if selected.intersection(dependencies):
            selected.add(name)
    return sorted(selected, key=list(GOLD_TABLES).index)


def raw_feed_reader(spark: SparkSession, location: str) -> Callable[[str], DataFrame]:
    """Return a raw feed reader backed by bronze if ``location`` is a warehouse, otherwise by the archive."""
    warehouse = Warehouse(spark, location)
    return cache(
        warehouse.read_bronze
        if warehouse.exists()
        else partial(read_raw, spark, location)
    )


class Mart:
    """A consistent view of the tables that models and reports read.

    Gold tables listed in ``stored`` are read from storage. The rest are lazy plans over silver, so
    Spark can prune the columns and joins that a query does not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver: Callable[[str], DataFrame],
        stored: Mapping[str, VersionedTable] | None = None,
        calendar: Calendar = CALENDAR,
    ) -> None:
        self.spark = spark
        self.silver = cache(silver)
        self.stored = dict(stored or {})
        self.calendar = calendar
        self._gold: dict[str, DataFrame] = {}

    @classmethod
    def of_archive(cls, spark: SparkSession, archive_path: str) -> Mart:
        """Create a mart that derives every table from an archive's raw feeds."""
        return cls(
            spark,
            lambda feed: SILVER_SPECS[feed].clean(read_raw(spark, archive_path, feed)),
        )

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> Mart:
        """Create a mart over a warehouse's stored silver tables and published gold tables."""
        return cls(
            warehouse.spark,
            warehouse.read_silver,
            {name: warehouse.gold(name) for name in GOLD_TABLES},
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Mart:
        """Open ``location`` as a warehouse if one exists there, otherwise as an archive."""
        warehouse = Warehouse(spark, location)
        return (
            cls.of_warehouse(warehouse)
            if warehouse.exists()
            else cls.of_archive(spark, location)
        )

    def landed(self, condition: Column) -> Mart:
        """Return a mart with silver filtered by a landing time condition and gold derived from those rows."""
        return Mart(
            self.spark,
            lambda feed: self.silver(feed).filter(condition),
            calendar=self.calendar,
        )

    @cached_property
    def multiplying(self) -> LookupJoin:
        """The join strategy for non-unique parent keys. Keys too large to broadcast are sampled to detect skew."""
        keys = union_all(
            self.silver(feed).select(key).toDF("key")
            for feed, key in PARENT_KEYS.items()
        )
        return (
            lookup
            if can_broadcast(keys) or flooded_keys(keys).isEmpty()
            else lookup_flooded
        )

    def gold(self, name: str) -> DataFrame:
        if name not in self._gold:
            self._gold[name] = (
                self.stored[name].read() if name in self.stored else self.build(name)
            )
        return self._gold[name]

    def sharing_order_keys(self) -> Mart:
        """Materialize the order keys for reuse across fact tables, unless all facts are stored. Return ``self``."""
        if not self.stored.keys() >= set(FACTS):
            self._gold["order_keys"] = materialize(
                self.gold("order_keys"), "order-keys"
            )
        return self

    def _positions(self) -> DataFrame:
        """Return coordinates per zip prefix. If stored and small enough, they are broadcast to avoid a shuffle."""
        coordinates = self.gold("int_geolocation").select(
            "zip_code_prefix", "lat", "lng"
        )
        return (
            broadcast_if_small(coordinates)
            if "int_geolocation" in self.stored
            else coordinates
        )

    def build(self, name: str) -> DataFrame:
        """Build the plan that recomputes a gold table, or the facts' shared 'order_keys', from its inputs."""
        silver, gold = self.silver, self.gold
        match name:
            case "int_geolocation":
                return dimensions.summarize_geolocation(silver("geolocation"))
            case "dim_date":
                return self.calendar.days(self.spark)
            case "dim_product":
                return dimensions.build_product_dimension(
                    silver("products"), silver("category_translation")
                )
            case "dim_customer":
                return dimensions.build_customer_dimension(
                    silver("customers"), self._positions()
                )
            case "dim_seller":
                return dimensions.build_seller_dimension(
                    silver("sellers"), self._positions()
                )
            case "order_keys":
                parents = gold("dim_date"), (
                    gold("dim_customer") if "dim_customer" in self.stored else None
                )
                return facts.resolve_order_keys(
                    silver("orders"), silver("customers"), *parents, self.multiplying
                )
            case "fct_order_items":
                parents = gold("order_keys"), gold("dim_product"), gold("dim_seller")
                return facts.item_facts(
                    silver("order_items"),
                    *parents,
                    self.multiplying,
                    lazy=name not in self.stored,
                )
            case "fct_order_payments":
                return facts.build_payment_facts(
                    silver("order_payments"), gold("order_keys"), self.multiplying
                )
            case "fct_order_reviews":
                parents = gold("order_keys"), gold("dim_date")
                return facts.build_review_facts(
                    silver("order_reviews"), *parents, self.multiplying
                )
        raise ValueError(f"There is no gold table named {name!r}.")
