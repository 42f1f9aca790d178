"""Data test definitions for the warehouse, and reports of their violations."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import assertions
from quayside.operators.assertions import (
    accepted_values,
    not_null,
    relationship,
    unique,
    unique_combination,
)
from quayside.operators.joins import union_all
from quayside.plans.gold import build_gold
from quayside.plans.mart import FACTS, GOLD_TABLES, Mart
from quayside.plans.silver import ORDER_STATUSES
from quayside.plans.warehouse import Warehouse

# The codes of Brazil's 27 federative units, and the payment types that the marketplace supports.
STATES = "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Single-column keys: each must be unique and non-null.
UNIQUE_KEYS = {
    "int_geolocation": ("zip_code_prefix",),
    "dim_date": ("date_day",),
    "dim_product": ("sk_product", "product_id"),
    "dim_customer": ("sk_customer", "customer_unique_id"),
    "dim_seller": ("sk_seller", "seller_id"),
    "fct_order_reviews": ("review_id",),
}

# Additional columns that must be non-null.
REQUIRED_COLUMNS = {
    "dim_date": ("year", "quarter", "month", "day_of_week", "is_weekend"),
    "fct_order_items": ("order_id", "order_item_id", "sk_customer", "sk_date", "price"),
    "fct_order_payments": (
        "order_id",
        "payment_sequential",
        "sk_customer",
        "sk_date",
        "payment_value",
    ),
    "fct_order_reviews": ("order_id", "sk_customer", "sk_date", "review_score"),
}

GOLD_TESTS = (
    *(
        unique(table, column)
        for table, columns in UNIQUE_KEYS.items()
        for column in columns
    ),
    unique_combination("fct_order_items", "order_id", "order_item_id"),
    unique_combination("fct_order_payments", "order_id", "payment_sequential"),
    *(
        not_null(table, column, label="order_id" if table in FACTS else None)
        for table, columns in (*UNIQUE_KEYS.items(), *REQUIRED_COLUMNS.items())
        for column in columns
    ),
    accepted_values("dim_customer", "state", STATES),
    accepted_values("dim_seller", "seller_state", STATES),
    accepted_values("dim_date", "quarter", range(1, 5)),
    accepted_values("dim_date", "day_of_week", range(1, 8)),
    accepted_values("dim_date", "is_weekend", (True, False)),
    accepted_values("fct_order_items", "order_status", ORDER_STATUSES),
    accepted_values("fct_order_payments", "payment_type", PAYMENT_TYPES),
    accepted_values("fct_order_reviews", "review_score", range(1, 6)),
    *(relationship(fact, "sk_customer", "dim_customer") for fact in FACTS),
    *(relationship(fact, "sk_date", "dim_date", "date_day") for fact in FACTS),
    relationship("fct_order_items", "sk_product", "dim_product"),
    relationship("fct_order_items", "sk_seller", "dim_seller"),
)

# Test referential integrity in silver, because an orphaned foreign key appears in gold only as a null.
SILVER_RELATIONSHIP_TESTS = (
    relationship("order_items", "order_id", "orders"),
    relationship("order_items", "product_id", "products"),
    relationship("order_items", "seller_id", "sellers"),
    relationship("order_payments", "order_id", "orders"),
    relationship("order_reviews", "order_id", "orders"),
    relationship("orders", "customer_id", "customers"),
    relationship("products", "product_category_name", "category_translation"),
    relationship(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    relationship(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)


def run_tests(mart: Mart, tables: Collection[str] = GOLD_TABLES) -> DataFrame:
    """Run the data tests for the given gold ``tables`` and return one result per test."""
    return assertions.run_data_tests(
        [test for test in GOLD_TESTS if test.table in tables], mart.gold
    )


def gold_test_report(
    spark: SparkSession, location: str, tables: Collection[str] = GOLD_TABLES
) -> DataFrame:
    """Return the gold test results. If ``location`` is an archive, build and store the gold tables first."""
    mart = Mart.open(spark, location)
    if not mart.stored:
        mart = build_gold(mart, Warehouse.scratch(spark))
    return run_tests(mart, tables)


def _gold_violations(spark: SparkSession, location: str, kind: str) -> DataFrame:
    tests = [test for test in GOLD_TESTS if test.kind == kind]
    violations = assertions.find_violations(tests, Mart.open(spark, location).gold)
    return violations.select("table_name", "column_name", "value", "row_count")


def repeated_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate values in gold columns declared unique."""
    return _gold_violations(spark, location, assertions.UNIQUE)


def unaccepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Return values in gold columns that fail their accepted-values test."""
    return _gold_violations(spark, location, assertions.ACCEPTED_VALUES)


def missing_values(spark: SparkSession, location: str) -> DataFrame:
    """Return not-null violations in gold columns, with the ``order_id`` for fact tables."""
    return _gold_violations(spark, location, assertions.NOT_NULL).withColumnRenamed(
        "value", "order_id"
    )


def broken_grain(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines and payments with more than one fact row, and whether those rows conflict."""
    mart = Mart.open(spark, location)
    return union_all(
        assertions.find_grain_violations(mart.gold(test.table), test.columns)
        .withColumnRenamed(test.columns[1], "line_no")
        .select(F.lit(test.table).alias("table_name"), "*")
        for test in GOLD_TESTS
        if test.kind == assertions.UNIQUE_COMBINATION
    )


def orphaned_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return foreign key values in silver that have no matching parent row."""
    violations = assertions.find_violations(
        SILVER_RELATIONSHIP_TESTS, Mart.open(spark, location).silver
    )
    return violations.select(
        F.col("table_name").alias("child_table"),
        "column_name",
        "parent_table",
        "value",
        "row_count",
    )
