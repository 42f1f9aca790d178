from collections import Counter

from quayside.definitions import load_sql_definition
from quayside.operators.assertions import (
    accepted_values,
    not_null,
    run_data_tests,
    relationship,
    unique,
    unique_combination,
    find_violations,
)
from quayside.plans.mart import Mart
from quayside.plans.warehouse import Warehouse
from quayside.quality.publish import (
    TEST_REPORT,
    gold_gated_publish,
    write_audit_publish,
)
from quayside.quality.repairs import quarantine_repair_yield
from quayside.quality.suite import gold_test_report
from quayside.session import create_small_df
from tests.support import assert_rows_equal, connect_duckdb, collect_rows, write_archive


def test_failure_counts_for_each_data_test_type(spark):
    child_rows = [
        ("a", 1),
        ("a", 1),
        ("a", 7),
        ("A", 7),
        ("x", 8),
        ("x", None),
        (None, None),
        (None, None),
    ]
    tables = {
        "child": create_small_df(spark, child_rows, "id string, n int"),
        "parent": create_small_df(
            spark, [("a",), ("a",), ("unused",), (None,)], "key string"
        ),
    }
    tests = [
        unique("child", "id"),
        unique_combination("child", "id", "n"),
        not_null("child", "n"),
        accepted_values("child", "n", [1, 2]),
        accepted_values("parent", "key", ["a", "unused"]),
        relationship("child", "id", "parent", "key"),
    ]
    assert_rows_equal(
        run_data_tests(tests, tables.get),
        [
            ("child", "unique", "id", 2, False),
            ("child", "unique_combination", "id,n", 2, False),
            ("child", "not_null", "n", 3, False),
            ("child", "accepted_values", "n", 2, False),
            ("parent", "accepted_values", "key", 0, True),
            ("child", "relationships", "id", 3, False),
        ],
    )
    assert_rows_equal(
        find_violations(tests[-1:], tables.get).select("value", "row_count"),
        [("A", 1), ("x", 2)],
    )


def test_gold_test_report_matches_sql_violation_queries(spark, odd_archive):
    connection = connect_duckdb(odd_archive)
    failures = Counter()
    for test_type, query_name in (
        ("unique", "repeated_keys"),
        ("accepted_values", "unaccepted_values"),
    ):
        failures.update(
            (table, test_type, column)
            for table, column, *_ in collect_rows(
                connection.sql(load_sql_definition(query_name))
            )
        )
    for table, column, _, count in collect_rows(
        connection.sql(load_sql_definition("missing_values"))
    ):
        failures[table, "not_null", column] += count
    grains = {
        "fct_order_items": "order_id,order_item_id",
        "fct_order_payments": "order_id,payment_sequential",
    }
    for table, *_ in collect_rows(connection.sql(load_sql_definition("broken_grain"))):
        failures[table, "unique_combination", grains[table]] += 1

    report = collect_rows(gold_test_report(spark, odd_archive))
    test_counts = {
        "unique": 9,
        "unique_combination": 2,
        "not_null": 28,
        "accepted_values": 8,
        "relationships": 8,
    }
    assert Counter(row[1] for row in report) == test_counts
    assert {row[:3]: row[3] for row in report if not row[4]} == failures


def test_quality_gate_blocks_failed_tables_and_downstream_tables(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        sellers=[{"seller_id": "a", "seller_state": "XX"}],
        products=[{"product_id": "p"}],
    )
    assert_rows_equal(
        gold_gated_publish(spark, archive),
        [
            ("int_geolocation", 0, 2, 0, "published", 0),
            ("dim_date", 1461, 10, 0, "published", 1461),
            ("dim_product", 1, 4, 0, "published", 1),
            ("dim_customer", 0, 5, 0, "published", 0),
            ("dim_seller", 1, 5, 1, "failed", 0),
            ("fct_order_items", 0, 11, 0, "blocked", 0),
            ("fct_order_payments", 0, 9, 0, "published", 0),
            ("fct_order_reviews", 0, 9, 0, "published", 0),
        ],
    )


def test_failed_audit_preserves_previously_published_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for state in ("SP", "XX"):
        archive = write_archive(
            tmp_path / state, sellers=[{"seller_id": "a", "seller_state": state}]
        )
        write_audit_publish(Mart.of_archive(spark, archive), warehouse)
    assert_rows_equal(
        warehouse.gold("dim_seller").read().select("seller_state"), [("SP",)]
    )
    failed_tests_df = warehouse.system(TEST_REPORT).read().filter("NOT passed")
    assert_rows_equal(
        failed_tests_df, [("dim_seller", "accepted_values", "seller_state", 1, False)]
    )


def test_only_formatting_errors_are_repairable(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        orders=[
            {"order_id": "o", "customer_id": "c", "order_status": status}
            for status in ("created", " SHIPPED ", "lost")
        ],
        customers=[
            {"customer_id": "c", "customer_zip_code_prefix": prefix}
            for prefix in ("01409-000", "abc", None)
        ],
        order_items=[
            {"price": price} for price in ("12,50", "R$ 3.10", "1,234", "0,00", "5")
        ],
        products=[{"product_weight_g": "0"}],
    )
    assert_rows_equal(
        quarantine_repair_yield(spark, archive),
        [
            ("orders", "order_status_valid", 2, 1),
            ("customers", "zip_code_valid", 3, 1),
            ("order_items", "price_is_valid", 4, 2),
            ("products", "product_id_not_null,weight_valid", 1, 0),
        ],
    )
