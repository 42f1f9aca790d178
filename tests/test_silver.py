import pytest

from quayside.operators.expectations import (
    Rule,
    failed_rules,
    one_of,
    passes,
    integer_between,
)
from quayside.plans.warehouse import Warehouse
from quayside.session import create_small_df
from quayside.streaming.silver import (
    RowCounts,
    quarantined,
    refresh_silver,
    rule_totals,
)
from tests.support import assert_rows_equal, stopped_at

PRODUCT_COLUMNS = (
    "product_id string, product_category_name string, product_weight_g string"
)
PRODUCTS = [
    ("fine", "toys", "40.0"),
    ("flagged", None, "1 kg"),
    ("light", "toys", "0"),
    (None, None, "-1"),
]


@pytest.fixture
def warehouse(spark, folder):
    warehouse = Warehouse(spark, folder.path)
    warehouse.bronze("products").append(
        create_small_df(spark, PRODUCTS, PRODUCT_COLUMNS), 0
    )
    return warehouse


def test_incremental_refresh_counts_only_new_rows(spark, warehouse):
    assert refresh_silver(warehouse, ["products", "orders"]) == {
        "products": RowCounts(4, 2, 2, 1),
        "orders": RowCounts(),
    }
    assert refresh_silver(warehouse, ["products"]) == {"products": RowCounts()}
    warehouse.bronze("products").append(
        create_small_df(spark, PRODUCTS[:1], PRODUCT_COLUMNS), 1
    )
    assert refresh_silver(warehouse, ["products"]) == {
        "products": RowCounts(1, 1, 0, 0)
    }
    silver_df = warehouse.read_silver("products").select(
        "product_id", "product_weight_g"
    )
    assert_rows_equal(silver_df, [("fine", 40.0), ("fine", 40.0), ("flagged", None)])


@pytest.mark.parametrize(
    ("where", "after_commit"),
    [("/quarantine/", False), ("/silver/", False), ("/silver/", True)],
)
def test_batch_retry_is_idempotent_for_silver_quarantine_and_metrics(
    warehouse, where, after_commit
):
    with stopped_at(where, after_commit):
        refresh_silver(warehouse, ["products"])
    assert refresh_silver(warehouse, ["products"]) == {
        "products": RowCounts(4, 2, 2, 1)
    }
    assert warehouse.read_silver("products").count() == 2
    assert_rows_equal(
        warehouse.quarantine("products").read().select("product_weight_g"),
        [("0",), ("-1",)],
    )
    assert_rows_equal(
        quarantined(warehouse).select("record_id", "failed_rules"),
        [("light", "weight_valid"), (None, "product_id_not_null,weight_valid")],
    )
    assert_rows_equal(
        rule_totals(warehouse).filter("failed_rows > 0").drop("feed"),
        [
            ("product_id_not_null", "drop", 3, 1),
            ("product_category_name_not_null", "warn", 2, 2),
            ("weight_valid", "drop", 2, 2),
        ],
    )


def test_zip_prefix_must_be_integer_in_range(spark):
    valid = ["01409", "1409", "00000", " +99999 ", "-0"]
    invalid = [None, "", "abc", "-1", "100000", "01409-000", "1.0", "9" * 30]
    zips_df = create_small_df(
        spark, [(prefix,) for prefix in valid + invalid], "zip string"
    )
    assert_rows_equal(
        zips_df.filter(passes([integer_between("valid", "zip", 0, 99999)])),
        [(prefix,) for prefix in valid],
    )


def test_null_rule_result_fails_and_warn_only_rule_keeps_rows(spark):
    rules = [
        one_of("z_known", "name", ["it's", "a\\b"]),
        Rule("a_long", "length(name) > 3"),
        Rule("never", "false").warn_only(),
    ]
    names_df = create_small_df(spark, [("it's",), ("a\\b",), (None,)], "name string")
    expected = [
        ("it's", True, ""),
        ("a\\b", False, "a_long"),
        (None, False, "a_long,z_known"),
    ]
    assert_rows_equal(
        names_df.select("name", passes(rules), failed_rules(rules)), expected
    )
    with pytest.raises(ValueError):
        Rule("typo", "true", "dorp")
