"""Write-audit-publish (WAP): only gold tables that pass their data tests become visible to readers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.assertions import Assertion, run_data_tests
from quayside.operators.profile import table_sizes
from quayside.plans.catalog import kept_current
from quayside.plans.gold import build_gold
from quayside.plans.mart import GOLD_TABLES, Mart
from quayside.plans.warehouse import Warehouse
from quayside.quality.suite import GOLD_TESTS
from quayside.session import create_small_df

PUBLISHED = "published"
FAILED = "failed"
BLOCKED = "blocked"
TEST_REPORT = "gold_test_report"


class PublishDecision(NamedTuple):
    """Audit results and publish status for one table."""

    table_name: str
    staged_rows: int
    tests: int
    failed_tests: int
    status: str


def _row_counts(read_table: Callable[[str], DataFrame]) -> DataFrame:
    return table_sizes(
        {(name,): read_table(name) for name in GOLD_TABLES}, "table_name string"
    ).drop("amount")


def write_audit_publish(
    source: Mart, warehouse: Warehouse, tests: Sequence[Assertion] = GOLD_TESTS
) -> list[PublishDecision]:
    """Build the gold tables in staging, test them, save the test report, and publish those that pass.

    A table that fails a test is not published, and all of its downstream tables are blocked.
    Their published versions are unchanged, and their staged rows are retained for inspection.
    """
    staged = build_gold(
        source, Warehouse(warehouse.spark, warehouse.root.staging().path, prefix=None)
    )
    report = warehouse.system(TEST_REPORT)
    report.replace(run_data_tests(tests, staged.gold))
    failure_counts = dict(
        report.read().filter(~F.col("passed")).groupBy("table_name").count().collect()
    )
    row_counts = dict(_row_counts(staged.gold).collect())

    status = {}
    with kept_current(warehouse, "gold"):
        for name, upstream_tables in GOLD_TABLES.items():
            if name in failure_counts:
                status[name] = FAILED
            elif any(status[table] != PUBLISHED for table in upstream_tables):
                status[name] = BLOCKED
            else:
                warehouse.gold(name).publish(staged.stored[name])
                status[name] = PUBLISHED
    return [
        PublishDecision(
            name,
            row_counts[name],
            sum(test.table == name for test in tests),
            failure_counts.get(name, 0),
            status[name],
        )
        for name in GOLD_TABLES
    ]


def gold_gated_publish(spark: SparkSession, location: str) -> DataFrame:
    """Run write-audit-publish on an empty scratch warehouse and report each table's status and row counts."""
    warehouse = Warehouse.scratch(spark)
    decisions = create_small_df(
        spark,
        write_audit_publish(Mart.open(spark, location), warehouse),
        "table_name string, staged_rows bigint, tests int, failed_tests int, status string",
    )
    published_counts = _row_counts(
        lambda name: warehouse.gold(name).read(if_absent=decisions.schema)
    )
    return decisions.join(
        published_counts.withColumnRenamed("row_count", "published_rows"), "table_name"
    )
