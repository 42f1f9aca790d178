"""Declarative data tests: uniqueness, grain, nulls, accepted values and relationships.

Each table is scanned once and all tests share one shuffle, regardless of the number of tests. Each
row emits a value only for the tests it is relevant to. Values are partially aggregated before the
shuffle, and each test is evaluated on the resulting counts. Relationship tests group child and parent
rows by key instead of joining them, so hot keys add no extra cost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import identifier, literal
from quayside.operators.joins import union_all
from quayside.session import create_small_df

UNIQUE = "unique"
UNIQUE_COMBINATION = "unique_combination"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"

TEST_METADATA_SCHEMA = "test int, table_name string, test_name string, column_name string, parent_table string"


@dataclass(frozen=True)
class Assertion:
    """A data test definition. Create instances with the factory functions below."""

    kind: str
    table: str
    columns: tuple[str, ...]
    accepted: tuple = ()
    parent: tuple[str, str] | None = None
    label: str | None = None

    def evidence(self) -> tuple[str, str]:
        """Return SQL expressions for this test's row filter and the value to group by."""
        columns = ", ".join(map(identifier, self.columns))
        if self.kind == UNIQUE_COMBINATION:
            return "true", f"to_json(struct({columns}))"
        if self.kind == NOT_NULL:
            return f"{columns} IS NULL", (
                identifier(self.label) if self.label else "NULL"
            )
        if self.kind == ACCEPTED_VALUES:
            return (
                f"{columns} NOT IN ({', '.join(map(literal, self.accepted))})",
                columns,
            )
        return f"{columns} IS NOT NULL", columns


def unique(table: str, column: str) -> Assertion:
    """Assert that non-null values are unique. Each duplicated value counts as one failure."""
    return Assertion(UNIQUE, table, (column,))


def unique_combination(table: str, *columns: str) -> Assertion:
    """Assert that a composite key is unique, treating nulls as equal. Each duplicated key counts as one failure."""
    return Assertion(UNIQUE_COMBINATION, table, columns)


def not_null(table: str, column: str, label: str | None = None) -> Assertion:
    """Assert that a column has no nulls. Each null counts as one failure, reported by the ``label`` column."""
    return Assertion(NOT_NULL, table, (column,), label=label)


def accepted_values(table: str, column: str, values: Sequence) -> Assertion:
    """Assert that non-null values are in ``values``. Each distinct invalid value counts as one failure."""
    return Assertion(ACCEPTED_VALUES, table, (column,), accepted=tuple(values))


def relationship(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> Assertion:
    """Assert that non-null foreign keys exist in the parent table. Each orphan row counts as one failure."""
    return Assertion(
        RELATIONSHIPS, table, (column,), parent=(parent_table, parent_column or column)
    )


def _build_test_metadata(tests: Sequence[Assertion], df: DataFrame) -> DataFrame:
    rows = [
        (
            test_id,
            test.table,
            test.kind,
            ",".join(test.columns),
            test.parent and test.parent[0],
        )
        for test_id, test in enumerate(tests)
    ]
    return create_small_df(df.sparkSession, rows, TEST_METADATA_SCHEMA)


def _find_failing_values(
    tests: Sequence[Assertion], load_table: Callable[[str], DataFrame]
) -> DataFrame:
    def build_test_expr(
        test_id: int, condition: str, value: str, is_parent: bool
    ) -> str:
        return f"IF({condition}, struct({test_id} AS test, string({value}) AS value, {is_parent} AS is_parent), NULL)"

    exprs_by_table = defaultdict(list)
    for test_id, test in enumerate(tests):
        exprs_by_table[test.table].append(
            build_test_expr(test_id, *test.evidence(), is_parent=False)
        )
        if test.parent:
            parent_table = test.parent[0]
            key = identifier(test.parent[1])
            exprs_by_table[parent_table].append(
                build_test_expr(test_id, f"{key} IS NOT NULL", key, is_parent=True)
            )

    values_df = union_all(
        load_table(name).selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in exprs_by_table.items()
    )
    counts_df = (
        values_df.filter(F.col("test").isNotNull())
        .groupBy("test", "value")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
        )
    )
    unique_test_ids = [
        test_id
        for test_id, test in enumerate(tests)
        if test.kind in (UNIQUE, UNIQUE_COMBINATION)
    ]
    max_count = F.col("test").isin(unique_test_ids).cast("int")
    return counts_df.filter(
        ~F.col("has_parent") & (F.col("row_count") > max_count)
    ).drop("has_parent")


def find_violations(
    tests: Sequence[Assertion], load_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per test and failing ``value`` (as a string) with its ``row_count``. Empty if all tests pass."""
    violations_df = _find_failing_values(tests, load_table)
    return violations_df.join(
        F.broadcast(_build_test_metadata(tests, violations_df)), "test"
    ).drop("test")


def run_data_tests(
    tests: Sequence[Assertion], load_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per test, including passing tests, with its number of ``failures``."""
    row_level_test_ids = [
        test_id
        for test_id, test in enumerate(tests)
        if test.kind in (NOT_NULL, RELATIONSHIPS)
    ]
    weight = F.when(
        F.col("test").isin(row_level_test_ids), F.col("row_count")
    ).otherwise(1)
    failures_df = (
        _find_failing_values(tests, load_table)
        .groupBy("test")
        .agg(F.sum(weight).alias("failures"))
    )
    report_df = (
        _build_test_metadata(tests, failures_df)
        .join(failures_df, "test", "left")
        .fillna(0, "failures")
    )
    return report_df.select(
        "table_name",
        "test_name",
        "column_name",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def find_grain_violations(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the grain keys that have multiple rows. A ``variant_count`` of 1 indicates exact duplicates."""
    variants_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts_df = variants_df.groupBy(*grain).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("variant_count")
    )
    return counts_df.filter(F.col("row_count") > 1)
