"""Build and test selected tables of the star schema, and diff one build against another."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ids import pack_ids, text_id_columns, unpack_ids
from quayside.operators.joins import broadcast_if_small, lookup, union_all
from quayside.operators.profile import table_sizes
from quayside.plans.dimensions import IDS
from quayside.plans.gold import REBUILD_RUNS, build_gold
from quayside.plans.mart import GOLD_TABLES, Mart, with_dependants
from quayside.plans.warehouse import Warehouse
from quayside.quality.suite import run_tests
from quayside.session import run_in_parallel, materialize
from quayside.sources.feeds import LoadRun

# Key columns used to match rows between two builds of a table.
GRAINS = {
    "int_geolocation": ("zip_code_prefix",),
    "dim_date": ("date_day",),
    "dim_product": ("product_id",),
    "dim_customer": ("customer_unique_id",),
    "dim_seller": ("seller_id",),
    "fct_order_items": ("order_id", "order_item_id"),
    "fct_order_payments": ("order_id", "payment_sequential"),
    "fct_order_reviews": ("review_id",),
}
# Floating-point averages whose last digits depend on summation order. Their tables have one row per key.
COORDINATES = ("lat", "lng", "latitude", "longitude")
COORDINATE_TOLERANCE = 1e-9
SIDES = ("old", "new")

SAMPLE_SELECTIONS = (["fct_order_payments"], with_dependants(["int_geolocation"]))


def build_and_test(
    source: Mart, warehouse: Warehouse, selected: Collection[str]
) -> DataFrame:
    """Rebuild and test the ``selected`` gold tables, and return one summary row per stored gold table."""
    mart = build_gold(source, warehouse, selected)
    test_summary = (
        run_tests(mart, selected)
        .groupBy("table_name")
        .agg(
            F.count("*").cast("int").alias("tests"),
            F.count_if(~F.col("passed")).cast("int").alias("failed_tests"),
            F.sum("failures").alias("failures"),
        )
    )
    stored_tables = {
        (name,): mart.gold(name)
        for name in GOLD_TABLES
        if warehouse.gold(name).exists()
    }
    is_rebuilt = F.col("table_name").isin(*selected).alias("rebuilt")
    sizes = table_sizes(stored_tables, "table_name string").select(
        "table_name", is_rebuilt, "row_count"
    )
    return sizes.join(test_summary, "table_name", "left").fillna(0)


def gold_selected_build(
    spark: SparkSession,
    location: str,
    selections: Sequence[Collection[str]] = SAMPLE_SELECTIONS,
    first_load: LoadRun = REBUILD_RUNS[0],
) -> DataFrame:
    """Build gold as of ``first_load``, then rebuild and test each selection in turn on the full dataset."""
    mart = Mart.open(spark, location)
    warehouse = Warehouse.scratch(spark)
    build_gold(mart.landed(first_load.so_far()), warehouse)
    return union_all(
        build_and_test(mart, warehouse, selected).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, selected in enumerate(selections, 1)
    )


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each key whose rows differ, with ``old_rows``, ``new_rows`` and ``changed_columns``.

    Duplicate rows count towards the comparison. A column has changed if its set of values for the key
    differs; ``changed_columns`` is null for a key missing from either side. Rows and individual values
    are counted rather than collected, so a key may have any number of them. Full rows are shuffled
    once, and columns are compared only for differing keys present on both sides.
    """
    approx_cols = [column for column in old_df.columns if column in COORDINATES]
    exact_cols = [
        column for column in old_df.columns if column not in (*key_cols, *approx_cols)
    ]
    is_new = F.col("is_new")
    combined = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    coordinates = {
        f"{side}_{name}": F.when(is_new == (side == "new"), F.col(name))
        for name in approx_cols
        for side in SIDES
    }
    id_cols = text_id_columns(combined, IDS)
    versions = (
        pack_ids(combined, id_cols)
        .groupBy(F.struct(*key_cols).alias("key"), *exact_cols)
        .agg(
            F.count_if(~is_new).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
            *(F.max(value).alias(name) for name, value in coordinates.items()),
        )
    )
    versions = materialize(versions, "row-versions")

    def flag_coordinate_change(column: str) -> Column:
        before, after = (F.max(f"{side}_{column}") for side in SIDES)
        return F.when(
            ~F.coalesce(
                F.abs(before - after) <= COORDINATE_TOLERANCE, before.eqNullSafe(after)
            ),
            column,
        )

    counts = [F.sum(f"{side}_rows").alias(f"{side}_rows") for side in SIDES]
    keys = versions.groupBy("key").agg(
        *counts,
        F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("differs"),
        F.array_compact(
            F.array(*map(flag_coordinate_change, approx_cols)).cast("array<string>")
        ).alias("moved"),
    )
    keys = materialize(keys.filter("differs OR size(moved) > 0"), "differing-keys")

    on_both_sides = F.least("old_rows", "new_rows") > 0
    cells = (
        F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value"))
        for name in exact_cols
    )
    changed_keys = keys.filter(on_both_sides)
    values = unpack_ids(
        lookup(versions, broadcast_if_small(changed_keys.select("key")), "key", "semi"),
        id_cols,
    )
    values = values.select("key", "old_rows", "new_rows", F.inline(F.array(*cells)))
    unmatched = (
        values.groupBy("key", "column", "value").agg(*counts).filter(~on_both_sides)
    )
    key_diffs = changed_keys.join(
        unmatched.groupBy("key").agg(F.collect_set("column").alias("columns")),
        "key",
        "left",
    )
    key_diffs = key_diffs.unionByName(
        keys.filter(~on_both_sides), allowMissingColumns=True
    )
    changes = F.array_join(
        F.sort_array(F.concat(F.coalesce("columns", F.array()), "moved")), ","
    )
    diff = key_diffs.select(
        "key.*",
        "old_rows",
        "new_rows",
        F.when(on_both_sides, changes).alias("changed_columns"),
    )
    return unpack_ids(diff, id_cols).select(
        F.struct(*key_cols).alias("key"), "old_rows", "new_rows", "changed_columns"
    )


def diff_builds(old_mart: Mart, new_mart: Mart) -> DataFrame:
    """Return one row per gold table and key that differs between two stored builds. Neither build is modified."""

    def diff_gold_table(name: str) -> DataFrame:
        first_key, *other_keys = (F.col("key")[column] for column in GRAINS[name])
        return diff_tables(
            old_mart.gold(name), new_mart.gold(name), GRAINS[name]
        ).select(
            F.lit(name).alias("table_name"),
            first_key.cast("string").alias("key_value"),
            (other_keys[0] if other_keys else F.lit(None).cast("int")).alias("line_no"),
            "old_rows",
            "new_rows",
            "changed_columns",
        )

    return union_all(
        run_in_parallel(old_mart.spark, diff_gold_table, GOLD_TABLES).values()
    )


def gold_build_diff(
    spark: SparkSession, location: str, first_load: LoadRun = REBUILD_RUNS[0]
) -> DataFrame:
    """Build gold as of ``first_load`` and on the full dataset, and return the keys that differ between the builds."""
    mart = Mart.open(spark, location)
    sources = mart.landed(first_load.so_far()), mart
    builds = run_in_parallel(
        spark, lambda source: build_gold(source, Warehouse.scratch(spark)), sources
    )
    return diff_builds(*builds.values())
