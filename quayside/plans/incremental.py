"""Incremental updates to stored tables, without a full rebuild. Every step is idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import surrogate_key
from quayside.functions.measures import total
from quayside.functions.times import utc_day
from quayside.operators.combine import keep_first_by, sum_columns
from quayside.operators.dedup import deduplicate_by_arrival, first_per_key
from quayside.operators.ids import pack_ids, unpack_ids
from quayside.operators.joins import lookup, union_all
from quayside.plans.dimensions import (
    ADDRESS,
    CUSTOMER_ADDRESS,
    IDS,
    PERSON_KEY,
    customer_recency_order,
    with_coordinates,
)
from quayside.plans.facts import item_facts, resolve_order_keys
from quayside.plans.mart import Mart
from quayside.plans.warehouse import Warehouse
from quayside.session import materialize
from quayside.sources.feeds import FEEDS, LANDED_AT, REPLAY_RUNS, LoadRun, read_raw
from quayside.sources.tables import (
    BATCH_COLUMN,
    AppendTable,
    KeyedTable,
    HighWaterMark,
    VersionedTable,
)
from quayside.streaming.runner import process_available_batches

CUSTOMER_DIMENSION_COLUMNS = (
    "sk_customer",
    PERSON_KEY,
    *ADDRESS,
    "latitude",
    "longitude",
    "inserted_run",
    "address_run",
)
UNDATED_PARTITION = "undated"


def _merge_coordinates(
    sums_table: KeyedTable, geolocation: DataFrame, run_number: int
) -> DataFrame:
    """Add new geocoded addresses to the stored sums per zip prefix, and return the mean coordinates of all prefixes."""
    increments = geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_code_prefix",
        *(f"geolocation_{axis} AS {axis}_sum" for axis in ("lat", "lng")),
        *(
            f"nvl2(geolocation_{axis}, 1L, 0L) AS {axis}_count"
            for axis in ("lat", "lng")
        ),
    )
    sums_table.merge(increments, sum_columns(), run_number)
    means = (
        f"try_divide({axis}_sum, {axis}_count) AS {axis}" for axis in ("lat", "lng")
    )
    return sums_table.read().selectExpr("zip_code_prefix", *means)


def merge_customers(
    dimension: KeyedTable, customers: DataFrame, geolocation: DataFrame, run_number: int
) -> None:
    """Upsert one run's new silver rows into the customer dimension. The result matches a full rebuild.

    Besides the dimension's columns, each row stores the customer id of the selected record, so that later
    records can be ranked against it. Coordinates come from running sums stored alongside the table.
    """
    if dimension.has_applied(run_number):
        return
    coordinates = _merge_coordinates(
        KeyedTable(dimension.progress / "positions", ["zip_code_prefix"]),
        geolocation,
        run_number,
    )
    latest_records = first_per_key(customers, [PERSON_KEY], customer_recency_order())
    updates = latest_records.select(PERSON_KEY, "customer_id", *CUSTOMER_ADDRESS).toDF(
        PERSON_KEY, "customer_id", *ADDRESS
    )
    updates = updates.withColumns(
        {"inserted_run": F.lit(run_number), "address_run": F.lit(run_number)}
    )

    if dimension.exists():
        # Find the existing customers affected by a new record or by new coordinates in a single pass.
        person_key = F.struct(PERSON_KEY).alias("person")
        coordinates_changed = F.col("zip_code_prefix_changed")
        changed_ids = {
            "person": updates.select(person_key),
            "zip_code_prefix": geolocation.selectExpr(
                "geolocation_zip_code_prefix AS zip_code_prefix"
            ),
        }
        affected_df = materialize(
            _filter_affected_rows(
                dimension.read().select(*updates.columns, person_key), changed_ids
            ),
            "touched-persons",
        )
        existing_df = affected_df.select(*updates.columns)
        old_values = existing_df.select(
            F.struct("*").alias("old"), F.struct(*ADDRESS).alias("old_address")
        )
        same_address = F.struct(*ADDRESS) == F.col("old_address")
        candidates = updates.join(
            old_values, F.col(PERSON_KEY).eqNullSafe(F.col("old")[PERSON_KEY]), "left"
        ).withColumns(
            {
                "inserted_run": F.coalesce("old.inserted_run", "inserted_run"),
                "address_run": F.when(same_address, F.col("old.address_run")).otherwise(
                    run_number
                ),
            }
        )
        updates = candidates.select(*existing_df.columns).union(
            affected_df.filter(coordinates_changed).select(*existing_df.columns)
        )

    updates = with_coordinates(updates, "zip_code_prefix", coordinates)
    updates = updates.withColumns(
        {"sk_customer": surrogate_key(PERSON_KEY), "written_run": F.lit(run_number)}
    )
    merge_strategy = keep_first_by(
        "customer_id DESC",
        *(f"{column} NULLS LAST" for column in ADDRESS),
        "written_run DESC",
    )
    dimension.merge(updates, merge_strategy, run_number)


def stream_customer_dimension(
    dimension: KeyedTable, customers: DataFrame, geolocation: DataFrame
) -> None:
    """Update the customer dimension from the two silver streams, treating each micro-batch as one run."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_customers, new_geolocation = (
            batch_df.filter(f"{feed} IS NOT NULL").select(f"{feed}.*")
            for feed in batch_df.columns
        )
        merge_customers(dimension, new_customers, new_geolocation, batch_id + 1)

    streams = {"customers": customers, "geolocation": geolocation}
    tagged_streams = (
        df.select(F.struct(*FEEDS[feed]).alias(feed)) for feed, df in streams.items()
    )
    process_available_batches(
        union_all(tagged_streams, allow_missing=True),
        dimension,
        merge_batch,
        reread=True,
    )


def merge_customer_dimension(
    spark: SparkSession, location: str, runs: Sequence[LoadRun] = REPLAY_RUNS
) -> DataFrame:
    """Build the customer dimension incrementally, recording the runs that inserted each row and last changed its address."""
    mart = Mart.open(spark, location)
    dimension = KeyedTable.scratch(spark, "dim-customer", [PERSON_KEY])
    for run in runs:
        customers, geolocation = (
            mart.silver(feed).filter(run.new()) for feed in ("customers", "geolocation")
        )
        merge_customers(dimension, customers, geolocation, run.number)
    return dimension.read().select(*CUSTOMER_DIMENSION_COLUMNS)


def month_partition(date_column: Column) -> Column:
    """Return the name of the monthly partition for a date, such as '2018-03'."""
    return F.coalesce(
        F.substring(date_column.cast("string"), 1, 7), F.lit(UNDATED_PARTITION)
    )


def _repartition_for_write(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows to avoid small files; a large partition is still written by many tasks."""
    return df.withColumn("_month", partition).hint("rebalance", "_month").drop("_month")


def _changed_parent_ids(mart: Mart, is_new: Column) -> dict[str, DataFrame]:
    """Map each order line foreign key to the packed ids whose lookup result may be changed by new rows."""

    def get_new_ids(feed: str, column: str) -> DataFrame:
        return pack_ids(mart.silver(feed).filter(is_new).select(column), IDS)

    def get_existing_rows(feed: str) -> DataFrame:
        return pack_ids(mart.silver(feed).filter(~is_new), IDS)

    def get_ids_with_new_parent(
        feed: str, column: str, parent_feed: str, join_key: str
    ) -> DataFrame:
        return lookup(
            get_existing_rows(feed),
            get_new_ids(parent_feed, join_key).distinct(),
            join_key,
            "semi",
        ).select(column)

    return {
        "order_id": get_new_ids("orders", "order_id").union(
            get_ids_with_new_parent("orders", "order_id", "customers", "customer_id")
        ),
        "product_id": get_new_ids("products", "product_id").union(
            get_ids_with_new_parent(
                "products",
                "product_id",
                "category_translation",
                "product_category_name",
            )
        ),
        "seller_id": get_new_ids("sellers", "seller_id").subtract(
            get_existing_rows("sellers").select("seller_id")
        ),
    }


def _filter_affected_rows(
    df: DataFrame, changed_ids: dict[str, DataFrame]
) -> DataFrame:
    """Return the rows that reference at least one changed id, with a ``<column>_changed`` flag per id column."""
    for column, ids in changed_ids.items():
        df = lookup(
            df, ids.distinct().withColumn(f"{column}_changed", F.lit(True)), column
        )
    return df.filter(" OR ".join(f"{column}_changed" for column in changed_ids))


def _build_item_facts(lines: DataFrame, orders: DataFrame, mart: Mart) -> DataFrame:
    order_keys = resolve_order_keys(
        orders,
        mart.silver("customers"),
        mart.gold("dim_date"),
        multiplying=mart.multiplying,
    )
    dimensions = mart.gold("dim_product"), mart.gold("dim_seller")
    return item_facts(
        lines,
        order_keys,
        *dimensions,
        mart.multiplying,
        ("product_id", "seller_id", LANDED_AT),
        lazy=False,
    )


def update_item_facts(
    table: VersionedTable, mart: Mart, is_new: Column, high_water_mark: HighWaterMark
) -> None:
    """Add a run's new order lines to the fact table, and recompute existing lines affected by new parent rows.

    ``mart`` holds the silver rows landed so far, and ``is_new`` selects those of this run. The table is
    partitioned by the month in which a line landed, and only partitions with new or affected lines are
    rewritten. Rows keep their natural keys so that late-arriving parents can be matched to them.
    """
    if table.has_applied(high_water_mark):
        return
    partition = month_partition(utc_day(LANDED_AT))
    lines = pack_ids(
        mart.silver("order_items").select(*FEEDS["order_items"], LANDED_AT), IDS
    )
    orders = pack_ids(mart.silver("orders"), IDS)

    def overwrite_partitions(months: Sequence[str], *dfs: DataFrame) -> None:
        combined_df = union_all(pack_ids(df, IDS) for df in dfs)
        table.replace_parts(
            unpack_ids(_repartition_for_write(combined_df, partition), IDS),
            partition,
            months,
            high_water_mark,
        )

    if not table.exists():
        overwrite_partitions((), _build_item_facts(lines, orders, mart))
        return
    stale_lines = _filter_affected_rows(
        lines.filter(~is_new), _changed_parent_ids(mart, is_new)
    ).select(*lines.columns)
    stale_lines = materialize(stale_lines, "outdated-lines")
    lines_to_build = lines.filter(is_new).union(stale_lines)
    months = [row[0] for row in lines_to_build.select(partition).distinct().collect()]
    affected_orders = lookup(
        orders, lines_to_build.select("order_id").distinct(), "order_id", "semi"
    )

    # Wrap the ids in a struct to make the join null-safe.
    parent_keys = F.struct("order_id", "product_id", "seller_id").alias("parents")
    existing_facts = pack_ids(table.read(months), IDS).select("*", parent_keys)
    unchanged_facts = lookup(
        existing_facts, stale_lines.select(parent_keys).distinct(), "parents", "anti"
    )
    overwrite_partitions(
        months,
        unchanged_facts.drop("parents"),
        _build_item_facts(lines_to_build, affected_orders, mart),
    )


def refresh_item_facts(table: VersionedTable, warehouse: Warehouse) -> None:
    """Apply unprocessed silver batches to the order line fact table.

    Date keys come from the published ``dim_date``. Extending that dimension does not backfill older lines.
    """
    batches = {feed: warehouse.silver(feed).batches() for feed in FEEDS}
    offsets = dict(zip(FEEDS, table.mark() or [0] * len(FEEDS)))

    def read_flagged_silver(feed: str) -> DataFrame:
        batch_groups = {
            False: batches[feed][: offsets[feed]],
            True: batches[feed][offsets[feed] :],
        }
        return union_all(
            warehouse.read_silver(feed, ids).withColumn("_new", F.lit(is_new))
            for is_new, ids in batch_groups.items()
        )

    mart = Mart(
        warehouse.spark, read_flagged_silver, {"dim_date": warehouse.gold("dim_date")}
    )
    update_item_facts(
        table, mart, F.col("_new"), [len(ids) for ids in batches.values()]
    )


def incremental_item_facts(
    spark: SparkSession, location: str, runs: Sequence[LoadRun] = REPLAY_RUNS
) -> DataFrame:
    """Build order line facts incrementally; return row counts, unresolved key counts and revenue per run and date."""
    mart = Mart.open(spark, location)
    table = VersionedTable.scratch(spark, "fct-order-items")
    lookup_columns = {
        "order": "order_status",
        "customer": "sk_customer",
        "product": "sk_product",
        "seller": "sk_seller",
    }
    snapshots = []
    for run in runs:
        update_item_facts(table, mart.landed(run.so_far()), run.new(), run.number)
        snapshots.append(table.read().withColumn("run_no", F.lit(run.number)))
    return (
        union_all(snapshots)
        .groupBy("run_no", "sk_date")
        .agg(
            F.count("*").alias("fact_rows"),
            *(
                F.count_if(F.isnull(column)).alias(f"without_{parent}")
                for parent, column in lookup_columns.items()
            ),
            total("price").alias("revenue"),
        )
    )


def backfill_months(
    table: VersionedTable, df: DataFrame, date_column: str
) -> list[str]:
    """Update a table partitioned by the month of ``date_column`` to match ``df``; return the months replaced.

    Partitions are compared exactly, across all columns and including duplicates. Unchanged partitions
    are not rewritten, and a partition with no remaining rows is dropped. ``df`` is read twice.
    """
    partition = month_partition(F.col(date_column))
    if not table.exists():
        table.replace_parts(_repartition_for_write(df, partition), partition, ())
        return table.parts()
    signed_df = df.withColumn("_surplus", F.lit(1)).unionByName(
        table.read().withColumn("_surplus", F.lit(-1))
    )
    diff_df = (
        signed_df.groupBy(*df.columns)
        .agg(F.sum("_surplus").alias("_surplus"))
        .filter("_surplus != 0")
    )
    months = sorted(row[0] for row in diff_df.select(partition).distinct().collect())
    if months:
        table.replace_parts(
            _repartition_for_write(df.filter(partition.isin(months)), partition),
            partition,
            months,
        )
    return months


def backfill_payment_months(
    spark: SparkSession, location: str, first_load: LoadRun = REPLAY_RUNS[1]
) -> DataFrame:
    """Write the payment fact table as of an earlier load, backfill it with all later rows, and compare by month."""
    mart = Mart.open(spark, location)
    table = VersionedTable.scratch(spark, "fct-order-payments")
    backfill_months(
        table, mart.landed(first_load.so_far()).gold("fct_order_payments"), "sk_date"
    )
    before_df = table.read().withColumn("after", F.lit(False))
    replaced_months = backfill_months(
        table, materialize(mart.gold("fct_order_payments"), "payments"), "sk_date"
    )
    is_after_backfill = F.col("after")
    return (
        before_df.union(table.read().withColumn("after", F.lit(True)))
        .groupBy(F.trunc("sk_date", "month").alias("month_start"))
        .agg(
            F.count_if(~is_after_backfill).alias("rows_before"),
            F.count_if(is_after_backfill).alias("rows_after"),
            total(F.when(is_after_backfill, F.col("payment_value"))).alias(
                "paid_after"
            ),
        )
        .withColumn(
            "replaced", month_partition(F.col("month_start")).isin(replaced_months)
        )
    )


def deduplicate_bronze(bronze: AppendTable, key_columns: Sequence[str]) -> None:
    """Deduplicate rows loaded more than once, keeping the first arrival and recording the duplicates removed."""
    df = bronze.read(numbered=True)
    bronze.revise(
        deduplicate_by_arrival(
            df,
            key_columns,
            F.col(LANDED_AT if LANDED_AT in df.columns else BATCH_COLUMN),
        )
    )


def repair_replayed_rows(
    spark: SparkSession, archive: str, feed: str = "order_items"
) -> DataFrame:
    """Load an archived feed into a bronze table, deduplicate it, and return the result."""
    bronze = Warehouse.scratch(spark).bronze(feed)
    bronze.append(read_raw(spark, archive, feed), 0)
    deduplicate_bronze(bronze, FEEDS[feed])
    return bronze.read()
