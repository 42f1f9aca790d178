"""Jobs that delete rows from a running warehouse: duplicate file ingestions and right-to-erasure requests.

Bronze is rewritten last, so the rows to delete can be identified there until the final step. This makes
the jobs idempotent: an interrupted job can safely be rerun, and rerunning a completed job is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import broadcast_if_small, lookup
from quayside.plans.catalog import kept_current
from quayside.plans.dimensions import PERSON_KEY
from quayside.plans.gold import rebuild_downstream_tables
from quayside.plans.warehouse import Warehouse
from quayside.session import run_in_parallel, materialize
from quayside.sources.feeds import FEEDS
from quayside.sources.provenance import SOURCE_METADATA
from quayside.sources.tables import BATCH_COLUMN
from quayside.streaming.silver import rebuild_silver

RowFilter = Callable[[DataFrame], DataFrame]


def _filter_and_rebuild(warehouse: Warehouse, filters: Mapping[str, RowFilter]) -> None:
    """Apply each feed's row filter to its bronze table, and rebuild silver and gold to match."""

    def rewrite_silver(feed: str) -> None:
        rebuild_silver(
            warehouse,
            feed,
            raw=filters[feed](warehouse.read_bronze(feed, numbered=True)).drop(
                BATCH_COLUMN
            ),
        )

    def rewrite_bronze(feed: str) -> None:
        warehouse.bronze(feed).revise(
            filters[feed](warehouse.bronze(feed).read(numbered=True))
        )

    run_in_parallel(warehouse.spark, rewrite_silver, filters)
    rebuild_downstream_tables(warehouse, filters)
    with kept_current(warehouse, "bronze"):
        run_in_parallel(warehouse.spark, rewrite_bronze, filters)


def find_duplicate_ingestions(bronze: DataFrame) -> DataFrame:
    """Return the (file, batch) pairs whose file was ingested in an earlier batch. Requires the batch column."""
    batches = bronze.groupBy(SOURCE_METADATA).agg(
        F.sort_array(F.collect_set(BATCH_COLUMN)).alias("batches")
    )
    return batches.select(
        SOURCE_METADATA,
        F.explode(F.slice("batches", 2, F.size("batches"))).alias(BATCH_COLUMN),
    )


def remove_duplicate_ingestions(warehouse: Warehouse) -> list[str]:
    """Keep only the first ingestion of each file across all layers, and return the affected feeds.

    Duplicate rows sent by the source itself are preserved. Other feeds and the customer history are unchanged.
    """

    def find_duplicates(feed: str) -> DataFrame | None:
        df = warehouse.bronze(feed).read(numbered=True)
        dupes = (
            materialize(find_duplicate_ingestions(df), "replayed-files")
            if SOURCE_METADATA in df.columns
            else None
        )
        return None if dupes is None or dupes.isEmpty() else dupes

    filters = {
        feed: partial(
            lookup, parents=dupes, on=[SOURCE_METADATA, BATCH_COLUMN], how="anti"
        )
        for feed, dupes in run_in_parallel(
            warehouse.spark, find_duplicates, FEEDS
        ).items()
        if dupes is not None
    }
    _filter_and_rebuild(warehouse, filters)
    return list(filters)


def erase_persons(warehouse: Warehouse, persons: DataFrame) -> list[str]:
    """Delete the customer records of each ``customer_unique_id`` in ``persons`` from every layer.

    Their sales are retained without a customer key, and the live tables are reset. Records that land
    later are loaded as a new person. The rows are removed from all current tables, but the library deletes
    no files: erasure is only complete once the returned folders and the scratch space are expired.
    """
    ids = broadcast_if_small(
        materialize(persons.select(PERSON_KEY).dropna().distinct(), "erased-persons")
    )
    if not lookup(
        warehouse.read_bronze("customers"), ids, PERSON_KEY, "semi"
    ).isEmpty():
        with kept_current(warehouse, "snapshots"):
            warehouse.customer_history.forget(ids)
        _filter_and_rebuild(
            warehouse,
            {"customers": partial(lookup, parents=ids, on=PERSON_KEY, how="anti")},
        )
    return warehouse.superseded(with_staging=True)
