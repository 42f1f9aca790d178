"""Warehouse storage layout: one namespace per layer under a common root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.history import HistoryTable
from quayside.plans.silver import SILVER_SPECS
from quayside.session import scratch_path, create_small_df
from quayside.sources.feeds import FEEDS, bronze_to_raw, raw_schema
from quayside.sources.folders import STAGING, Folder
from quayside.sources.tables import AppendTable, VersionedTable

LAYERS = ("bronze", "silver", "snapshots", "gold")
CUSTOMER_HISTORY = "snap_dim_customers"


class Warehouse:
    """The tables stored under one root path. Nothing is created until a job writes to it.

    Jobs register the tables in the catalog as ``<prefix><layer>.<table>``, unless ``prefix`` is ``None``.
    Prefixes let several warehouses, such as development and production, share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = "") -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str | None = None) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space, with no catalog entries by default."""
        return cls(spark, scratch_path(spark, "warehouse"), prefix)

    def exists(self) -> bool:
        return any((self.root / layer).exists() for layer in LAYERS)

    def bronze(self, feed: str) -> AppendTable:
        return AppendTable(self.root / "bronze" / feed)

    def silver(self, feed: str) -> AppendTable:
        return AppendTable(self.root / "silver" / feed)

    def quarantine(self, feed: str) -> AppendTable:
        return AppendTable(self.root / "quarantine" / feed)

    def rule_metrics(self, feed: str) -> AppendTable:
        return AppendTable(self.root / "system" / "rule_metrics" / feed)

    def gold(self, name: str) -> VersionedTable:
        return VersionedTable(self.root / "gold" / name)

    def system(self, name: str) -> VersionedTable:
        """Return an internal table used by jobs rather than end users."""
        return VersionedTable(self.root / "system" / name)

    @property
    def customer_history(self) -> HistoryTable:
        """The SCD Type 2 history of each person's city and state. A zip prefix change alone creates no version."""
        table = VersionedTable(self.root / "snapshots" / CUSTOMER_HISTORY)
        return HistoryTable(
            table, "customer_unique_id", ("customer_city", "customer_state")
        )

    @property
    def live(self) -> Folder:
        """The folder of the live tables. They restart from scratch in a new folder whenever silver is rewritten."""
        generation = sum(self.silver(feed).generation() for feed in FEEDS)
        return self.root / (f"live-{generation}" if generation else "live")

    def read_bronze(
        self, feed: str, batches: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read a feed's bronze rows with every column silver requires, even those missing from all source files."""
        return bronze_to_raw(
            self.bronze(feed).read(raw_schema(feed), batches, numbered), feed
        )

    def stream_bronze(self, feed: str) -> DataFrame:
        return bronze_to_raw(self.bronze(feed).stream(at_least=raw_schema(feed)), feed)

    def read_silver(self, feed: str, batches: Sequence[int] | None = None) -> DataFrame:
        """Read a feed's silver rows, or return an empty DataFrame with the expected schema if there are none yet."""
        return self.silver(feed).read(self._columns_if_empty(feed), batches)

    def stream_silver(self, feed: str) -> DataFrame:
        return self.silver(feed).stream(at_least=self._columns_if_empty(feed))

    def superseded(self, with_staging: bool = False) -> list[str]:
        """List the paths of versions, batches and live tables that are no longer current.

        ``with_staging`` adds the staging folders of unfinished writes, which may only be deleted while no job runs.
        """
        live = self.live
        namespaces = [
            *(
                self.root / name
                for name in (*LAYERS, "quarantine", "system", "system/rule_metrics")
            ),
            live,
        ]
        folders = [
            namespace / name for namespace in namespaces for name in namespace.names()
        ]
        progress_folders = [VersionedTable(folder).progress for folder in folders]
        folders += [
            progress / name
            for progress in progress_folders
            for name in progress.names()
        ]
        tables = [
            table_cls(folder)
            for folder in folders
            for table_cls in (VersionedTable, AppendTable)
        ]
        superseded_paths = [path for table in tables for path in table.superseded()]
        cleanup_candidates = [
            self.root / name
            for name in self.root.names()
            if name.partition("-")[0] == "live"
        ]
        if with_staging:
            cleanup_candidates += filter(
                Folder.exists, (folder / STAGING for folder in (self.root, *folders))
            )
        return [
            *superseded_paths,
            *(folder.path for folder in cleanup_candidates if folder != live),
        ]

    def _columns_if_empty(self, feed: str) -> StructType | None:
        if self.silver(feed).has(0):
            return None
        return (
            SILVER_SPECS[feed]
            .typed(create_small_df(self.spark, [], raw_schema(feed)))
            .schema
        )
