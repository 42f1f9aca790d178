"""Register warehouse tables in the Spark catalog for use by SQL queries and dashboards."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql.types import StructType

from quayside.functions.quoting import identifier, literal
from quayside.plans.warehouse import LAYERS, Warehouse
from quayside.session import run_in_parallel
from quayside.sources.feeds import FEEDS, text_schema
from quayside.sources.tables import AppendTable, VersionedTable

log = logging.getLogger(__name__)

NAMESPACES = (*LAYERS, "live", "quarantine")


class NamespaceConflictError(RuntimeError):
    """A database with the requested name exists but does not belong to this warehouse."""


def register(
    warehouse: Warehouse, prefix: str = "", layers: Sequence[str] = NAMESPACES
) -> None:
    """Register every table as ``<prefix><layer>.<table>``, such as ``gold.dim_customer``.

    Jobs do this automatically; call it directly in a session with a fresh catalog. Catalog entries
    only reference the files, so dropping one does not delete data.
    """
    spark = warehouse.spark
    warehouse = Warehouse(spark, warehouse.root.absolute().path)
    for layer in layers:
        database, owner_comment = (
            identifier(prefix + layer),
            f"Tables of the warehouse at {warehouse.root.path}",
        )
        location = literal((warehouse.root / layer).path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {literal(owner_comment)} LOCATION {location}"
        )
        if spark.catalog.getDatabase(database).description != owner_comment:
            raise NamespaceConflictError(
                f"{database} does not belong to {warehouse.root.path}; choose another prefix."
            )
        namespace = warehouse.live if layer == "live" else warehouse.root / layer
        required_tables = FEEDS if layer in ("bronze", "silver") else ()

        def register_table(name: str) -> None:
            folder = namespace / name
            full_name = f"{database}.{identifier(name)}"
            if VersionedTable(folder).exists():
                _register_current_view(VersionedTable(folder), full_name)
            elif schema := AppendTable(folder).schema():
                _register_external_table(AppendTable(folder), full_name, schema)
            elif name in required_tables:
                default_schema = (
                    text_schema(FEEDS[name])
                    if layer == "bronze"
                    else warehouse.read_silver(name).schema
                )
                _register_external_table(
                    AppendTable(folder.create()), full_name, default_schema
                )

        run_in_parallel(spark, register_table, {*namespace.names(), *required_tables})


@contextmanager
def kept_current(warehouse: Warehouse, *layers: str) -> Iterator[None]:
    """Sync the catalog entries for ``layers`` with the committed data on exit, even if the job fails."""
    try:
        yield
    finally:
        try:
            if warehouse.prefix is not None:
                register(warehouse, warehouse.prefix, layers)
        except NamespaceConflictError as error:
            log.warning("The tables have no names in the catalog: %s", error)


def _register_external_table(table: AppendTable, name: str, schema: StructType) -> None:
    """Register an external table over the current batches. Recreate it only if a column was dropped or changed type."""
    spark = table.spark
    location = table.pattern() if table.generation() else table.folder.path
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    existing_types = (
        dict(spark.table(name).dtypes) if spark.catalog.tableExists(name) else None
    )
    if existing_types is None or not existing_types.items() <= target_types.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, location, "parquet", schema, recursiveFileLookup="true"
        )
        return
    if new_columns := [
        f"{identifier(column)} {dtype}"
        for column, dtype in target_types.items()
        if column not in existing_types
    ]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_columns)})")
    if table.generation():
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
    spark.catalog.refreshTable(name)


def _register_current_view(table: VersionedTable, name: str) -> None:
    """Atomically create or replace a view over the table's current version."""
    relative_paths = ",".join(
        folder.path.removeprefix(f"{table.folder.path}/")
        for folder in table.current_folders()
    )
    if relative_paths:
        files = "parquet." + identifier(f"{table.folder.pattern}/{{{relative_paths}}}")
        query = (table.pending_combine() or "SELECT * FROM {rows}").format(rows=files)
    else:
        null_columns = (
            f"CAST(NULL AS {dtype}) AS {identifier(column)}"
            for column, dtype in table.read().dtypes
        )
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    table.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
