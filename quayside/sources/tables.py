"""Parquet tables with atomic writes.

Spark writes to a staging folder and a single rename commits the result, so a failed job leaves
the previous data readable. This requires the same file system guarantees as streaming
checkpoints, and supports one writer per table at a time. Files are never deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from quayside.operators.combine import MergeStrategy
from quayside.session import scratch_path, clone_session, create_small_df
from quayside.sources.folders import Folder, numeric_glob_from

FILES_PER_BATCH = 10_000
MANIFEST = "_manifest.json"
PARTITION_COLUMN = "_part"
BATCH_COLUMN = "_batch"
ARRIVAL_FILE = "_arrival/batch.json"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

COMPACT_FILE_BYTES = 256 << 20
# A keyed table compacts its change partitions into main at this size ratio, or into one partition at this count.
COMPACTION_RATIO = 0.5
MAX_CHANGE_PARTS = 32

HighWaterMark = int | str | list[int]


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type conflicts with the table schema."""


def merge_schemas(known: StructType, incoming: StructType) -> StructType:
    """Return the ``known`` schema with any new columns from ``incoming`` appended."""
    known_types = {field.name: field.dataType.simpleString() for field in known}
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if known_types.get(field.name, incoming_type) != incoming_type:
            raise SchemaConflictError(
                f"Column {field.name} is stored as {known_types[field.name]} but arrived as {incoming_type}."
            )
    return StructType(
        [
            *known,
            *(
                field
                for field in incoming.toNullable()
                if field.name not in known_types
            ),
        ]
    )


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec, defaulting to zstd because Snappy cannot compress hex IDs."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.option("compression", codec)


def file_stream(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    """Return a file stream reader. Overrides ``maxFileAge``, whose default silently skips files over a week old."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="100000d"
    )


@dataclass(frozen=True)
class Table:
    """Base class for stored tables."""

    folder: Folder

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str, *args):
        """Return a new, empty table in the cluster's shared scratch storage."""
        return cls(Folder(spark, scratch_path(spark, prefix)), *args)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def progress(self) -> Folder:
        """The checkpoint location of the stream that writes to this table.

        It is stored inside the table folder so that both are always moved, restored or dropped together.
        """
        return self.folder / "_progress"

    def _scan(self, folders: Iterable[Folder], schema: StructType) -> DataFrame:
        paths = [folder.pattern for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )


class Revision(NamedTuple):
    """A rewrite that supersedes batches ``first`` through ``last``."""

    number: int
    first: int
    last: int
    manifest: dict


class AppendTable(Table):
    """An append-only table with one folder per batch ID, which makes retries idempotent.

    Batches are immutable. Compaction and repairs instead commit a revision that supersedes a range
    of batches. Its rows retain their batch IDs, so reader offsets remain valid.
    """

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def _revision(self, revision_id: int) -> Folder:
        return self.folder / f"revision={revision_id}"

    def revisions(self) -> list[Revision]:
        """Return the active revisions in ascending batch order."""
        active: list[Revision] = []
        for revision_id in reversed(self.folder.numbered("revision=")):
            manifest = self._revision(revision_id).read_json(MANIFEST)
            if not active or manifest["last"] < active[0].first:
                active.insert(
                    0,
                    Revision(
                        revision_id, manifest["first"], manifest["last"], manifest
                    ),
                )
            if active[0].first == 0:
                break
        return active

    def generation(self) -> int:
        """Return the latest revision number, or 0 if the table has never been revised."""
        return max(self.folder.numbered("revision="), default=0)

    def _layout(self) -> tuple[list[Revision], list[int]]:
        """Return the active revisions and the IDs of the batches that follow them."""
        names = self.folder.names()
        revisions = (
            self.revisions()
            if any(name.startswith("revision=") for name in names)
            else []
        )
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        return revisions, [
            batch_id
            for batch_id in batch_ids
            if not revisions or batch_id > revisions[-1].last
        ]

    def batches(self) -> list[int]:
        revisions, newer_batches = self._layout()
        return [
            *(
                batch_id
                for revision in revisions
                for batch_id in range(revision.first, revision.last + 1)
            ),
            *newer_batches,
        ]

    def has(self, batch_id: int) -> bool:
        return batch_id in self.batches()

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def notes(self) -> dict:
        """Return the latest commit metadata, such as source offsets. Entries persist until overwritten."""
        revisions, newer_batches = self._layout()
        return (
            self._batch(newer_batches[-1]).read_json(MANIFEST)
            if newer_batches
            else revisions[-1].manifest if revisions else {}
        )

    def schema(self, at_least: StructType | None = None) -> StructType:
        """Return the stored schema with any missing columns from ``at_least`` appended.

        Columns are matched case-insensitively and take the name used in ``at_least``.
        """
        return _extend_stored_schema(self.notes(), at_least)

    def append(self, rows: DataFrame, batch_id: int, **metadata) -> None:
        """Append a batch unless it is already committed. New columns are added to the table schema."""
        if not self.has(batch_id):
            staging = self.folder.staging()
            table_writer(rows).parquet(staging.path)
            self.commit(staging, rows.schema, batch_id, **metadata)

    def commit(
        self, staging: Folder, schema: StructType, batch_id: int, **metadata
    ) -> None:
        """Commit a batch whose files this run has already written to a staging folder."""
        previous = self.notes()
        staging.write_json(
            MANIFEST,
            {
                **previous,
                **metadata,
                "schema": merge_schemas(
                    _extend_stored_schema(previous), schema
                ).jsonValue(),
            },
        )
        staging.write_json(ARRIVAL_FILE, {"batch": batch_id})
        staging.commit_as(self._batch(batch_id))

    def read(
        self,
        at_least: StructType | None = None,
        batches: Sequence[int] | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read the whole table or a contiguous range of ``batches``. Columns missing from a batch are null.

        If ``numbered`` is true, include each row's batch ID in the ``_batch`` column.
        """
        (revisions, newer_batches), metadata = self._layout(), self.notes()
        if batches is not None:
            first, last = (batches[0], batches[-1]) if batches else (0, -1)
            revisions = [
                revision
                for revision in revisions
                if first <= revision.last and revision.first <= last
            ]
            newer_batches = [
                batch_id for batch_id in newer_batches if first <= batch_id <= last
            ]
        folders = [
            *(self._revision(revision.number) for revision in revisions),
            *map(self._batch, newer_batches),
        ]
        schema = _extend_stored_schema(metadata, at_least)
        if not revisions and not numbered:
            return _restore_column_names(
                self._scan(folders, schema), metadata, at_least
            )
        df = self._scan(folders, schema.add(BATCH_COLUMN, LongType()))
        if batches is not None:
            df = df.filter(
                F.isnull(BATCH_COLUMN) | F.col(BATCH_COLUMN).between(first, last)
            )
        if newer_batches:
            batch_id_from_path = F.regexp_extract(
                "_metadata.file_path", r"batch=(\d+)/[^/]+$", 1
            ).try_cast("long")
            df = df.withColumn(
                BATCH_COLUMN, F.coalesce(BATCH_COLUMN, batch_id_from_path)
            )
        return _restore_column_names(
            df if numbered else df.drop(BATCH_COLUMN), metadata, at_least
        )

    def revise(
        self, rows: DataFrame, last: int | None = None, first: int = 0, **metadata
    ) -> None:
        """Commit ``rows`` as a revision superseding batches ``first`` through ``last`` (all by default).

        Without a ``_batch`` column, rows are assigned to batch ``last``. ``rows`` may be derived from this table.
        """
        last = self.next_batch() - 1 if last is None else last
        if last < first:
            return
        staging = self.folder.staging()
        schema = rows.drop(BATCH_COLUMN).schema.toNullable()
        revision_df = (
            rows
            if BATCH_COLUMN in rows.columns
            else rows.withColumn(BATCH_COLUMN, F.lit(last).cast("long"))
        )
        table_writer(revision_df).parquet(staging.path)
        metadata |= {"schema": schema.jsonValue(), "first": first, "last": last}
        staging.write_json(MANIFEST, self.notes() | metadata)
        staging.write_json(ARRIVAL_FILE, {"batch": last})
        staging.commit_as(self._revision(self.generation() + 1))

    def compact(self, file_bytes: int = COMPACT_FILE_BYTES) -> None:
        """Compact the batches after the last revision, and that revision too if it is smaller than ``file_bytes``."""
        revisions, newer_batches = self._layout()
        if not newer_batches:
            return
        first = revisions[-1].last + 1 if revisions else 0
        total_bytes = sum(self._batch(batch_id).size() for batch_id in newer_batches)
        if (
            revisions
            and (revision_bytes := self._revision(revisions[-1].number).size())
            < file_bytes
        ):
            first = revisions[-1].first
            total_bytes = total_bytes + revision_bytes
        # Spark's default open cost adds several megabytes per file, which would pack all large files into one task.
        split_settings = {
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.files.maxPartitionBytes": file_bytes // 8 + 1,
        }
        source_table = AppendTable(
            Folder(clone_session(self.spark, split_settings), self.folder.path)
        )
        df = source_table.read(
            batches=range(first, newer_batches[-1] + 1), numbered=True
        )
        self.revise(
            df.coalesce(total_bytes // file_bytes + 1), newer_batches[-1], first
        )

    def pattern(self) -> str:
        """Return a glob matching the active folders and all future batch folders."""
        revisions = self.revisions()
        if not revisions:
            return f"{self.folder.pattern}/batch=*"
        revision_names = ",".join(
            f"revision={revision.number}" for revision in revisions
        )
        return f"{self.folder.pattern}/{{{revision_names},batch={numeric_glob_from(revisions[-1].last + 1)}}}"

    def stream(
        self, at_least: StructType | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream. A restarted query picks up new columns and resumes from its checkpoint.

        A revision requires a fresh checkpoint, or its rows are reprocessed as new. This does not apply to ``arrivals``.
        """
        metadata = self.notes()
        reader = file_stream(
            self.spark, _extend_stored_schema(metadata, at_least), files_per_batch
        )
        return _restore_column_names(reader.parquet(self.pattern()), metadata, at_least)

    def arrivals(self) -> DataFrame:
        """Stream one row per commit, with the highest ``batch`` ID readable as of that commit."""
        commit_glob = f"{self.folder.pattern}/{{batch,revision}}=*/{ARRIVAL_FILE}"
        return file_stream(self.spark, "batch long", FILES_PER_BATCH).json(commit_glob)

    def superseded(self) -> list[str]:
        """Return the paths of folders superseded by revisions, for a retention policy to expire."""
        revisions, newer_batches = self._layout()
        active_names = {
            *(f"revision={revision.number}" for revision in revisions),
            *(f"batch={batch_id}" for batch_id in newer_batches),
        }
        stored_names = (
            name
            for name in self.folder.names()
            if name.startswith(("batch=", "revision="))
        )
        return [
            (self.folder / name).path
            for name in stored_names
            if name not in active_names
        ]


def _extend_stored_schema(
    metadata: Mapping, at_least: StructType | None = None
) -> StructType:
    required_fields = {field.name.lower(): field for field in at_least or ()}
    schema = StructType.fromJson(metadata["schema"]) if metadata else ()
    stored_fields = [
        StructField(required_fields.pop(field.name.lower(), field).name, field.dataType)
        for field in schema
    ]
    return StructType([*stored_fields, *required_fields.values()])


def _restore_column_names(
    rows: DataFrame, metadata: Mapping, at_least: StructType | None
) -> DataFrame:
    """Restore the source column names requested in ``at_least`` by swapping them with their ``stored_as`` aliases."""
    renames = {
        name: column
        for name, column in metadata.get("stored_as", {}).items()
        if at_least and name in at_least.names
    }
    renames |= {column: name for name, column in renames.items()}
    return (
        rows.toDF(*(renames.get(column, column) for column in rows.columns))
        if renames
        else rows
    )


class VersionedTable(Table):
    """A table that supports full overwrites, or partition overwrites that leave other partitions untouched.

    A write may include an increasing high-water ``mark``, such as a batch ID or run time. It is committed
    atomically with the data, so a rerun can detect that its write has already been applied.
    """

    def _version(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def _latest(self) -> int:
        return max(self.folder.numbered("version="), default=0)

    def _manifest(self) -> dict:
        latest_version = self._latest()
        return (
            {
                "version": latest_version,
                **self._version(latest_version).read_json(MANIFEST),
            }
            if latest_version
            else {"version": 0}
        )

    def _folders(
        self, manifest: dict, parts: Collection[str] | None = None
    ) -> list[Folder]:
        if "parts" not in manifest:
            return [self._version(manifest["version"])]
        selected = (
            manifest["parts"].keys()
            if parts is None
            else manifest["parts"].keys() & set(parts)
        )
        return [
            self._version(manifest["parts"][partition])
            / f"{PARTITION_COLUMN}={partition}"
            for partition in sorted(selected)
        ]

    def exists(self) -> bool:
        return self._latest() > 0

    def parts(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._manifest().get("parts", ()))

    def mark(self) -> HighWaterMark | None:
        """Return the high-water mark of the latest write."""
        return self._manifest().get("mark")

    def has_applied(self, mark: HighWaterMark) -> bool:
        latest_mark = self.mark()
        return latest_mark is not None and mark <= latest_mark

    def read(
        self, parts: Collection[str] | None = None, if_absent: StructType | None = None
    ) -> DataFrame:
        """Read the table or selected partitions. A missing table reads as empty if given an ``if_absent`` schema."""
        manifest = self._manifest()
        if not manifest["version"]:
            if if_absent is None:
                raise FileNotFoundError(
                    f"No table has been written to {self.folder.path}."
                )
            return self._scan([], if_absent)
        df = self._scan(
            self._folders(manifest, parts), StructType.fromJson(manifest["schema"])
        )
        return (
            self.spark.sql(manifest["combine"], rows=df)
            if manifest.get("combine") and parts is None
            else df
        )

    def pending_combine(self) -> str | None:
        """Return the merge-on-read SQL over ``{rows}``, or ``None`` if the current files need no merging."""
        return self._manifest().get("combine")

    def current_folders(self) -> list[Folder]:
        """Return the folders that make up the current version."""
        return self._folders(self._manifest())

    def replace(self, rows: DataFrame, mark: HighWaterMark | None = None) -> None:
        """Overwrite the whole table. ``rows`` may be derived from this table."""
        staging = self.folder.staging()
        target = self._version(self._latest() + 1)
        table_writer(rows).parquet(staging.path)
        staging.write_json(MANIFEST, {"schema": rows.schema.jsonValue(), "mark": mark})
        staging.commit_as(target)

    def replace_parts(
        self,
        rows: DataFrame,
        partition_expr: Column,
        replaced: Collection[str],
        mark: HighWaterMark | None = None,
        **metadata,
    ) -> None:
        """Drop the ``replaced`` partitions and write ``rows`` by ``partition_expr``, whose values must be path-safe."""
        manifest = self._manifest()
        if manifest["version"] and "parts" not in manifest:
            raise ValueError(
                f"{self.folder.path} was written as a whole and has no parts to replace."
            )
        version = manifest["version"] + 1
        staging = self.folder.staging()
        table_writer(rows.withColumn(PARTITION_COLUMN, partition_expr)).partitionBy(
            PARTITION_COLUMN
        ).parquet(staging.path)
        retained = {
            name: manifest["parts"][name]
            for name in manifest.get("parts", {}).keys() - set(replaced)
        }
        written = {
            name.partition("=")[2]: version
            for name in staging.names()
            if name.startswith(PARTITION_COLUMN)
        }
        staging.write_json(
            MANIFEST,
            {
                "schema": rows.schema.jsonValue(),
                "mark": mark,
                "parts": retained | written,
                **metadata,
            },
        )
        staging.commit_as(self._version(version))

    def publish(self, staging_table: VersionedTable) -> None:
        """Publish a complete table staged by this run as the next version, moving its files instead of copying."""
        (source_folder,) = staging_table.current_folders()
        source_folder.commit_as(self._version(self._latest() + 1))

    def superseded(self) -> list[str]:
        """Return the paths of versions that are no longer referenced, for a retention policy to expire."""
        manifest = self._manifest()
        active_versions = {manifest["version"], *manifest.get("parts", {}).values()}
        older_versions = (
            version
            for version in self.folder.numbered("version=")
            if version < manifest["version"]
        )
        return [
            self._version(version).path
            for version in older_versions
            if version not in active_versions
        ]


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where upsert cost is proportional to the changes.

    Each merge reduces its changes by key and writes them to a separate partition; reads merge the partitions.
    Changes are compacted into the main partition once they reach half its size, which keeps amortized
    write amplification constant.
    """

    key: Sequence[str]

    def merge(self, changes_df: DataFrame, combine: MergeStrategy, mark: int) -> None:
        """Upsert ``changes_df`` by key, unless ``mark`` has already been applied."""
        if self.has_applied(mark):
            return
        parts = self.parts()
        to_compact = self._due(parts, changes_df) if parts else []
        df = self._reduced(changes_df, combine)
        if parts:
            df = self.read(to_compact).unionByName(df, allowMissingColumns=True)
        merge_sql = combine(dict(df.dtypes), self.key) if to_compact != parts else None
        partition = f"changes-{mark}" if merge_sql else "main"
        self.replace_parts(
            self._reduced(df, combine) if to_compact else df,
            F.lit(partition),
            to_compact,
            mark,
            combine=merge_sql,
        )

    def _reduced(self, rows: DataFrame, combine: MergeStrategy) -> DataFrame:
        return rows.sparkSession.sql(combine(dict(rows.dtypes), self.key), rows=rows)

    def _due(self, parts: list[str], changes_df: DataFrame) -> list[str]:
        """Return the partitions due for compaction. All must share a schema, so new columns force a full rewrite."""
        sizes = {
            partition: folder.size()
            for partition, folder in zip(parts, self.current_folders())
        }
        main_size = sizes.pop("main", 0)
        if sum(sizes.values()) >= COMPACTION_RATIO * main_size or set(
            changes_df.columns
        ) - set(self.read([]).columns):
            return parts
        return list(sizes) if len(sizes) >= MAX_CHANGE_PARTS else []
