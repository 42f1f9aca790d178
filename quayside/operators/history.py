"""Slowly changing dimension (SCD) Type 2 history: a new row version whenever a tracked column changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import to_utc
from quayside.operators.dedup import first_per_key
from quayside.operators.ids import pack_ids, text_id_columns, unpack_ids, unpack_id
from quayside.sources.tables import VersionedTable

OPEN = "open"


class DuplicateKeysError(ValueError):
    """Raised when a source has duplicate keys. ``keys`` is a DataFrame of those keys and their row counts."""

    def __init__(self, keys_df: DataFrame, example: object) -> None:
        super().__init__(
            f"The source must hold one row per {keys_df.columns[0]}, but {example!r} comes more than once."
        )
        self.keys = keys_df


def valid_at(timestamp: Column) -> Column:
    """Return whether a version is valid at ``timestamp``. ``valid_from`` is inclusive and ``valid_to`` exclusive."""
    return (F.col("valid_from") <= timestamp) & (
        F.col("valid_to").isNull() | (timestamp < F.col("valid_to"))
    )


def versions_as_of(
    history_df: DataFrame, timestamps: Sequence[str | datetime]
) -> DataFrame:
    """Return the versions valid at each timestamp in a single scan, with the timestamp in ``as_of``."""
    as_of_times = F.array(*(F.lit(to_utc(timestamp)) for timestamp in timestamps))
    return history_df.select(
        F.explode(F.filter(as_of_times, valid_at)).alias("as_of"), "*"
    )


def _version_partition() -> Column:
    """Return a version's partition name: ``open``, or ``closed-`` plus the UTC time of the run that closed it."""
    closed_at = F.expr(
        "timestampadd(SECOND, unix_seconds(valid_to), TIMESTAMP_NTZ '1970-01-01')"
    )
    return F.coalesce(
        F.concat(F.lit("closed-"), F.translate(closed_at.cast("string"), " -:", "-")),
        F.lit(OPEN),
    )


@dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 table with ``key`` as its business key.

    Open versions are stored in one partition and the versions closed by each run in another, so a
    merge neither reads nor rewrites closed history.
    """

    table: VersionedTable
    key: str
    tracked: Sequence[str]

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self,
        source_df: DataFrame,
        columns: Sequence[str],
        run_time: datetime,
        prefer: Sequence[Column] = (),
    ) -> None:
        """Merge the key and ``columns`` of ``source_df`` into the history as of ``run_time``.

        New keys are inserted as open versions. If a key's tracked columns have changed (using null-safe
        comparison), its current version is closed and a new one is opened. Unchanged keys and keys missing
        from the source are left as is. Rows with a null key cannot be tracked and are skipped.

        If ``prefer`` is given, the source is deduplicated by keeping the first row per key in that order.
        Otherwise, duplicate keys raise ``DuplicateKeysError`` before anything is written. Rerunning with
        the latest ``run_time`` corrects that run, and is idempotent if the source has not changed.
        """
        run_time = to_utc(run_time).replace(microsecond=0)
        run_ts = f"{run_time:%Y-%m-%d %H:%M:%S}"
        last_run_ts = self.table.mark()
        if last_run_ts and run_ts < last_run_ts:
            raise ValueError(
                f"The history already reaches {last_run_ts}; a run at {run_ts} would overlap it."
            )

        keyed_df = source_df.filter(F.col(self.key).isNotNull())
        id_columns = text_id_columns(keyed_df, [self.key])
        keyed_df = pack_ids(keyed_df if prefer else self._checked(keyed_df), id_columns)
        current_df = first_per_key(keyed_df, [self.key], prefer) if prefer else keyed_df
        versions_df = current_df.select(self.key, *columns).withColumns(
            {
                "valid_from": F.lit(run_time),
                "valid_to": F.lit(None).cast("timestamp"),
                "scd_id": F.md5(
                    F.concat_ws(
                        "|",
                        unpack_id(self.key) if id_columns else self.key,
                        F.lit(run_ts),
                    )
                ),
            }
        )
        versions_df = pack_ids(versions_df, ["scd_id"])
        partitions = [OPEN, f"closed-{run_time:%Y%m%d-%H%M%S}"]
        if last_run_ts:
            existing_df = pack_ids(self.table.read(partitions), [*id_columns, "scd_id"])
            if run_ts == last_run_ts:
                opened_this_run = F.col("valid_from") == F.lit(run_time)
                versions_df = versions_df.unionByName(
                    existing_df.filter(opened_this_run).join(
                        versions_df, self.key, "anti"
                    )
                )
                existing_df = existing_df.filter(~opened_this_run).withColumn(
                    "valid_to", F.lit(None).cast("timestamp")
                )
            versions_df = self._advance(existing_df, versions_df)
        self.table.replace_parts(
            unpack_ids(versions_df, [*id_columns, "scd_id"]),
            _version_partition(),
            partitions,
            run_ts,
        )

    def forget(self, keys_df: DataFrame) -> None:
        """Delete all versions of the keys in ``keys_df`` from the history."""
        if self.table.exists():
            remaining_df = self.read().join(keys_df, self.key, "anti")
            self.table.replace_parts(
                remaining_df,
                _version_partition(),
                self.table.parts(),
                self.table.mark(),
            )

    def _checked(self, source_df: DataFrame) -> DataFrame:
        duplicates_df = (
            source_df.groupBy(self.key)
            .agg(F.count("*").alias("source_rows"))
            .filter("source_rows > 1")
        )
        if example := duplicates_df.first():
            raise DuplicateKeysError(duplicates_df, example[0])
        return source_df

    def _advance(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the versions that are open after a run and those it closes, using a single join."""

        def nest_columns(df: DataFrame, name: str) -> DataFrame:
            return df.select(self.key, F.struct(*incoming_df.columns).alias(name))

        old, new = F.col("old"), F.col("new")
        before, after = (
            F.struct(*(side[name].alias(name) for name in self.tracked))
            for side in (old, new)
        )
        has_changed = old.isNotNull() & new.isNotNull() & ~before.eqNullSafe(after)
        closed = old.withField("valid_to", new["valid_from"])
        versions = F.when(has_changed, F.array(closed, new)).otherwise(
            F.array(F.coalesce(old, new))
        )
        return (
            nest_columns(existing_df, "old")
            .join(nest_columns(incoming_df, "new"), self.key, "full")
            .select(F.inline(versions))
        )
