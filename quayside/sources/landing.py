"""Batch reads of the landing folder without checkpointing, for ad hoc loads and file validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup, union_all
from quayside.session import materialize, session_for_many_files, create_small_df
from quayside.sources.csv_files import (
    MAX_HEADER_BYTES,
    Files,
    Layout,
    bind_records,
    column_names,
    csv_records,
)
from quayside.sources.feeds import text_schema
from quayside.sources.folders import Folder, escape_glob
from quayside.sources.provenance import (
    SOURCE_METADATA,
    SOURCE_METADATA_SCHEMA,
    decode_file_name_sql,
    source_metadata,
)
from quayside.sources.tables import VersionedTable

BATCH_EXTENSIONS = ("csv", "json")


def match_files(landing: Folder, name_pattern: str) -> Files:
    """Return a loader for the landing files whose names match a glob."""
    return lambda reader: reader.load(
        landing.pattern, pathGlobFilter=name_pattern, recursiveFileLookup=True
    )


def _list_files(landing: Folder, files: Files) -> DataFrame:
    """Return each file's ``uri``. Scans skip empty files, so Spark's file listing is converted directly in the JVM."""
    spark, jvm = landing.spark, landing.spark._jvm
    files_df = files(spark.read.format("binaryFile"))
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    # Normalize URIs to match the source metadata, which omits an empty host.
    return DataFrame(listing_jdf, spark).select(
        F.regexp_replace("value", "^([^/]*:)///", "$1/").alias("uri")
    )


def load_files(
    landing: Folder,
    prefix: str,
    extensions: Sequence[str] = BATCH_EXTENSIONS,
    columns: Sequence[str] | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Load a feed's CSV files and JSON array files as strings, with source metadata.

    The format is chosen by file extension, ignoring case. If ``columns`` is omitted, the result has
    every column found in the files. With ``one_line_records``, CSV files are split across tasks.
    """
    requested_extensions = {
        extension.lower().removeprefix(".") for extension in extensions
    }
    if unsupported := sorted(requested_extensions - set(BATCH_EXTENSIONS)):
        raise ValueError(
            f"Cannot load .{unsupported[0]} files; the supported extensions are .csv and .json."
        )

    def match_extension(extension: str) -> Files:
        case_insensitive_glob = "".join(
            f"[{letter}{letter.upper()}]" for letter in extension
        )
        return match_files(landing, f"{escape_glob(prefix)}*.{case_insensitive_glob}")

    spark = session_for_many_files(landing.spark)
    dfs = [
        create_small_df(
            landing.spark,
            [],
            text_schema(columns or ()).add(SOURCE_METADATA, SOURCE_METADATA_SCHEMA),
        )
    ]
    if "csv" in requested_extensions:
        headers_df = _extract_headers(csv_records(spark, match_extension("csv")))
        if max_fields := headers_df.agg(F.max(F.size("header"))).first()[0]:
            names = columns or _names(headers_df)
            layout = Layout(max_fields, one_line_records, after_blank_lines=True)
            column_mapping = dict(zip(names, column_names(names)))
            dfs.append(
                bind_records(
                    spark, match_extension("csv"), layout, headers_df, column_mapping
                )
            )
    if "json" in requested_extensions and (
        columns or not _list_files(landing, match_extension("json")).isEmpty()
    ):
        reader = spark.read.format("json").options(
            multiLine=True, primitivesAsString=True
        )
        json_df = match_extension("json")(
            reader.schema(text_schema(columns)) if columns else reader
        )
        dfs.append(
            json_df.select("*", source_metadata()).toDF(
                *column_names(json_df.columns), SOURCE_METADATA
            )
        )
    return union_all(dfs, allow_missing=True)


def _extract_headers(records_df: DataFrame) -> DataFrame:
    """Return each file's first record. An oversized header fails the load, as there is nowhere to record the error."""
    header = F.min_by("fields", "sequence")
    header_error = F.raise_error(
        F.concat(F.lit("The first record is too long to be a header: "), "uri")
    )
    validated_header = F.when(
        F.octet_length(F.array_join(header, ",")) > MAX_HEADER_BYTES, header_error
    ).otherwise(header)
    return materialize(
        records_df.groupBy("uri").agg(validated_header.alias("header")), "headers"
    )


def _names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names in order of first appearance across the files."""
    columns_df = headers_df.select("uri", F.posexplode("header").alias("place", "name"))
    first_seen_df = columns_df.groupBy("name").agg(
        F.min(F.struct("uri", "place")).alias("first")
    )
    return [row.name for row in first_seen_df.orderBy("first").collect()]


def audit_field_counts(
    landing: Folder, prefixes: Sequence[str], quarantine: VersionedTable
) -> DataFrame:
    """Find CSV records whose field count differs from the header's, to catch misaligned values before loading.

    Overwrites ``quarantine`` with the malformed records, including all their fields. Returns one
    row per file, with its record counts and the position of its first malformed record.
    """
    files = match_files(landing, "{" + ",".join(map(escape_glob, prefixes)) + "}*.csv")
    records_df = csv_records(session_for_many_files(landing.spark), files)
    file_name = F.expr(decode_file_name_sql("substring_index(uri, '/', -1)"))
    report_df = (
        _list_files(landing, files)
        .withColumn("file_name", file_name)
        .join(_field_counts(records_df), "uri", "left")
    )
    report_df = materialize(
        report_df.fillna(
            0, ["header_fields", "records", "short_records", "long_records"]
        ),
        "fields",
    )

    # If no file has malformed records, the second scan is skipped.
    malformed_files_df = report_df.filter("first_bad_record IS NOT NULL")
    malformed_records_df = lookup(
        records_df, malformed_files_df, "uri", "inner"
    ).filter("size(fields) != header_fields")
    quarantine.replace(
        malformed_records_df.select("file_name", "header_fields", "fields")
    )
    return report_df.drop("uri")


def _field_counts(records_df: DataFrame) -> DataFrame:
    """Count each file's records, and those with fewer or more fields than its header. Only aggregates are shuffled."""
    counts_df = records_df.groupBy("uri", F.size("fields").alias("width")).agg(
        F.min("sequence").alias("start"), F.count("*").alias("records")
    )
    file_stats_df = counts_df.groupBy("uri").agg(
        F.expr("sort_array(collect_list(struct(start, width, records))) AS kinds")
    )

    def count_records_sql(condition: str) -> str:
        return f"aggregate(kinds, 0L, (total, kind) -> total + IF({condition}, kind.records, 0))"

    return file_stats_df.selectExpr(
        "uri",
        "kinds[0].width AS header_fields",
        f"{count_records_sql('true')} - 1 AS records",
        f"{count_records_sql('kind.width < kinds[0].width')} AS short_records",
        f"{count_records_sql('kind.width > kinds[0].width')} AS long_records",
        "get(kinds, 1).start - kinds[0].start AS first_bad_record",
    )
