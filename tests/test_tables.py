from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.operators.combine import sum_columns
from quayside.session import (
    materialize,
    session_for_many_files,
    clone_session,
    get_checkpoint_dir,
    create_small_df,
)
from quayside.sources import tables
from quayside.sources.tables import (
    AppendTable,
    KeyedTable,
    SchemaConflictError,
    VersionedTable,
)
from tests.support import assert_rows_equal, stopped_at


@pytest.fixture
def counts(spark):
    return lambda *records: create_small_df(spark, records, "key string, n bigint")


def test_folder_listing_handles_special_characters_and_empty_or_missing_dirs(
    folder, tmp_path
):
    assert folder.names() == (folder / "absent").names() == []
    names = ["a, b", "line\nbreak", "100%20", "é [1] {2}", "back\\slash"]
    for name in names:
        (tmp_path / name).touch()
    assert folder.names() == sorted(names)


def test_session_for_many_files_is_idempotent(spark):
    read_session = session_for_many_files(spark)
    assert (
        read_session is not spark
        and session_for_many_files(read_session) is read_session
    )


def test_append_is_idempotent_and_evolves_schema(folder, counts):
    table = AppendTable(folder / "odd [name] {1}")
    table.append(counts(("a", 1)), 0)
    table.append(counts(("a", 1)), 0)
    table.append(counts(("b", 2)).select(F.lit("x").alias("extra"), "key"), 1)
    assert_rows_equal(table.read(), [("a", 1, None), ("b", None, "x")])
    with pytest.raises(SchemaConflictError, match="Column n"):
        table.append(counts(("c", 3)).withColumn("n", F.lit("three")), 2)


def test_interrupted_append_is_not_visible_to_readers(folder, counts):
    table = AppendTable(folder)
    table.append(counts(("a", 1)), 0)
    with stopped_at("batch=1"):
        table.append(counts(("b", 2)), 1)
    assert_rows_equal(table.read(), [("a", 1)])


def test_replace_supports_self_overwrite_and_is_atomic(folder, counts):
    table = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(counts(("a", 1)))
    first_version_df = table.read()
    table.replace(first_version_df.withColumn("n", F.col("n") + 1))
    with pytest.raises(Exception, match="broken model"):
        table.replace(
            table.read().withColumn("n", F.raise_error("broken model").cast("long"))
        )
    assert_rows_equal(table.read(), [("a", 2)])
    assert_rows_equal(first_version_df, [("a", 1)])
    assert [Path(path).name for path in table.superseded()] == ["version=1"]


def test_replace_parts_does_not_rewrite_other_partitions(folder, counts):
    table = VersionedTable(folder)
    table.replace_parts(counts(("a", 1), ("b", 2), ("c", 3)), F.col("key"), ())
    original_files = table.read(["a"]).inputFiles()
    table.replace_parts(counts(("b", 20), ("d", 4)), F.col("key"), ["b", "c", "d"])
    assert_rows_equal(table.read(), [("a", 1), ("b", 20), ("d", 4)])
    assert table.read(["a"]).inputFiles() == original_files
    assert table.superseded() == []


def test_small_merge_is_idempotent_with_low_write_amplification(spark, folder):
    def make_counts_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "IF(id = 0, NULL, md5(string(id))) AS key", "1L AS n"
        )

    table = KeyedTable(folder, ["key"])
    table.merge(make_counts_df(200_000), sum_columns(), 0)
    size_before = folder.size()
    for _ in range(2):
        table.merge(make_counts_df(1000), sum_columns(), 1)
    assert folder.size() - size_before < 0.01 * size_before
    assert_rows_equal(table.read().groupBy("n").count(), [(1, 199_000), (2, 1000)])


def test_merge_compacts_change_parts_at_count_and_size_thresholds(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_PARTS", 2)
    table = KeyedTable(folder, ["key"])
    part_counts = []
    for batch_id, num_rows in enumerate([5000, 1, 1, 1, 5000, 1]):
        table.merge(
            spark.range(num_rows).selectExpr("md5(string(id)) AS key", "1L AS n"),
            sum_columns(twice="2 * n"),
            batch_id,
        )
        part_counts.append(len(table.parts()))
    assert part_counts == [1, 2, 3, 2, 3, 1]
    assert_rows_equal(
        table.read().groupBy("n", "twice").count(), [(2, 4, 4999), (6, 12, 1)]
    )


def test_compaction_preserves_rows_and_batch_ids_and_supersedes_old_dirs(
    folder, counts
):
    table = AppendTable(folder)
    for batch_id in range(9):
        table.append(counts(("a", batch_id)).coalesce(1), batch_id)
    with stopped_at("revision=1"):
        table.compact()
    assert len(table.read().inputFiles()) == 9
    table.compact()
    table.compact()
    assert (
        table.generation(),
        len(table.read().inputFiles()),
        len(table.superseded()),
    ) == (1, 1, 9)
    for batch_id in range(9, 12):
        table.append(
            counts(("a", batch_id)).coalesce(1).withColumn("extra", F.lit("x")),
            batch_id,
        )
    assert (
        table.spark.read.schema(table.schema()).parquet(table.pattern()).count() == 12
    )
    table.compact(file_bytes=500)
    assert [(revision.first, revision.last) for revision in table.revisions()] == [
        (0, 8),
        (9, 11),
    ]
    expected = [("a", 7, None, 7), ("a", 8, None, 8), ("a", 9, "x", 9)]
    assert_rows_equal(table.read(batches=range(7, 10), numbered=True), expected)


def test_materialize_writes_to_checkpoint_dir(spark, counts):
    materialized_df = materialize(counts(("a", 1)), "test")
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cloned_session_inherits_config_without_modifying_original(spark):
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert cloned_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (cloned_session, spark)
    ] == ["3", "8"]
