"""Tests for reading landing files. All file contents are synthetic, and some are intentionally malformed."""

import csv
import io
from random import Random

import pytest

from quayside.session import clone_session
from quayside.sources.folders import Folder
from quayside.sources.landing import audit_field_counts, load_files
from quayside.sources.provenance import SOURCE_METADATA
from quayside.sources.tables import VersionedTable
from tests.support import assert_rows_equal

FILE_NAME = f"{SOURCE_METADATA}.file_name"


def random_csv(rng: Random, num_records: int) -> str:
    line_endings = rng.choice([["\n"], ["\r\n"], ["\n", "\r\n"]])
    tokens = ["a", "é", " ", "\t", ",", '"', "\\", "#", "\0", "\U0001f620"]
    tokens += rng.choice([[], ["\n", "\r\n"], ["\n", "\r\n", "\r"]])

    def format_record(values) -> str:
        fields = (
            (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set(',"\r\n') or rng.random() < 0.2
                else value
            )
            for value in values
        )
        return ",".join(fields) + rng.choice(line_endings) * rng.choice([1, 1, 1, 2])

    def generate_value() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    header = rng.sample(["a", "b", "c", "d"], rng.randint(1, 4))
    field_counts = rng.choices([len(header), len(header), 1, 5], k=num_records)
    text = (
        rng.choice(["", "", "\ufeff", "\n", "\r\n"])
        + format_record(header)
        + "".join(
            format_record([generate_value() for _ in range(n)]) for n in field_counts
        )
    )
    return text.rstrip("\r\n") if rng.random() < 0.3 else text


@pytest.fixture
def random_files(tmp_path) -> dict[str, list[list[str]]]:
    """Write random CSV files and return their records by file name, as parsed by Python's ``csv.reader``."""
    rng, records_by_file = Random(11), {}
    for index in range(400):
        text = random_csv(rng, rng.randrange(6))
        (tmp_path / f"feed_{index}.csv").write_bytes(text.encode())
        reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        records_by_file[f"feed_{index}.csv"] = [fields for fields in reader if fields]
    return records_by_file


def test_large_file_with_single_line_records_is_split_across_partitions(
    spark, tmp_path
):
    (tmp_path / "feed.csv").write_text(
        "b,a\n" + "".join(f'"{n},",{n}\n' for n in range(5000)) + "b,a\n"
    )
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": 10_000}
    )
    df = load_files(
        Folder(small_split_session, str(tmp_path)), "feed", one_line_records=True
    ).select("a", "b")
    assert df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_rows_equal(df, [*((str(n), f"{n},") for n in range(5000)), ("a", "b")])


def test_parsing_is_independent_of_split_size(spark, tmp_path):
    values = [
        'a 5" screen' if index in (100, 990) else f"plain {index}"
        for index in range(1000)
    ]
    long_value = "longer than a split\n\n" * 900
    (tmp_path / "feed.csv").write_text(
        "a,b\n" + "".join(f"{value},x\n" for value in values) + f'"{long_value}",x'
    )
    for split_bytes in (4000, 2**27):
        session = clone_session(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        )
        assert_rows_equal(
            load_files(Folder(session, str(tmp_path)), "feed").select("a"),
            zip([*values, long_value]),
        )


def test_handles_edge_case_column_and_file_names(folder, tmp_path):
    (tmp_path / "feed [1] 50%+é.csv").write_text(
        'id,ID,,a.b,"two\nlines",_metadata\n1,2,3,4,5,6\n'
    )
    df = load_files(folder, "feed")
    assert df.drop(SOURCE_METADATA).columns == [
        "id",
        "ID_2",
        "_2",
        "a.b",
        "two\nlines",
        "_metadata_2",
    ]
    assert_rows_equal(
        df.select("*", FILE_NAME).drop(SOURCE_METADATA),
        [(*"123456", "feed [1] 50%+é.csv")],
    )


def test_oversized_header_raises_error_with_file_name(folder, tmp_path):
    (tmp_path / "feed_blob.csv").write_text("x," * 60_000)
    with pytest.raises(Exception, match="too long to be a header: .*feed_blob.csv"):
        load_files(folder, "feed")


def test_selects_reader_by_file_extension(folder, tmp_path):
    (tmp_path / "sellers_1.CSV").write_text("zip,id\n01409,a\n")
    (tmp_path / "sellers_2.Json").write_text(
        '[\n{"id": "b", "zip": ""},\n{"id": "\\u00e9"}\n]'
    )
    (tmp_path / "sellers_3.json").write_text("[]")
    (tmp_path / "sellers_4.txt").write_text("id\nstray\n")
    (tmp_path / "old_sellers.csv").write_text("id\nstray\n")
    expected = [
        ("a", "01409", "sellers_1.CSV"),
        ("b", "", "sellers_2.Json"),
        ("é", None, "sellers_2.Json"),
    ]
    for columns in (None, ["id", "zip"]):
        assert_rows_equal(
            load_files(folder, "sellers", columns=columns).select(
                "id", "zip", FILE_NAME
            ),
            expected,
        )
    with pytest.raises(ValueError, match=r"Cannot load \.txt"):
        load_files(folder, "sellers", ["csv", "txt"])


def test_field_count_mismatches_are_counted_and_quarantined(spark, folder, tmp_path):
    (tmp_path / "a_1.csv").write_text('x,y\n"1\n,",\n\n1\n,\n1,2,\n1\n')
    (tmp_path / "a 2.csv").write_text("")
    (tmp_path / "b_1.csv").write_text("x,y,z\r\n")
    (tmp_path / "c_1.csv").write_text("x\n1,2\n")
    quarantine = VersionedTable.scratch(spark, "test")
    assert_rows_equal(
        audit_field_counts(folder, ["a", "b"], quarantine),
        [
            ("a_1.csv", 2, 5, 2, 1, 2),
            ("a 2.csv", 0, 0, 0, 0, None),
            ("b_1.csv", 3, 0, 0, 0, None),
        ],
    )
    assert_rows_equal(
        quarantine.read(),
        [("a_1.csv", 2, ["1"]), ("a_1.csv", 2, ["1"]), ("a_1.csv", 2, ["1", "2", ""])],
    )
    assert audit_field_counts(folder, ["none"], quarantine).isEmpty()
