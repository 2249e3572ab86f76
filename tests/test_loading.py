"""Tests for loading CSV deliveries into staging. The edge-case and malformed records are synthetic."""

import csv
import gzip
import hashlib
import random

import pytest
from pyspark.errors import AnalysisException

from bindery.plans.ingest.loader import Delivery, StagingArea
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, FEED_RECORD_SCHEMA
from bindery.session import session_settings
from bindery.sources.csv_feeds import (
    MalformedDeliveryError,
    read_delivery,
    unpack_delivery,
)
from bindery.sources.csv_records import CsvDialect
from bindery.sources.snapshots import open_snapshot
from bindery.sources.tables import create_inline_table
from bindery.streaming.intake import stage_files
from bindery.streaming.sinks import run_available_now
from tests.support import row_traffic, rows

HEADER = "title,description,author,publisher,genre,published_year"
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "5000",
    "spark.sql.files.openCostInBytes": "0",
}


def write_csv(path, lines, line_end="\r\n"):
    path.write_bytes("".join(line + line_end for line in [HEADER, *lines]).encode())
    return str(path)


def read_fields(spark, path, dialect=CsvDialect()):
    records = read_delivery(spark, AMAZON_BOOKS, path, dialect)
    return [row[1:] for row in rows(records, "position", *AMAZON_BOOKS.raw_columns)]


def quote_csv_field(value, rng):
    """Quote a CSV field, randomly doubling or backslash-escaping each embedded quote."""
    escapes = {'"': ['""', '\\"'], "\\": ["\\\\"]}
    return '"' + "".join(rng.choice(escapes.get(char, char)) for char in value) + '"'


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_fields_are_mapped_by_position_without_validation(spark, tmp_path, line_end):
    lines = [
        " a ,b",
        "1,2,3,4,5,6,surplus",
        '\\N,"",,#x,"y,z","1999\r\r"',
        ',,,,,"\r"',
        "a,,,,,\\N\r",
    ]
    assert read_fields(spark, write_csv(tmp_path / "books.csv", lines, line_end)) == [
        (" a ", "b", None, None, None, None),
        ("1", "2", "3", "4", "5", "6"),
        (None, None, None, "#x", "y,z", "1999"),
        (None,) * 6,
        ("a", None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "pieces, line_end",
    [
        (["\n", "\r."], "\r\n"),
        (["\r\n", "\n", "\r."], "\r\n"),
        (["\r\n", "\n", "\r."], "\n"),
    ],
)
def test_random_quoted_text_round_trips(spark, tmp_path, pieces, line_end):
    rng = random.Random(4)
    alphabet = ['"', "\\", ",", " ", "\t", "é", "📚", "#", *pieces]
    values = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(6))
        for _ in range(1000)
    ]
    lines = [",".join(quote_csv_field(value, rng) for value in row) for row in values]
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert (
            read_fields(spark, write_csv(tmp_path / "books.csv", lines, line_end))
            == values
        )


def test_records_with_mixed_quote_styles_are_parsed_independently(spark, tmp_path):
    lines = [
        r'1,"say \"hi\", ok \\ x",u1',
        '2,"a ""b""",u2',
        '3,"""",u3',
        '4,5" disk,u""4',
    ]
    assert [
        row[1:3] for row in read_fields(spark, write_csv(tmp_path / "books.csv", lines))
    ] == [
        ('say "hi", ok \\ x', "u1"),
        ('a "b"', "u2"),
        ('"', "u3"),
        ('5" disk', 'u""4'),
    ]


def test_dialect_can_treat_backslashes_as_literals(spark, tmp_path):
    path = write_csv(
        tmp_path / "books.csv", [r'"C:\","a\\b ""c"""', '"two\r\nlines\\",x']
    )
    actual = read_fields(spark, path, CsvDialect(escape='"'))
    assert [row[:2] for row in actual] == [
        ("C:\\", r'a\\b "c"'),
        ("two\r\nlines\\", "x"),
    ]


@pytest.mark.parametrize(
    "line, fault", [('b,"open', "never closes"), ('b,"shut"early', "wrongly quoted")]
)
def test_malformed_record_fails_load_and_reports_file_and_line(
    spark, tmp_path, line, fault
):
    staging_area = StagingArea(spark, str(tmp_path / "warehouse"))
    with pytest.raises(
        MalformedDeliveryError, match=f"line 3 of books.csv (is )?{fault}"
    ):
        staging_area.load(
            {
                AMAZON_BOOKS: Delivery(
                    write_csv(tmp_path / "books.csv", ["a", line, *"c" * 100])
                )
            }
        )
    assert rows(staging_area.read().runs, "status") == [("failed",)]


@pytest.fixture
def mixed_files(tmp_path):
    """Return a folder of files with mixed line endings and the expected record count for each file."""
    folder = tmp_path / "landing"
    folder.mkdir()
    write_csv(folder / "crlf.csv", ['"a"'] * 200)
    write_csv(folder / "lf [1]%.csv", ['"b"'] * 100, "\n")
    (folder / "both.csv").write_bytes(f'{HEADER}\r\n"c"\n"c"\r\n\n"c"'.encode())
    (folder / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nd\nd\r\n".encode())
    )
    return str(folder), [
        ("both.csv", "c", 3),
        ("crlf.csv", "a", 200),
        ("lf [1]%.csv", "b", 100),
        ("packed.csv.gz", "d", 2),
    ]


def test_batch_read_handles_line_endings_per_file(spark, mixed_files):
    folder, expected = mixed_files
    assert (
        rows(
            read_delivery(spark, AMAZON_BOOKS, folder)
            .groupBy("source_file", "title_raw")
            .count()
        )
        == expected
    )


def test_streaming_read_handles_line_endings_per_file(spark, mixed_files, tmp_path):
    folder, expected = mixed_files
    run_available_now(
        stage_files(
            spark, AMAZON_BOOKS, folder, str(tmp_path / "tables"), files_per_batch=3
        )
    )
    staged = open_snapshot(spark, tmp_path / "tables").read(AMAZON_BOOKS.staging_table)
    assert rows(staged.groupBy("source_file", "title_raw").count()) == expected


def test_multiline_file_leaves_other_files_split_unshuffled_and_written_once(
    spark, tmp_path
):
    write_csv(tmp_path / "large.csv", ["some title"] * 5000)
    write_csv(tmp_path / "odd.csv", ['"two\r\nlines"'])
    with session_settings(spark, SMALL_SPLITS_CONF), row_traffic(spark) as metrics:
        StagingArea(spark, str(tmp_path / "warehouse")).load(
            {AMAZON_BOOKS: Delivery(f"{tmp_path}/*.csv")}
        )
    assert len(list(tmp_path.rglob("part-*.parquet"))) >= 12
    assert 5001 <= metrics["written"] < 5010 and metrics["shuffled"] < 200


def test_doubled_quotes_are_recognised(spark, tmp_path):
    values = [('The "Long", Hot Year', 'ends in "', "a\\b", '"', "x", "1999")]
    with open(tmp_path / "books.csv", "w", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), *values])
    assert read_fields(spark, file.name) == values


def test_whitespace_only_record_is_preserved(spark, tmp_path):
    lines = ["a", "  ", "b"]
    assert [
        row[0] for row in read_fields(spark, write_csv(tmp_path / "books.csv", lines))
    ] == lines


def test_record_order_is_preserved_across_file_splits(spark, tmp_path):
    sizes = {"a.csv": 300, "b [1]+1%.csv": 2000, "c.csv": 0, "d.csv": 700}
    for name, size in sizes.items():
        write_csv(
            tmp_path / name, [f"{i},{'x' * (i % 40)}" for i in range(1, size + 1)]
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        records = read_delivery(spark, AMAZON_BOOKS, str(tmp_path))
        actual = rows(records, "position", "source_file", "record_no", "title_raw")
    expected = [
        (name, i, str(i)) for name, size in sizes.items() for i in range(1, size + 1)
    ]
    assert actual == [
        (position, *record) for position, record in enumerate(expected, start=1)
    ]


def test_large_delivery_is_unpacked_to_part_files_and_read_as_one_file(spark, tmp_path):
    records = [
        (i**2, "amazon_books", "big=1.csv", str(i) if i else HEADER) for i in range(500)
    ]
    random.Random(0).shuffle(records)
    unpack_delivery(
        create_inline_table(spark, records, FEED_RECORD_SCHEMA),
        str(tmp_path / "out"),
        records_per_part=100,
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) == 5
    actual = rows(
        read_delivery(spark, AMAZON_BOOKS, str(tmp_path / "out")),
        "record_no",
        "source_file",
        "title_raw",
    )
    assert actual == [(i, "big=1.csv", str(i)) for i in range(1, 500)]


def test_each_load_creates_new_run_with_increasing_ids(spark, tmp_path):
    path = write_csv(tmp_path / "books.csv", ["b", "a", "b"])
    delivery = Delivery(
        path, sha256=hashlib.sha256((tmp_path / "books.csv").read_bytes()).hexdigest()
    )
    staging_area = StagingArea(spark, str(tmp_path / "warehouse"))
    assert [
        staging_area.load({AMAZON_BOOKS: delivery})[AMAZON_BOOKS] for _ in range(2)
    ] == [1, 2]

    staging = staging_area.read()
    staged_rows = rows(
        staging.table(AMAZON_BOOKS),
        AMAZON_BOOKS.id_column,
        "ingestion_run_id",
        "title_raw",
    )
    assert [row[1:] for row in staged_rows] == [
        (run_id, title) for run_id in (1, 2) for title in "bab"
    ]
    assert len({row[0] for row in staged_rows}) == 6
    assert (
        rows(staging.runs, "status", "rows_loaded", "source_sha256")
        == [("loaded", 3, delivery.sha256)] * 2
    )
    with pytest.raises(MalformedDeliveryError, match="digest"):
        staging_area.load({AMAZON_BOOKS: Delivery(path, sha256="0" * 64)})


def test_missing_file_fails_only_its_own_run(spark, tmp_path):
    staging_area = StagingArea(spark, str(tmp_path / "warehouse"))
    with pytest.raises(AnalysisException):
        staging_area.load(
            {
                AMAZON_BOOKS: Delivery(f"{tmp_path}/absent"),
                BX_BOOKS: Delivery(write_csv(tmp_path / "b", ["1"])),
            }
        )
    assert rows(staging_area.read().runs, "ingestion_run_id", "status") == [
        (1, "failed"),
        (2, "loaded"),
    ]


def test_malformed_checksum_is_rejected():
    with pytest.raises(ValueError):
        Delivery("books.csv", sha256="abc")
