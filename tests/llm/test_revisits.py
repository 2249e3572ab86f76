"""Tests for reading WARC records and resolving revisits. All records are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from bindery.llm.revisits import canonicalize_url, resolve_revisits
from bindery.llm.warc import parse_records, read_archives
from bindery.sources.tables import create_inline_table
from tests.support import sort_rows, rows

PAGE_URL = "http://example.org/a"


def make_warc_record(
    record_id, timestamp, status, headers=(), body=b"", url=PAGE_URL, fields=()
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
        if status
        else b""
    )
    revisit_fields = ["WARC-Type: revisit", "WARC-Profile: x/server-not-modified"]
    type_fields = revisit_fields if status in (304, None) else ["WARC-Type: response"]
    date = (
        "never"
        if timestamp is None
        else f"{datetime.fromtimestamp(timestamp, UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_header = [
        "WARC/1.1",
        *type_fields,
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *fields,
    ]
    return (
        "\r\n".join([*warc_header, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_records(
        create_inline_table(
            spark, [(record,) for record in records], "record binary"
        ).repartition(3)
    )
    return resolve_revisits(
        parsed_df.withColumns(
            {name: lit(0) for name in ("capture", "moment", "outcome")}
        )
    )


def test_plain_and_gzipped_archives_read_back_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n" + b"\xff" * 3_000_000
    records = [
        make_warc_record("a", 0, 200, ["ETag: é", "X-Long: one", "\ttwo"], body),
        make_warc_record("b", 5, None),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = rows(
        parse_records(read_archives(spark, str(tmp_path))),
        "record_id",
        "type",
        "status",
        "headers",
        "payload",
    )
    response = ("a", "response", 200, [("etag", "é"), ("x-long", "one two")], body)
    assert actual == [response] * 2 + [("b", "revisit", None, None, b"")] * 2


def test_truncated_archive_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("a", 0, 200, body=b"0123456789")[:-9]
    )
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        read_archives(spark, str(tmp_path)).collect()


def test_urls_are_canonicalized(spark):
    cases = {
        "HTTP://guest@Example.ORG:80?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        "https://example.org:443/A/?": "https://example.org/A/",
        "https://example.org:80/a?q=why?": "https://example.org:80/a?q=why?",
        "http://example.org:/%7Eann/caf%c3%a9%2fx?%62=%3d&a=100%": "http://example.org/~ann/caf%C3%A9%2Fx?a=100%&b=%3D",
        "http://example.org/%2541%zz": "http://example.org/%2541%zz",
        "http://example.org/a/b/./../c/%2E%2e/d?to=/../x": "http://example.org/a/d?to=/../x",
        "http://example.org/../a//b/..": "http://example.org/a//",
        "http://example.org/.well-known/..x/.": "http://example.org/.well-known/..x/",
        " http://example.org/two words?q=a b ": "http://example.org/two%20words?q=a%20b",
        "example.org/a": None,
        None: None,
    }
    urls_df = create_inline_table(spark, [(url,) for url in cases], "url string")
    assert (
        dict(rows(urls_df.withColumn("canonical", canonicalize_url(col("url")))))
        == cases
    )


def test_revisits_are_validated_against_latest_prior_response(spark):
    validator_headers = ['ETag: "2"', "Last-Modified: then"]
    bare_url = "http://example.org/bare"
    v2_record = make_warc_record(
        "v2", 9000, 200, validator_headers, b"new", fields=["WARC-Payload-Digest: d"]
    )
    records = [
        make_warc_record("v1", 100, 200, ['ETag: "1"'], b"old"),
        v2_record,
        v2_record,
    ]
    records += [
        make_warc_record("error", 9001, 500, validator_headers),
        make_warc_record(
            "cut", 9002, 200, validator_headers, fields=["WARC-Truncated: length"]
        ),
    ]
    records += [
        make_warc_record("bare-a", 0, 200, body=b"a", url=bare_url),
        make_warc_record("bare-b", 0, 200, body=b"", url=bare_url),
        None,
        b"",
        b"junk",
    ]
    expected = {
        make_warc_record("early", 50, 304, ['ETag: "1"']): (
            "early",
            None,
            "no_original",
            None,
        ),
        make_warc_record("tie", 9000, 304, ['ETag: "1"']): (
            "tie",
            "v1",
            "resolved",
            b"old",
        ),
        make_warc_record(
            "weak", 10**6, 304, ['etag: W/"2"'], url="<HTTP://EXAMPLE.org/a#>"
        ): ("weak", "v2", "resolved", b"new"),
        make_warc_record("stale", 9500, 304, ['ETag: "1"', "Last-Modified: then"]): (
            "stale",
            "v2",
            "mismatch",
            None,
        ),
        make_warc_record("by-date", 9500, 304, ["Last-Modified: then"]): (
            "by-date",
            "v2",
            "resolved",
            b"new",
        ),
        make_warc_record(
            "digest", 9500, 304, validator_headers, fields=["WARC-Payload-Digest: e"]
        ): ("digest", "v2", "mismatch", None),
        make_warc_record("silent", 9500, None): ("silent", "v2", "unvalidated", None),
        make_warc_record("both-bare", 1, None, url=bare_url): (
            "both-bare",
            "bare-b",
            "resolved",
            b"",
        ),
        make_warc_record("undated", None, 304, validator_headers): (
            "undated",
            None,
            "no_original",
            None,
        ),
        make_warc_record("nowhere", 9500, 304, validator_headers, url=""): (
            "nowhere",
            None,
            "no_original",
            None,
        ),
    }
    resolved_df = parse_and_resolve_revisits(spark, [*records, *expected, *expected])
    assert rows(
        resolved_df, "record_id", "original_record_id", "outcome", "payload"
    ) == sort_rows([*expected.values()] * 2)


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "ETag: x",
        "Content-Type: text/html",
        "Content-Length: 2",
        "Vary: a",
        "Vary: b",
        "Server: s",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "ETag: x",
        "Content-Type: text/plain",
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3",
    ]
    (merged_headers,) = (
        parse_and_resolve_revisits(
            spark,
            [
                make_warc_record("a", 0, 200, original_headers, b"hi"),
                make_warc_record("b", 1, 304, revisit_headers),
            ],
        )
        .select("headers")
        .first()
    )
    assert merged_headers == [
        ("content-type", "text/html"),
        ("content-length", "2"),
        ("server", "s"),
        ("etag", "x"),
        ("vary", "c"),
        ("age", "3"),
    ]


def test_resolution_matches_brute_force_on_skewed_urls(spark, as_if_large):
    rng = random.Random(0)
    visits = [
        (
            rng.randrange(0, 40_000, 100),
            f"r{n}",
            rng.choice([200] + [304] * 9),
            f"{PAGE_URL}{rng.choice('0001234')}",
        )
        for n in range(900)
    ]
    resolved_df = parse_and_resolve_revisits(
        spark,
        [
            make_warc_record(record_id, timestamp, status, url=url)
            for timestamp, record_id, status, url in visits
        ],
    )
    responses = sorted(visit for visit in visits if visit[2] == 200)
    assert dict(rows(resolved_df, "record_id", "original_record_id")) == {
        record_id: next(
            (
                response[1]
                for response in reversed(responses)
                if response[3] == url and response[0] < timestamp
            ),
            None,
        )
        for timestamp, record_id, status, url in visits
        if status == 304
    }


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []).isEmpty()
