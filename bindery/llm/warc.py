"""Read and parse WARC records (ISO 28500) into DataFrames."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from bindery.llm.batches import CHUNK_BYTES

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary ``record`` column, one row per record.

    Each task holds one raw file in memory (at most 1 GB by convention) and extracts a few MB at a time.
    A corrupt file fails the job with an error that includes its path.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            try:
                for record in _split_records(content.as_buffer()):
                    records.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes > CHUNK_BYTES:
                        yield pa.record_batch({"record": records})
                        records, buffered_bytes = [], 0
            except (OSError, EOFError, ValueError) as error:
                raise ValueError(f"{file_path} is not a whole WARC file") from error
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(extract_records, "record binary")
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into WARC and HTTP fields.

    Returns ``record_id``, ``type``, ``url``, ``date`` and all WARC ``fields``, plus the ``status``, ``headers``
    and ``payload`` of the embedded HTTP response. Fields and headers are arrays of structs with a lowercase
    ``name`` and a ``value``. If the content block is not an HTTP response, the entire block is the payload.
    Missing or malformed values are null.
    """
    header_text, remainder = _split_head_and_body(col("record"))
    records = raw_df.select(
        _parse_headers(header_text).alias("fields"), remainder.alias("rest")
    )
    content_length = get_header(col("fields"), "content-length").try_cast("int")
    records = records.select(
        "fields", substring("rest", 1, content_length).alias("block")
    )

    header_text, body = _split_head_and_body(col("block"))
    is_http = substring("block", 1, 5) == lit(b"HTTP/")
    return records.select(
        get_header(col("fields"), "warc-record-id").alias("record_id"),
        lower(get_header(col("fields"), "warc-type")).alias("type"),
        btrim(get_header(col("fields"), "warc-target-uri"), lit("<>")).alias("url"),
        get_header(col("fields"), "warc-date").try_cast("timestamp").alias("date"),
        "fields",
        when(
            is_http,
            regexp_extract(header_text, r"^HTTP/\S+ (\d{3})", 1).try_cast("int"),
        ).alias("status"),
        when(is_http, _parse_headers(header_text)).alias("headers"),
        when(is_http, body).otherwise(col("block")).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase ``name``, or null if there is none."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _split_head_and_body(message: Column) -> tuple[Column, Column]:
    """Split a binary message at the first blank line into header text and body bytes."""
    header_text = substring_index(message.cast("string"), _BLANK_LINE, 1)
    return make_valid_utf8(header_text), substr(
        message, octet_length(header_text) + len(_BLANK_LINE) + 1
    )


def _parse_headers(header_text: Column) -> Column:
    """Parse the headers after the start line, unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(lower(name).alias("name"), value.alias("value"))

    unfolded = regexp_replace(header_text, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\r\n([^:\r]+:[^\r]*)"), 1), parse_line
    )


def _split_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        header = bytearray(version_line)
        while (line := stream.readline()).strip():
            header += line
        length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise ValueError("A record lacks its version line or its length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("The last record is cut short")
        yield bytes(header) + b"\r\n" + block
