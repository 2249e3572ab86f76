"""Read CSV deliveries as unvalidated strings in file order, and export table-based deliveries to CSV.

A delivery is a single file or a folder of files, each starting with a header. A file may also be split into
Spark part files: a ``source_file=NAME`` folder in which every part repeats the header and path order matches
record order.

Each file is read in input splits, using the line separator detected from its header. The first pass counts
the lines in each split and checks that each line is a complete record; the second numbers and parses them
without a shuffle. Only files that fail the check are shuffled, to merge their multiline records. Any record
that is still malformed after merging fails the load.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    row_number,
    rtrim,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from bindery.operators.joins import broadcast_if_small, lookup_join
from bindery.schemas import Feed
from bindery.session import session_settings, get_shuffle_partitions
from bindery.sources.csv_records import NULL_FIELD, CsvDialect
from bindery.sources.files import read_first_bytes
from bindery.sources.scratch import checkpoint, write_table
from bindery.sources.tables import create_inline_table, union_all

RECORDS_PER_PART = 50_000
_LF, _CRLF = "\n", "\r\n"
_HEADER_BYTES = 4096
_SPLIT_KEY = ["file_path", "file_block_start"]


class MalformedDeliveryError(ValueError):
    """Raised when a delivery cannot be parsed unambiguously."""


def read_delivery(
    spark: SparkSession,
    feed: Feed,
    location: str | list[str],
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read a delivery's records with their ``source_file``, per-file ``record_no`` and overall ``position``.

    Empty lines are skipped. If the executor count can change, read and materialize the result within
    ``fixed_splits``.
    """
    files = [
        unquote(uri)
        for uri in spark.read.text(location, recursiveFileLookup=True).inputFiles()
    ]
    records = _read_line_records(spark, files)
    splits = _count_lines_per_split(records, dialect.is_whole(col("text")))
    if multiline_files := {
        split.file_path
        for split in splits.filter("NOT regular").select("file_path").collect()
    }:
        merged_records = write_table(
            _merge_multiline_records(
                _read_lines(spark, list(map(unquote, multiline_files)), _LF), dialect
            ),
            "rejoined_records",
        )
        is_line_delimited = ~col("file_path").isin(*multiline_files)
        records = records.filter(is_line_delimited).unionByName(merged_records)
        splits = splits.filter(is_line_delimited).unionByName(
            _count_lines_per_split(merged_records)
        )

    numbered_records = _add_record_numbers(records, splits, header_lines=1)
    # Expand the struct with a generator so each record is parsed once rather than once per field.
    raw_fields = inline(array(dialect.fields(col("text"), feed)))
    parsed_records = numbered_records.select(
        "position", "source_file", "record_no", raw_fields
    )
    *leading_columns, last_column = map(col, feed.raw_columns)
    fields = zip(feed.raw_columns, [*leading_columns, rtrim(last_column, lit("\r"))])
    return parsed_records.withColumns(
        {name: when(~text.isin("", NULL_FIELD), text) for name, text in fields}
    )


def fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Pin input split boundaries across scans. By default, they depend on the cores available at scan time."""
    config_key = "spark.sql.files.minPartitionNum"
    min_partitions = (
        spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
    )
    return session_settings(spark, {config_key: str(min_partitions)})


def escape_glob_paths(files: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]


def source_file(path_column: str) -> Column:
    """Extract the source file name from the path of a delivered file or one of its parts."""
    path = _decode_path(col(path_column))
    partition_value = regexp_extract(
        path, r"/source_file=([^/]+)/(part=[0-9]+/)?[^/]+\z", 1
    )
    return (
        when(partition_value != "", _decode_path(partition_value))
        .otherwise(substring_index(path, "/", -1))
        .alias("source_file")
    )


def unpack_delivery(
    records: DataFrame, folder: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Write one feed's ``feed_record`` rows as CSV files in a new folder."""
    write_parts(split_into_parts(records, records_per_part), folder)


def split_into_parts(
    records: DataFrame, records_per_part: int = RECORDS_PER_PART, min_parts: int = 1
) -> DataFrame:
    """Assign each record to a ``part`` of its file and replicate the header to every part.

    Parts are equal-width ranges of record ids, so no task has to read or write an entire large file. They exceed
    ``records_per_part`` once a file's part count reaches the session's number of shuffle partitions.
    """
    target_parts = least(
        ceil(count("*") / records_per_part),
        lit(get_shuffle_partitions(records.sparkSession)),
    )
    file_stats = records.groupBy("source_file").agg(
        F.min("record_id").alias("header_id"),
        (F.max("record_id").cast("double") - F.min("record_id") + 1).alias("id_span"),
        greatest(target_parts, lit(min_parts)).alias("parts"),
    )
    last_part = col("parts") - 1
    relative_position = (col("record_id").cast("double") - col("header_id")) / col(
        "id_span"
    )
    record_part = array(least(floor(relative_position * col("parts")), last_part))
    part_ids = when(
        col("record_id") == col("header_id"), F.sequence(lit(0), last_part)
    ).otherwise(record_part)
    records_with_stats = lookup_join(
        records, checkpoint(file_stats), "source_file", spread_by="record_id"
    )
    return records_with_stats.select(
        "source_file", explode(part_ids).alias("part"), "record_id", "record_text"
    )


def write_parts(parts: DataFrame, folder: str) -> None:
    """Write all or a subset of the parts from ``split_into_parts`` to a new folder."""
    (
        parts.withColumn("part", lpad(col("part").cast("string"), 10, "0"))
        .repartition("source_file", "part")
        .sortWithinPartitions("source_file", "part", "record_id")
        .select("source_file", "part", "record_text")
        .write.partitionBy("source_file", "part")
        .option("maxRecordsPerFile", 0)
        .text(folder, lineSep=_CRLF)
    )


def _read_lines(spark: SparkSession, files: Sequence[str], line_sep: str) -> DataFrame:
    lines = spark.read.text(
        escape_glob_paths(files), lineSep=line_sep, recursiveFileLookup=True
    )
    split_columns = [
        col(f"_metadata.{name}").alias(name, metadata={}) for name in _SPLIT_KEY
    ]
    return lines.select(*split_columns, col("value").alias("text"))


def _read_line_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read each non-empty line as ``text``, with its split key and a ``sequence`` that increments within the split."""
    files_by_line_sep: dict[str, list[str]] = {}
    for file, first_bytes in zip(files, read_first_bytes(spark, files, _HEADER_BYTES)):
        header, newline, _ = first_bytes.partition(b"\n")
        if not newline and b"\r" in header.rstrip():
            raise MalformedDeliveryError(
                f"The lines of {file} end in neither LF nor CRLF"
            )
        files_by_line_sep.setdefault(
            _CRLF if header.endswith(b"\r") else _LF, []
        ).append(file)
    text_exprs = {_CRLF: col("text"), _LF: _strip_trailing_cr(col("text"))}
    scans = [
        _read_lines(spark, paths, sep).withColumn("text", text_exprs[sep])
        for sep, paths in files_by_line_sep.items()
    ]
    lines = union_all(
        scans
        or [
            create_inline_table(
                spark, [], "file_path string, file_block_start bigint, text string"
            )
        ]
    )
    return lines.filter(col("text") != "").withColumn(
        "sequence", monotonically_increasing_id()
    )


def _count_lines_per_split(
    lines: DataFrame, is_complete_record: Column | None = None
) -> DataFrame:
    """Compute each split's line count (``size``), ``first_sequence`` and whether all lines pass (``regular``)."""
    all_complete = bool_and(
        lit(True) if is_complete_record is None else is_complete_record
    ).alias("regular")
    split_aggs = [count("*").alias("size"), F.min("sequence").alias("first_sequence")]
    return checkpoint(lines.groupBy(*_SPLIT_KEY).agg(*split_aggs, all_complete))


def _add_record_numbers(
    lines: DataFrame, splits: DataFrame, header_lines: int
) -> DataFrame:
    """Drop header lines and add ``source_file``, ``record_no`` and ``position``. Only split metadata is sorted."""
    split_window = Window.orderBy("source_file", *_SPLIT_KEY)
    is_first_split = ~lag("file_path").over(split_window).eqNullSafe(col("file_path"))
    record_count = col("size") - col("skipped")
    offsets = splits.select("*", source_file("file_path")).withColumn(
        "skipped", is_first_split.cast("int") * header_lines
    )
    offsets = offsets.withColumns(
        {
            "before_in_delivery": F.sum(record_count).over(split_window) - record_count,
            "before_in_file": F.sum(record_count).over(
                split_window.partitionBy("source_file")
            )
            - record_count,
        }
    )
    line_no = col("sequence") - col("first_sequence") + 1
    split_changed_error = raise_error("The splits of a file changed during its load")
    validated_line_no = when(line_no.between(1, col("size")), line_no).otherwise(
        split_changed_error
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(offsets), _SPLIT_KEY, "left"
    ).withColumn("in_split", validated_line_no - col("skipped"))
    return lines_with_offsets.filter("in_split > 0").select(
        *_SPLIT_KEY,
        "text",
        "source_file",
        (col("before_in_file") + col("in_split")).alias("record_no"),
        (col("before_in_delivery") + col("in_split")).alias("position"),
    )


def _merge_multiline_records(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Merge each multiline record into one row, returning the same schema as ``_read_line_records``."""
    lines = lines.withColumn("sequence", monotonically_increasing_id())
    lines = _add_record_numbers(
        lines, _count_lines_per_split(lines), header_lines=0
    ).withColumnRenamed("record_no", "line")
    spans = checkpoint(_find_multiline_spans(lines, dialect))
    if unclosed := spans.filter(col("last").isNull()).first():
        raise MalformedDeliveryError(
            f"The quote in line {unclosed['first']} of {unclosed.source_file} never closes"
        )

    span_lines = spans.select(
        "source_file", "first", explode(F.sequence("first", "last")).alias("line")
    )
    merged_text = _strip_trailing_cr(
        array_join(sort_array(collect_list(struct("line", "text")))["text"], _LF)
    )
    records = checkpoint(
        lines.join(span_lines, ["source_file", "line"], "left")
        .groupBy("source_file", coalesce("first", "line").alias("first"))
        .agg(F.min(struct(*_SPLIT_KEY)).alias("split"), merged_text.alias("text"))
        .filter(col("text") != "")
        .select("source_file", "first", "split.*", "text")
    )
    if malformed := records.filter(~dialect.is_whole(col("text"))).drop("text").first():
        raise MalformedDeliveryError(
            f"The record in line {malformed['first']} of {malformed.source_file} is wrongly quoted"
        )
    sequence = (
        row_number()
        .over(Window.partitionBy(*_SPLIT_KEY).orderBy("first"))
        .cast("bigint")
    )
    return records.select(*_SPLIT_KEY, "text", sequence.alias("sequence"))


def _find_multiline_spans(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record.

    Only lines that could open or close a quoted field are considered. A line that can only open or only close
    one sets the quote state; a line that can do both toggles it.
    """
    opens = col("opens")
    closes = col("closes")
    file_window = Window.partitionBy("file_path").orderBy("line")
    quote_flags = {
        "opens": dialect.leaves_quote_open(col("text")),
        "closes": dialect.closes_quote(col("text")),
    }
    toggle_parity = count_if(opens & closes).over(file_window) % 2 == 1
    base_state = last(
        when(opens != closes, opens != col("flipped")), ignorenulls=True
    ).over(file_window)
    return (
        lines.withColumns(quote_flags)
        .filter(opens | closes)
        .withColumn("flipped", toggle_parity)
        .withColumn("is_open", coalesce(base_state, lit(False)) != col("flipped"))
        .withColumn("was_open", lag("is_open", default=False).over(file_window))
        .filter("is_open <> was_open")
        .select(
            "source_file",
            "is_open",
            col("line").alias("first"),
            lead("line").over(file_window).alias("last"),
        )
        .filter("is_open")
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _decode_path(path: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
