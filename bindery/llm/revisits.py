"""Resolve "304 Not Modified" revisits in a crawl to their original content.

An as-of join matches each revisit to the latest earlier full response for the same canonical URL. If the
cache validators match, the revisit inherits that response's payload and its headers, updated per RFC 9111.
The as-of join uses only narrow rows and partitions each URL's history by hour, so a frequently crawled
URL is spread over many tasks. Payloads are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    btrim,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unix_seconds,
    upper,
    when,
    xxhash64,
)

from bindery.llm.documents import evaluate_once
from bindery.llm.warc import get_header
from bindery.operators.joins import HotKeys
from bindery.sources.scratch import Scratch

# Connection-specific headers, which are never stored (RFC 9110, section 7.6.1; RFC 9111, section 3.1).
HOP_BY_HOP_HEADERS = "connection keep-alive proxy-authenticate proxy-authorization proxy-connection te upgrade".split()
# Headers needed to interpret the stored payload. A response without a body must not overwrite them.
PAYLOAD_HEADERS = "content-encoding content-length content-md5 content-range content-type transfer-encoding".split()
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid)(=|$)"
# Capture groups: scheme, host with port, path and query.
_URL_PATTERN = (
    r"^\s*([A-Za-z][\w+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#\s]*)\??([^#\s]*)"
)
# Characters that are equivalent to their percent-encoded form (RFC 3986, section 2.3).
_UNRESERVED_CHAR_PATTERN = r"[A-Za-z0-9._~-]"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host and sorts the query parameters. Credentials, a default port, tracking
    parameters and the fragment are dropped, and an empty path becomes a slash. Percent-encoding and the
    segments ``.`` and ``..`` are normalised per RFC 3986, section 6.2.2, and embedded spaces are escaped.
    """

    def build_canonical_url(encoded_url: Column) -> Column:
        scheme, host, path, query = (
            regexp_extract(encoded_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        origin = regexp_replace(
            lower(concat(scheme, host)),
            r"^(http://.*):80$|^(https://.*):443$|:$",
            "$1$2",
        )
        parameters = sort_array(
            F.filter(
                split(query, "&"),
                lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
            )
        )
        path_and_query = concat(
            evaluate_once(path, _remove_dot_segments),
            lit("?"),
            array_join(parameters, "&"),
        )
        return when(
            scheme != "",
            concat(origin, regexp_replace(path_and_query, r"^([^?]*)\?$", "$1")),
        )

    return evaluate_once(
        _normalize_percent_encoding(
            replace(btrim(url, lit(" \t\r\n")), lit(" "), lit("%20"))
        ),
        build_canonical_url,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_records``.

    Each row has the ``record_id``, canonical ``url`` and ``date``; the ``original_record_id`` and ``original_date``
    of the latest untruncated 200 response strictly before it (ties are broken by highest record id); and
    an ``outcome``. Only ``resolved`` revisits have merged ``headers`` and a ``payload``. The other outcomes are:

    * ``no_original``: there is no such response, or the revisit has no usable URL or date;
    * ``mismatch``: the payload digests or the ETags differ (falling back to the modification dates if ETags
      cannot be compared), meaning the crawl missed a newer version;
    * ``unvalidated``: only one of the two records has validators, or they have no validator type in common.

    Duplicate responses count once, while duplicate revisits produce duplicate rows.
    """
    fields = col("fields")
    is_full_response = (
        (col("type") == "response")
        & (col("status") == 200)
        & get_header(fields, "warc-truncated").isNull()
    )
    is_not_modified = (col("status") == 304) | get_header(
        fields, "warc-profile"
    ).endswith("/server-not-modified")
    is_revisit = col("type").isin("revisit", "response") & is_not_modified
    capture = struct(
        "date", "record_id", xxhash64("url", "fields", "headers", "payload")
    )
    capture = capture.cast(
        "struct<date: timestamp, record_id: string, checksum: bigint>"
    )

    with Scratch(records.sparkSession) as scratch:
        index = records.select(
            struct(canonicalize_url(col("url")).alias("url"), "date").alias("moment"),
            when(is_full_response, capture).alias("capture"),
            when(
                is_revisit,
                struct(
                    "record_id",
                    "headers",
                    _extract_cache_validators().alias("validators"),
                ),
            ).alias("revisit"),
        )
        index = scratch.table(index, "captures")
        revisits = index.filter(col("revisit").isNotNull()).drop("capture")
        revisit_captures = HotKeys.find(revisits, "moment").join(
            revisits, _find_latest_prior_capture(index), "revisit", "left"
        )
        revisit_captures = scratch.result(revisit_captures, "revisits")

    original = struct(
        "headers", "payload", _extract_cache_validators().alias("validators")
    ).alias("original")
    originals = records.select(
        inline(
            when(is_full_response, array(struct(capture.alias("capture"), original)))
        )
    )
    # Deduplicate on the salted join key, which needs no shuffle beyond the join's own.
    hot_keys = HotKeys.find(revisit_captures, "capture")
    originals = hot_keys.replicate(originals).dropDuplicates(hot_keys.join_columns)
    joined = hot_keys.spread(revisit_captures, "revisit").join(
        originals, hot_keys.join_columns, "left"
    )
    is_resolved = col("outcome") == "resolved"
    return joined.withColumn(
        "outcome",
        _classify_revisit(col("revisit.validators"), col("original.validators")),
    ).select(
        "revisit.record_id",
        "moment.*",
        col("capture.record_id").alias("original_record_id"),
        col("capture.date").alias("original_date"),
        "outcome",
        when(
            is_resolved, merge_headers(col("original.headers"), col("revisit.headers"))
        ).alias("headers"),
        when(is_resolved, col("original.payload")).alias("payload"),
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert incoming headers into the stored ones, replacing all values of each updatable header name."""

    def apply_updates(new_headers: Column) -> Column:
        unchanged = F.filter(
            _drop_hop_by_hop_headers(stored),
            lambda header: ~array_contains(new_headers["name"], header["name"]),
        )
        return concat(unchanged, new_headers)

    updates = F.filter(
        _drop_hop_by_hop_headers(incoming),
        lambda header: ~header["name"].isin(PAYLOAD_HEADERS),
    )
    return evaluate_once(coalesce(updates, array()), apply_updates)


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode unreserved characters and uppercase all other escapes. Malformed escapes are left unchanged."""

    def normalize_escape(part: Column) -> Column:
        character = char(conv(substring(part, 2, 2), 16, 10).cast("int"))
        escape = when(character.rlike(_UNRESERVED_CHAR_PATTERN), character).otherwise(
            upper(substring(part, 1, 3))
        )
        return when(
            part.rlike("^%[0-9A-Fa-f]{2}"), concat(escape, substr(part, lit(4)))
        ).otherwise(part)

    return when(
        url.contains("%"),
        array_join(transform(split(url, "(?=%)"), normalize_escape), ""),
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments to an absolute path. A ``..`` at the root is ignored."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    resolved_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return concat(
        lit("/"),
        when(path.contains("/."), resolved_path).otherwise(substr(path, lit(2))),
    )


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    """Drop hop-by-hop headers, including any listed in the ``Connection`` header."""
    connection_options = concat_ws(
        ",", F.filter(headers, lambda header: header["name"] == "connection")["value"]
    )
    return evaluate_once(
        concat(split(lower(connection_options), r"\s*,\s*"), lit(HOP_BY_HOP_HEADERS)),
        lambda excluded_names: F.filter(
            headers, lambda header: ~array_contains(excluded_names, header["name"])
        ),
    )


def _find_latest_prior_capture(index: DataFrame) -> DataFrame:
    """Return the URL's latest earlier ``capture`` for each distinct ``moment`` (URL and date).

    Looks within the same hour first, then falls back to earlier hours.
    """

    def get_previous_capture(partition_cols: list[str], order_col: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("capture").over(preceding_rows)

    events = index.groupBy("moment.url", "moment.date").agg(
        F.max("capture").alias("capture")
    )
    events = events.dropna(subset=["url", "date"]).withColumn(
        "hour", floor(unix_seconds("date") / 3600)
    )
    hourly_captures = events.groupBy("url", "hour").agg(
        F.max("capture").alias("capture")
    )
    prior_captures = hourly_captures.select(
        "url", "hour", get_previous_capture(["url"], "hour").alias("carried")
    )
    latest = coalesce(get_previous_capture(["url", "hour"], "date"), "carried")
    timeline = events.join(prior_captures, ["url", "hour"])
    return timeline.select(
        struct("url", "date").alias("moment"), latest.alias("capture")
    )


def _extract_cache_validators() -> Column:
    """Extract cache validators, stripping the ETag's ``W/`` prefix for weak comparison as in a conditional GET."""
    return struct(
        lower(get_header(col("fields"), "warc-payload-digest")).alias("digest"),
        regexp_replace(get_header(col("headers"), "etag"), "^W/", "").alias("tag"),
        get_header(col("headers"), "last-modified").alias("modified"),
    )


def _classify_revisit(incoming: Column, stored: Column) -> Column:
    same_digest, same_etag, same_date = (
        incoming[field] == stored[field] for field in ("digest", "tag", "modified")
    )
    validators_match = coalesce(same_etag, same_date, same_digest)
    no_http_validators = coalesce(
        incoming["tag"], incoming["modified"], stored["tag"], stored["modified"]
    ).isNull()
    return (
        when(stored.isNull(), "no_original")
        .when(~same_digest | ~validators_match, "mismatch")
        .when(validators_match | no_http_validators, "resolved")
        .otherwise("unvalidated")
    )
