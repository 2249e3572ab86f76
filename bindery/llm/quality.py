"""Quality filtering using only DataFrame functions: two fixed rules, then robust multivariate outlier detection.

Text statistics vary by language and source, so each cohort gets its own minimum covariance determinant (MCD)
estimate over a vector of these statistics. Documents with a large Mahalanobis distance from it are rejected.
The texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from bindery.llm import robust_covariance
from bindery.llm.documents import (
    WORD,
    evaluate_once,
    row_key,
    text_or_empty,
    drop_rows_by_key,
    split_words,
)
from bindery.operators.joins import lookup_join
from bindery.sources.scratch import Scratch

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
# The fraction of a normally distributed cohort that would be rejected.
FALSE_POSITIVE_RATE = 1e-6
MIN_COHORT_SIZE = 50

# Feature expressions, each with the minimum scale assumed within a cohort. Most features are zero for
# typical prose, so without this floor a single stray symbol would make a document an outlier. The
# constants in the denominators smooth out noise in short texts.
FEATURES = (
    ("ln(word_chars / n_words)", 0.08),
    ("ln(1 + n_symbols / (n_words + 10))", 0.03),
    ("ln(n_distinct_words) / ln(n_words)", 0.025),
    ("n_dup_lines / (n_lines + 2)", 0.12),
    ("n_repeat_words / n_words", 0.10),
)


def evaluate_quality(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``compute_text_statistics`` columns, robust ``distance`` and ``kept`` flag.

    Documents that fail the fixed rules, including null and empty ones, are rejected, have a null distance and are
    excluded from fitting. The rest are compared with their ``lang`` and ``source`` cohort, treating null as a
    regular value. Cohorts smaller than ``min_cohort_size`` fall back to the whole language. If that is also too
    small, they fall back to all documents that pass the fixed rules, with no minimum size.
    Duplicate rows count once per occurrence.
    """
    return (
        _compute_quality_results(docs, false_positive_rate, min_cohort_size)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``evaluate_quality``, preserving all columns."""
    return drop_rows_by_key(
        docs,
        _compute_quality_results(docs, FALSE_POSITIVE_RATE, MIN_COHORT_SIZE).filter(
            "NOT kept"
        ),
        "lang",
        "source",
    )


def compute_text_statistics(docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Return ``passthrough_columns``, each text's statistics, and whether it fails a fixed rule (``base_failed``)."""
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = docs.select(
        struct(*passthrough_columns).alias("carried"),
        split_words(text).alias("words"),
        lines.alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
    }
    stats = tokenized.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _compute_quality_results(
    docs: DataFrame, false_positive_rate: float, min_cohort_size: int
) -> DataFrame:
    n_features = len(FEATURES)
    feature_vector = when(
        ~col("base_failed"),
        array([expr(feature) / min_scale for feature, min_scale in FEATURES]),
    )
    with Scratch(docs.sparkSession) as scratch:
        origin = struct(
            col("lang").cast("string").alias("lang"),
            col("source").cast("string").alias("source"),
        )
        stats = scratch.table(
            compute_text_statistics(
                docs, row_key("lang", "source"), origin.alias("origin")
            ),
            "statistics",
        )
        cohorts = scratch.table(
            _assign_cohorts(stats.filter("NOT base_failed"), min_cohort_size), "cohorts"
        )
        with_cohorts = lookup_join(
            stats, cohorts, "origin", spread_by="key", how="left"
        ).withColumn("point", feature_vector)

        members = with_cohorts.filter("NOT base_failed").select(
            "key", "point", explode("member_of").alias("cohort")
        )
        estimates = robust_covariance.fit(members, n_features, scratch)
        with_estimates = lookup_join(
            with_cohorts, estimates, "cohort", spread_by="key", how="left"
        )

        max_distance = (
            robust_covariance.chi_squared_quantile(1 - false_positive_rate, n_features)
            ** 0.5
        )
        distance = sqrt(
            robust_covariance.squared_mahalanobis_distance(n_features)
        ).alias("distance")
        passes_checks = ~col("base_failed") & (col("distance") <= max_distance)
        results = with_estimates.select(
            *stats.drop("origin").columns, distance
        ).withColumn("kept", passes_checks)
        return scratch.result(results, "quality")


def _assign_cohorts(eligible_docs: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each ``origin`` to the ``cohort`` it is scored against and the cohorts it contributes to (``member_of``)."""
    null_string = lit(None).cast("string")
    source_cohort = col("origin").withField("level", lit("source"))
    language_cohort = source_cohort.withField("source", null_string).withField(
        "level", lit("language")
    )
    corpus_cohort = language_cohort.withField("lang", null_string).withField(
        "level", lit("corpus")
    )
    origins = (
        eligible_docs.groupBy("origin")
        .agg(F.count("*").alias("size"))
        .withColumn("language", language_cohort)
    )
    needs_corpus_fallback = F.sum("size") < min_cohort_size
    needs_language_fallback = (F.min("size") < min_cohort_size) & ~needs_corpus_fallback
    languages = origins.groupBy("language").agg(
        needs_language_fallback.alias("used"), needs_corpus_fallback.alias("rare")
    )
    candidates = [
        when(col("size") >= min_cohort_size, source_cohort),
        when(col("used"), col("language")),
    ]
    if not languages.filter("rare").isEmpty():
        candidates.append(corpus_cohort)
    return origins.join(languages, "language").select(
        "origin",
        coalesce(*candidates).alias("cohort"),
        array_compact(array(*candidates)).alias("member_of"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that repeat within a text. A hash check lets most texts skip the sort."""
    window_size = REPEAT_WINDOW_WORDS
    starts = sequence(lit(0), size(words) - window_size)

    def get_window(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(window_size)]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def matches_adjacent(window: Column, index: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, index - 1)["words"],
                get(sorted_windows, index + 1)["words"],
            )

        return F.filter(sorted_windows, matches_adjacent)["start"]

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, index: least(
                start - get(duplicate_starts, index - 1), lit(window_size)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    window_hashes = evaluate_once(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda start: xxhash64(*get_window(word_hashes, start))
        ),
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_window(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    all_unique = (size(words) <= window_size) | (
        size(array_distinct(window_hashes)) > size(words) - window_size
    )
    return when(all_unique, 0).otherwise(
        evaluate_once(
            sort_array(evaluate_once(sort_array(windows), find_duplicate_starts)),
            count_covered_words,
        )
    )
