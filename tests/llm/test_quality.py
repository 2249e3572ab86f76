"""Tests for text statistics against brute force, and for robust estimates against NumPy and ground-truth labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from bindery.llm import queries, robust_covariance
from bindery.llm.documents import read_table
from bindery.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from bindery.sources.scratch import Scratch
from bindery.sources.tables import create_inline_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import sort_rows, get_physical_plan, rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_statistics_match_brute_force_on_edge_cases(spark, as_if_large):
    repeated_phrase = "a b c d e f g h i"
    texts = [
        "x " * 8,
        "x " * 9,
        "l\n \nl\n \nl\r\n<b>|#",
        *(
            f"{repeated_phrase} {generate_text(1, size)} {repeated_phrase}"
            for size in (41, 42)
        ),
    ]
    docs = [*enumerate(texts), *make_edge_case_documents()]
    quality_df = evaluate_quality(create_documents_df(spark, docs))
    assert rows(quality_df, *BASE_COLUMNS) == sort_rows(
        compute_expected_metrics(*doc) for doc in docs
    )
    assert quality_df.filter(
        "kept IS NULL OR kept = base_failed OR (distance IS NULL) != base_failed"
    ).isEmpty()


def test_robust_estimate_matches_nearest_half_and_ignores_duplicate_outliers(spark):
    inliers = np.random.default_rng(0).multivariate_normal(
        [50, -20, 0], [[90, 60, 0], [60, 70, 10], [0, 10, 30]], 2000
    )
    points = np.vstack([inliers, np.tile([120, -90, 40], (1000, 1))])
    points_df = create_inline_table(
        spark,
        [(key, "all", point) for key, point in enumerate(points.tolist())],
        "key long, cohort string, point array<double>",
    )
    with Scratch(spark) as scratch:
        _, center, precision = robust_covariance.fit(points_df, 3, scratch).first()
    precision = np.reshape(precision, (3, 3))
    distances = np.einsum("ij,jk,ik->i", points - center, precision, points - center)
    nearest_half = points[np.argsort(distances)[:1502]]
    assert center == pytest.approx(
        nearest_half.mean(axis=0), abs=0.3
    ) and center == pytest.approx([50, -20, 0], abs=1)
    assert np.linalg.inv(precision) == pytest.approx(
        2.457 * np.cov(nearest_half.T) + np.eye(3), rel=0.05, abs=2
    )
    assert distances[2000:].min() > 100


def test_chi_squared_quantiles_match_reference_values():
    actual = [
        robust_covariance.chi_squared_quantile(*case)
        for case in [(0.5, 2), (0.975, 5), (0.999, 1)]
    ]
    assert actual == pytest.approx([1.3863, 12.8325, 10.8276], abs=1e-4)


def test_quality_is_evaluated_per_source_and_small_sources_fall_back_to_language(spark):
    def generate_table_text(seed):
        return " | ".join(generate_text(seed, 120).split())

    docs = [(seed, generate_text(seed, 120), "en", "books") for seed in range(120)]
    docs += [(seed, generate_table_text(seed), "en", None) for seed in range(200, 260)]
    docs += [
        (300, generate_table_text(300), "en", "books"),
        (301, generate_text(301, 120), "en", None),
        (302, generate_table_text(302), "en", "tiny"),
    ]
    docs += [
        (303, generate_text(303, 120), "en", "tiny"),
        (304, generate_table_text(304), None, "tiny"),
        (305, None, None, None),
    ]
    docs_df = create_inline_table(
        spark, docs, "doc_id long, text string, lang string, source string"
    ).withColumn("key", lit(1))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {doc[0] for doc in docs} - {row.doc_id for row in filtered_df.collect()} == {
        300,
        301,
        302,
        304,
        305,
    }


@pytest.mark.parametrize("common", [12, 80])
def test_rare_languages_fall_back_to_global_cohort_regardless_of_corpus_size(
    spark, common
):
    docs = [(seed, generate_text(seed, 120), "en", "books") for seed in range(common)]
    for seed, lang in enumerate(["de", "enn", None], 100):
        # The symbol-heavy text is synthetic.
        docs += [
            (seed, generate_text(seed, 120), lang, "web"),
            (-seed, " $#* ".join(generate_text(seed, 60).split()), lang, "web"),
        ]
    quality_df = evaluate_quality(
        create_inline_table(
            spark, docs, "doc_id long, text string, lang string, source string"
        )
    )
    assert rows(quality_df.filter("NOT kept"), "doc_id") == [(-102,), (-101,), (-100,)]
    assert quality_df.filter("base_failed OR distance IS NULL").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_and_held_out_labels(spark, sample):
    docs_df = read_table(spark, sample, "documents")
    quality_df = queries.quality_verdicts(spark, sample)
    assert rows(quality_df, *BASE_COLUMNS) == [
        compute_expected_metrics(*doc) for doc in rows(docs_df, "doc_id", "text")
    ]
    labeled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        rows(labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(compute_text_statistics(docs_df, col("doc_id"))),
    )
