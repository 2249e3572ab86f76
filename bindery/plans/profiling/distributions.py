"""Compact summaries of rating distributions: distinct reader estimates, quantiles and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    shiftright,
    spark_partition_id,
    year,
)

from bindery.functions.isbn import normalize_identifier
from bindery.functions.scores import sum_columns
from bindery.operators.joins import lookup_join
from bindery.plans.serving.views import get_book_genres
from bindery.schemas import RATING_ID
from bindery.sources.tables import Model, union_all

QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)
HOT_KEY_MIN_SHARE = 0.002

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
_BAND_BITS = 16
_MERGE_GROUPS = 1024


def build_reader_sketches(model: Model) -> DataFrame:
    """Build a rating count and mergeable HLL sketch of readers per canonical genre and review year (null if undated)."""
    ratings = lookup_join(
        model["rating"], get_book_genres(model), "book_id", spread_by=RATING_ID
    )
    return ratings.groupBy(
        "canonical_genre", year("review_time").alias("review_year")
    ).agg(
        count("*").alias("rating_count"),
        hll_sketch_agg("reader_id", _SKETCH_BITS).alias("readers"),
    )


def estimate_distinct_readers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readers per genre and year from the sketches alone. A null year marks the genre total."""
    merged_sketch = hll_union_agg("readers").alias("readers")
    genre_totals = sketches.groupBy("canonical_genre").agg(
        *sum_columns("rating_count"), merged_sketch
    )
    rollup = sketches.dropna(subset=["review_year"]).unionByName(
        genre_totals, allowMissingColumns=True
    )
    return rollup.withColumn("estimated_readers", hll_sketch_estimate("readers")).drop(
        "readers"
    )


def compute_activity_quantiles(
    ratings: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Compute quantiles of ratings per book, ratings per reader and votes per rating.

    The counts have low cardinality, so a histogram is smaller than a quantile sketch, merges in parallel,
    and is exact. Cumulative counts are computed within bands of values and then across bands.
    """
    measures = {
        "ratings_per_book": ratings.groupBy("book_id").count().select("count"),
        "ratings_per_reader": ratings.groupBy("reader_id").count().select("count"),
        "helpful_total": ratings.select("helpful_total").dropna(),
    }
    values = union_all(
        df.toDF("value").withColumn("measure_name", lit(name))
        for name, df in measures.items()
    )
    histogram = (
        values.groupBy("measure_name", "value")
        .count()
        .withColumn("band", shiftright("value", _BAND_BITS))
    )

    band_keys = ["measure_name", "band"]
    measure_window = Window.partitionBy("measure_name")
    band_offsets = (
        histogram.groupBy(*band_keys)
        .agg(*sum_columns("count"))
        .select(
            *band_keys,
            (F.sum("count").over(measure_window.orderBy("band")) - col("count")).alias(
                "below_band"
            ),
            F.sum("count").over(measure_window).alias("value_count"),
        )
    )
    cumulative_count = col("below_band") + F.sum("count").over(
        Window.partitionBy(*band_keys).orderBy("value")
    )
    return (
        histogram.join(band_offsets, band_keys)
        .withColumn("up_to_value", cumulative_count)
        .withColumn("per_mille", explode(lit(list(per_mille))))
        .filter(col("up_to_value") * 1000 >= col("value_count") * col("per_mille"))
        .groupBy("measure_name", "per_mille", "value_count")
        .agg(F.min("value").alias("estimate"))
    )


def find_hot_identifiers(
    staged_ratings: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find all identifiers on at least ``min_share`` of the rows, and none below half that share, in one pass.

    Tasks build frequent-items sketches, which are merged in two stages so that no task merges them all. The
    estimation error is under a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    identifiers = staged_ratings.select(
        normalize_identifier("identifier_raw").alias("identifier")
    )
    partial_sketches = (
        identifiers.filter(col("identifier") != "")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(identifier, {max_items_tracked}) AS sketch"),
            count("*").alias("total_rows"),
        )
    )
    combined_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
        "sketch"
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches to combine.
    merged = partial_sketches.groupBy(lit("all")).agg(
        combined_sketch, *sum_columns("total_rows")
    )
    counts = merged.select(
        expr(f"inline(approx_top_k_estimate(sketch, {top_k}))"), "total_rows"
    )
    hot_keys = counts.filter(col("count") >= col("total_rows") * 0.75 * min_share)
    return hot_keys.toDF("book_identifier", "estimated_rows", "total_rows")
