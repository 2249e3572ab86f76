"""K-means segmentation of readers by their distribution of likes across canonical genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform_values,
)

from bindery.sources.scratch import checkpoint


def segment_readers(
    genre_likes: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster readers and return their total ``genre_likes``, ``mix`` (a map of genre to share) and ``segment``."""
    counts = map_from_entries(collect_list(struct("canonical_genre", "liked_books")))
    readers = genre_likes.groupBy("reader_id").agg(
        F.sum("liked_books").alias("genre_likes"), counts.alias("mix")
    )
    genre_mix = transform_values("mix", lambda _, count: count / col("genre_likes"))
    readers = checkpoint(readers.withColumn("mix", genre_mix))

    # The canonical genres are a short fixed list; each becomes one dimension of the feature vector.
    genres = (
        readers.select(explode(map_keys("mix")))
        .agg(sort_array(collect_set("col")))
        .first()[0]
    )
    if not genres:
        return readers.withColumn("segment", lit(0))
    shares = array(*(coalesce(col("mix")[genre], lit(0.0)) for genre in genres))
    # Most readers like few books, so many have identical vectors. Fit on distinct vectors weighted by count.
    weighted_features = (
        readers.groupBy(shares.alias("shares"))
        .count()
        .withColumn("features", array_to_vector(col("shares")))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=0.005, weightCol="count", predictionCol="segment"
    ).fit(weighted_features)
    return model.transform(
        readers.withColumn("features", array_to_vector(shares))
    ).drop("features")


def describe_segments(readers: DataFrame) -> DataFrame:
    """Return each segment's number of ``readers`` and the ``mean_share`` of each genre they like."""
    sizes = readers.groupBy("segment").agg(F.count("*").alias("readers"))
    shares = readers.select("segment", explode("mix").alias("canonical_genre", "share"))
    totals = shares.groupBy("segment", "canonical_genre").agg(
        F.sum("share").alias("share")
    )
    mean_share = (col("share") / col("readers")).alias("mean_share")
    return totals.join(sizes, "segment").select(
        "segment", "readers", "canonical_genre", mean_share
    )
