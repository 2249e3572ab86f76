"""Score prediction as a global mean plus a book bias and a reader bias.

This is the baseline predictor of Koren, Bell and Volinsky (IEEE Computer, 2009). The biases are regularized
towards zero, so they stay small for books and readers with few ratings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, sqrt

from bindery.functions.scores import score_aggregates, sum_columns
from bindery.operators.graphs import BipartiteGraph, iterate_until_converged, iterate
from bindery.operators.joins import lookup_join
from bindery.schemas import MAX_SCORE, MIN_SCORE, RATING_ID
from bindery.session import run_concurrently
from bindery.sources.scratch import checkpoint, write_table
from bindery.sources.tables import create_inline_table

# Measured in score points, as the root mean square change in book bias over the training rows.
CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class ScoreModel:
    """The global mean score, plus ``rating_count`` and bias (``offset``) per ``book_id`` and per ``reader_id``."""

    mean: float
    books: DataFrame
    readers: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, passes: int | None = None, damping: int = 5
    ) -> ScoreModel:
        """Alternately fit book and reader biases for ``passes`` iterations, starting from zero reader bias.

        By default, iterate until the RMS change in book bias over the training rows is below ``CONVERGENCE_TOLERANCE``.
        """
        pairs = checkpoint(
            ratings.groupBy("book_id", "reader_id").agg(*score_aggregates())
        )
        count, total = pairs.agg(*sum_columns("rating_count", "score_tenths")).first()
        mean = total / (10 * count) if count else (MIN_SCORE + MAX_SCORE) / 2
        deviation = col("score_tenths") / 10 - mean * col("rating_count")
        edges = pairs.select(
            "book_id", "reader_id", "rating_count", deviation.alias("excess")
        )

        def compute_biases(group_key: str, edges_with_biases: DataFrame) -> DataFrame:
            residual = F.sum(col("excess") - col("rating_count") * col("offset"))
            bias = residual / (F.sum("rating_count") + damping)
            return edges_with_biases.groupBy(group_key).agg(
                *sum_columns("rating_count"), bias.alias("offset")
            )

        def fit_readers(books: DataFrame) -> DataFrame:
            return compute_biases(
                "reader_id", graph.send(books.select("book_id", "offset"), "book_id")
            )

        def refit_books(books: DataFrame) -> DataFrame:
            return compute_biases(
                "book_id",
                graph.send(
                    fit_readers(books).select("reader_id", "offset"), "reader_id"
                ),
            )

        with BipartiteGraph(edges, "book_id", "reader_id") as graph:
            books = compute_biases("book_id", edges.withColumn("offset", lit(0.0)))
            books = (
                iterate(books, refit_books, passes - 1)
                if passes
                else iterate_until_converged(books, refit_books, _has_converged)
            )
            return cls(mean, books, checkpoint(fit_readers(books)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ScoreModel:
        """Load a model written by ``save``."""
        mean, books, readers = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("mean", "books", "readers")
        )
        return cls(mean.first()[0], books, readers)

    def save(self, folder: str) -> None:
        """Save the model as three Parquet tables."""
        spark = self.books.sparkSession
        mean = create_inline_table(spark, [[self.mean]], "mean double")
        tables = {"mean": mean, "books": self.books, "readers": self.readers}
        run_concurrently(
            spark,
            [partial(write_table, df, name, folder) for name, df in tables.items()],
        )

    def adjusted_scores(self) -> DataFrame:
        """Return each book's expected score from a reader with zero bias."""
        return self.books.select(
            "book_id",
            "rating_count",
            (self.mean + col("offset")).alias("adjusted_score"),
        )

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add ``predicted_score`` to rating rows, using zero bias for unseen books and readers."""
        enriched = ratings
        for key, biases in (("book_id", self.books), ("reader_id", self.readers)):
            bias_lookup = biases.select(key, col("offset").alias(f"{key}_offset"))
            enriched = lookup_join(
                enriched, bias_lookup, key, RATING_ID, "left", like=ratings
            ).fillna(0.0, [f"{key}_offset"])
        raw_score = self.mean + col("book_id_offset") + col("reader_id_offset")
        clipped_score = greatest(
            least(raw_score, lit(float(MAX_SCORE))), lit(float(MIN_SCORE))
        )
        return enriched.select(*ratings.columns, clipped_score.alias("predicted_score"))

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the RMSE of the predictions and of the global-mean baseline."""
        score = col("score").cast("double")
        return predictions.agg(
            F.count("*").alias("held_out_rows"),
            sqrt(avg((col("predicted_score") - score) ** 2)).alias("model_rmse"),
            sqrt(avg((self.mean - score) ** 2)).alias("mean_rmse"),
        )


def _has_converged(before: DataFrame, after: DataFrame) -> bool:
    joined = after.join(
        before.select("book_id", col("offset").alias("before")), "book_id"
    )
    mean_squared_change = F.sum(
        col("rating_count") * (col("offset") - col("before")) ** 2
    ) / F.sum("rating_count")
    return (joined.agg(mean_squared_change).first()[0] or 0) < CONVERGENCE_TOLERANCE**2
