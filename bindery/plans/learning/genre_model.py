"""Naive Bayes classifier that predicts a book's canonical genre from the words in its title and description."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
)

from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group
from bindery.sources.scratch import checkpoint, write_table


@dataclass(frozen=True)
class GenreModel:
    """Genre classifier holding the number of training ``books`` per genre and a ``weight`` per ``word`` and genre."""

    genres: DataFrame
    words: DataFrame

    @classmethod
    def fit(
        cls,
        books: DataFrame,
        labels: DataFrame,
        smoothing: float = 20.0,
        min_lift: float = 2.0,
    ) -> GenreModel:
        """Train on books and their ``labels`` (``book_id``, ``canonical_genre``).

        A word's weight is the log of its lift for the genre, smoothed towards the genre prior with a
        pseudo-count of ``smoothing`` books. Word-genre pairs with a lift below ``min_lift`` are dropped.
        """
        labels = checkpoint(labels.join(books, "book_id", "left_semi"))
        label_count = labels.count()
        genres = checkpoint(
            labels.groupBy("canonical_genre").agg(count("*").alias("books"))
        )
        words = _tokenize_books(books.join(labels, "book_id"), "canonical_genre")
        counts = checkpoint(words.groupBy("word", "canonical_genre").count())
        word_totals = counts.groupBy("word").agg(F.sum("count").alias("overall"))

        prior = col("books") / label_count
        lift = (col("count") + smoothing * prior) / (col("overall") + smoothing) / prior
        word_stats = lookup_join(
            counts, genres, "canonical_genre", spread_by="word"
        ).join(word_totals, "word")
        informative_words = word_stats.filter(lift >= min_lift)
        return cls(
            genres,
            informative_words.select(
                "word", "canonical_genre", log(lift).alias("weight")
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> GenreModel:
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{folder}/genres"),
            spark.read.parquet(f"{folder}/words"),
        )

    def save(self, folder: str) -> GenreModel:
        """Save the model and return a copy backed by the saved tables."""
        return GenreModel(
            write_table(self.genres, "genres", folder),
            write_table(self.words, "words", folder),
        )

    def commonest_genre(self) -> str | None:
        """Return the genre with the most training books, or None if the training set was empty."""
        top_genre = self.genres.orderBy(desc("books"), "canonical_genre").first()
        return top_genre.canonical_genre if top_genre else None

    def predict(self, books: DataFrame) -> DataFrame:
        """Add ``predicted_genre``, falling back to the most frequent genre for books with no in-vocabulary words."""
        word_weights = lookup_join(
            _tokenize_books(books, "book_id"), self.words, "word", spread_by="book_id"
        )
        scores = word_weights.groupBy("book_id", "canonical_genre").agg(
            F.sum("weight").alias("weight")
        )
        scores = lookup_join(
            scores, self.genres, "canonical_genre", spread_by="book_id"
        )
        top_genres = first_per_group(
            scores,
            ["book_id"],
            [(col("weight") + log("books")).desc(), "canonical_genre"],
        )
        genre = coalesce("canonical_genre", lit(self.commonest_genre()))
        return books.join(top_genres, "book_id", "left").select(
            *books.columns, genre.alias("predicted_genre")
        )

    def evaluate(self, predictions: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row with the accuracy of the model and of the majority-class baseline on labelled books."""
        genre = col("canonical_genre")
        prediction_columns = {
            "model_accuracy": col("predicted_genre"),
            "commonest_accuracy": lit(self.commonest_genre()),
        }
        correct_flags = [
            F.max((genre == predicted).cast("int")).alias(name)
            for name, predicted in prediction_columns.items()
        ]
        per_book = (
            predictions.join(labels, "book_id").groupBy("book_id").agg(*correct_flags)
        )
        return per_book.agg(
            count("*").alias("held_out_books"),
            *(avg(name).alias(name) for name in prediction_columns),
        )


def _tokenize_books(books: DataFrame, key_column: str) -> DataFrame:
    """Return one row per distinct word in each book's full title and description."""
    words = regexp_extract_all(
        lower(concat_ws(" ", "title", "description")), lit(r"[\p{L}\p{M}]+"), 0
    )
    return books.select(key_column, explode(array_distinct(words)).alias("word"))
