"""Test results that have no exact SQL reference, using error bounds, held-out metrics and synthetic ground truth."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode

from bindery.plans.learning import queries as learning
from bindery.plans.learning.genre_model import GenreModel
from bindery.plans.learning.score_model import ScoreModel
from bindery.plans.learning.taste_model import PreferenceModel
from bindery.plans.matching import queries as matching
from bindery.plans.matching.authors import resolve_authors
from bindery.plans.network.queries import book_communities
from bindery.plans.profiling import queries as profiling
from bindery.plans.profiling.distributions import find_hot_identifiers
from bindery.plans.profiling.sql import GENRE_READERS, IDENTIFIER_COUNTS
from bindery.plans.serving.sql import BOOK_GENRES, LIKES
from bindery.sources.tables import read_model, create_inline_table
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    rows,
    run_sql,
    write_export,
)

TRAINING_SUBQUERY = (
    "(FROM core_rating WHERE review_time IS NULL OR review_time < '2023-01-01')"
)
HELD_OUT_SUBQUERY = "(FROM core_rating WHERE review_time >= '2023-01-01')"


def query_value_sets_by_key(export_dir, query):
    """Run a two-column (key, value) query and return the set of values for each key."""
    groups = defaultdict(set)
    for key, value in (row.values() for row in run_sql(export_dir, query)):
        groups[key].add(value)
    return groups


def test_reader_estimates_are_within_five_percent(spark, data_dir):
    export_dir = str(data_dir / "sf0.1")
    exact = {
        (row["canonical_genre"], row["review_year"]): row
        for row in run_sql(export_dir, GENRE_READERS)
    }
    estimates = rows(profiling.approx_genre_readers(spark, export_dir))
    assert len(estimates) == len(exact)
    for genre, year, rating_count, reader_count in estimates:
        assert rating_count == exact[genre, year]["rating_count"]
        assert reader_count == pytest.approx(
            exact[genre, year]["readers"], rel=0.05, abs=2
        )


def assert_heavy_hitter_estimates(estimates, counts):
    total = sum(counts.values())
    assert {key for key, _, _ in estimates} >= {
        key for key, count in counts.items() if count >= 0.002 * total
    }
    for key, estimate, total_rows in estimates:
        assert total_rows == total
        assert counts[key] >= 0.001 * total >= abs(estimate - counts[key])


def test_hot_identifier_estimates_on_sample_data(spark, sample):
    counts = dict(row.values() for row in run_sql(sample, IDENTIFIER_COUNTS))
    assert_heavy_hitter_estimates(
        rows(profiling.approx_hot_identifiers(spark, sample)), counts
    )


def test_hot_identifier_estimates_when_sketch_capacity_is_exceeded(spark):
    counts = {f"COLD{i}": 1 for i in range(200_000)} | {
        f"HOT{count}": count for count in range(20, 900, 20)
    }
    df = create_inline_table(spark, counts.items(), "name string, copies int")
    staged_df = df.select(
        explode(array_repeat("name", col("copies"))).alias("identifier_raw")
    ).repartition(4)
    assert_heavy_hitter_estimates(rows(find_hot_identifiers(staged_df)), counts)


def test_score_model_outperforms_mean_baseline(spark, sample, tmp_path):
    predictions_df = learning.predict_scores(spark, sample, str(tmp_path))
    results = pd.DataFrame(collect_as_dicts(predictions_df)).astype({"score": float})
    mean = run_sql(sample, f"SELECT avg(score) AS mean FROM {TRAINING_SUBQUERY}")[0][
        "mean"
    ]
    rmse = [
        ((prediction - results.score) ** 2).mean() ** 0.5
        for prediction in (results.predicted_score, mean)
    ]
    assert len(results) == len(run_sql(sample, HELD_OUT_SUBQUERY))
    assert results.predicted_score.between(1, 5).all()
    assert rmse[0] <= 0.95 * rmse[1]

    model_dir = f"{tmp_path}/score_model"
    assert rows(spark.read.parquet(f"{model_dir}/held_out_report")) == [
        pytest.approx((len(results), *rmse))
    ]
    reloaded_predictions_df = ScoreModel.load(spark, model_dir).predict(
        predictions_df.drop("predicted_score")
    )
    assert_same_rows(
        collect_as_dicts(reloaded_predictions_df), collect_as_dicts(predictions_df)
    )


@pytest.mark.parametrize("export", ["sample", "messy_export"])
def test_recommends_ten_unrated_books_per_reader_when_available(
    spark, request, export, tmp_path
):
    export_dir = request.getfixturevalue(export)
    rated = query_value_sets_by_key(
        export_dir, f"SELECT reader_id, book_id FROM {TRAINING_SUBQUERY}"
    )
    liked = query_value_sets_by_key(
        export_dir,
        f"SELECT reader_id, book_id FROM {TRAINING_SUBQUERY} WHERE score >= 4",
    )
    held_out = query_value_sets_by_key(
        export_dir,
        f"SELECT reader_id, book_id FROM {HELD_OUT_SUBQUERY} WHERE score >= 4",
    )
    like_counts = Counter(book for books in liked.values() for book in books)
    books_by_popularity = sorted(
        like_counts, key=lambda book: (-like_counts[book], book)
    )

    recommendations = defaultdict(list)
    for reader, *entry in rows(
        learning.learned_top_books(spark, export_dir, str(tmp_path))
    ):
        recommendations[reader].append(entry)
    assert recommendations.keys() <= liked.keys()
    hits = Counter()
    for reader in liked:
        eligible = [book for book in books_by_popularity if book not in rated[reader]]
        books = {book for _, book, _ in recommendations[reader]}
        assert books <= set(eligible) and len(books) == min(10, len(eligible))
        assert [rank for rank, _, _ in recommendations[reader]] == list(
            range(1, len(books) + 1)
        )
        assert recommendations[reader] == sorted(
            recommendations[reader], key=lambda entry: -entry[2]
        )
        hits.update(
            model=len(books & held_out[reader]),
            popular=len(set(eligible[:10]) & held_out[reader]),
        )

    report_df = spark.read.parquet(f"{tmp_path}/taste_model/held_out_report")
    assert rows(report_df, "model_hits", "popularity_hits") == [
        (hits["model"], hits["popular"])
    ]
    assert PreferenceModel.load(
        spark, f"{tmp_path}/taste_model"
    ).popularity.count() == len(books_by_popularity)
    if export == "sample":
        assert hits["model"] > 1.25 * hits["popular"]


@pytest.mark.parametrize("query", [learning.predict_scores, learning.learned_top_books])
def test_held_out_scores_do_not_leak_into_predictions(spark, tmp_path_factory, query):
    def get_predictions(held_out_score):
        rng = random.Random(1)
        ratings = [
            {
                "source_staging_rating_id": rating_id,
                "book_id": rng.randrange(25),
                "reader_id": rng.randrange(40),
                "score": Decimal(
                    rng.randrange(2, 6) if rating_id < 400 else held_out_score
                ),
                "review_time": (
                    date(2022, 12, 31) if rating_id < 400 else date(2023, 1, 1)
                ),
            }
            for rating_id in range(500)
        ]
        export_dir = write_export(
            tmp_path_factory.mktemp("export"), {"core_rating": ratings}
        )
        return collect_as_dicts(query(spark, export_dir).drop("score"))

    assert_same_rows(get_predictions(1), get_predictions(5))


def test_held_out_genres_do_not_leak_into_predictions(spark, tmp_path_factory):
    genres = ["fantasy", "mystery", "history", "science"]
    descriptions = ["dragons", "clues", "kings", "atoms"]

    def get_predictions(held_out_genre):
        labels = {book: book % 4 if book % 5 else held_out_genre for book in range(200)}
        tables = {
            "core_book": [
                {"book_id": book, "description": descriptions[book % 4]}
                for book in labels
            ],
            "core_genre": [
                {"genre_id": genre_id, "canonical_genre": name}
                for genre_id, name in enumerate(genres)
            ],
            "core_book_genre": [
                {"book_id": book, "genre_id": genre_id}
                for book, genre_id in labels.items()
            ],
        }
        return rows(
            learning.predict_missing_genres(
                spark, write_export(tmp_path_factory.mktemp("export"), tables)
            )
        )

    assert (
        get_predictions(0)
        == get_predictions(3)
        == [(book, "held_out", genres[book % 4]) for book in range(0, 200, 5)]
    )


def test_score_offsets_are_fitted_to_convergence(spark):
    """Two books are each rated 20 times by their own reader, so offsets converge slowly to x = 20 (2 - x) / 25."""
    ratings_df = create_inline_table(
        spark,
        [(1, 1, Decimal(5)), (2, 2, Decimal(1))] * 20,
        "book_id long, reader_id long, score decimal(2,1)",
    )
    converged, stopped_early = (
        dict(rows(ScoreModel.fit(ratings_df, iterations).books, "book_id", "offset"))
        for iterations in (None, 3)
    )
    assert abs(converged[1] - 8 / 9) < 0.005 and abs(stopped_early[1] - 8 / 9) > 0.2


def test_preference_model_respects_hyperparameters(spark, messy_export):
    ratings_df = read_model(spark, messy_export)["rating"]
    neighbours_df = PreferenceModel.fit(
        ratings_df, neighbours=2, minimum_shared=1
    ).neighbours
    assert neighbours_df.groupBy("book_id").count().agg(F.max("count")).first()[0] == 2
    assert PreferenceModel.fit(ratings_df, minimum_shared=10**6).neighbours.isEmpty()


def test_genre_model_outperforms_majority_class_baseline(spark, data_dir, tmp_path):
    export_dir = str(data_dir / "sf0.1")
    genres = query_value_sets_by_key(export_dir, BOOK_GENRES)
    book_ids = [
        row["book_id"]
        for row in run_sql(
            export_dir, "FROM core_book WHERE trim(description, ' ') <> ''"
        )
    ]
    unseen_ids = [book for book in book_ids if book % 5 == 0 or not genres[book]]
    expected_roles = {
        book: "held_out" if genres[book] else "unlabelled" for book in unseen_ids
    }
    predictions = rows(
        learning.predict_missing_genres(spark, export_dir, str(tmp_path))
    )
    assert {book: role for book, role, _ in predictions} == expected_roles

    majority_genre = GenreModel.load(spark, f"{tmp_path}/genre_model").commonest_genre()
    outcomes = [
        (genre in genres[book], majority_genre in genres[book])
        for book, role, genre in predictions
        if role == "held_out"
    ]
    accuracy, baseline = (sum(correct) / len(outcomes) for correct in zip(*outcomes))
    assert accuracy >= baseline + 0.3
    report_df = spark.read.parquet(f"{tmp_path}/genre_model/held_out_report")
    assert rows(report_df) == [pytest.approx((len(outcomes), accuracy, baseline))]


def test_reader_segments_explain_genre_share_variance(spark, sample, tmp_path):
    likes = pd.DataFrame(
        run_sql(sample, f"FROM {LIKES} JOIN {BOOK_GENRES} USING (book_id)")
    )
    counts = pd.crosstab(likes.reader_id, likes.canonical_genre)
    genre_shares = counts.div(counts.sum(axis=1), axis=0)
    segment_rows = collect_as_dicts(
        learning.reader_segments(spark, sample, str(tmp_path))
    )
    assignments = pd.DataFrame(segment_rows).set_index("reader_id").sort_index()

    assert assignments.genre_likes.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.segment) == set(range(8))
    assert (
        assignments.segment.groupby(genre_shares.apply(tuple, axis=1)).nunique() == 1
    ).all()
    inertia = (
        (
            (genre_shares - genre_shares.groupby(assignments.segment).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert (
        inertia <= 0.75 * ((genre_shares - genre_shares.mean()) ** 2).to_numpy().sum()
    )
    for segment, size, genre, share in rows(
        spark.read.parquet(f"{tmp_path}/reader_segment")
    ):
        members = genre_shares[assignments.segment == segment]
        assert (size, share) == (len(members), pytest.approx(members[genre].mean()))


def test_communities_cover_liked_books_with_high_modularity(spark, sample):
    communities = {
        book: (community_id, size)
        for book, community_id, size, _ in rows(book_communities(spark, sample))
    }
    liked = query_value_sets_by_key(sample, f"SELECT reader_id, book_id FROM {LIKES}")
    assert communities.keys() == set().union(*liked.values())
    assert all(
        communities[c[0]] == c and c[1] == count
        for c, count in Counter(communities.values()).items()
    )

    degree_sums = Counter(
        communities[book] for books in liked.values() for book in books
    )
    modularity = sum(
        max(
            count - len(books) * degree_sums[community] / degree_sums.total()
            for community, count in Counter(map(communities.get, books)).items()
        )
        for books in liked.values()
    )
    assert modularity / degree_sums.total() > 0.45


def test_merges_name_variants_but_not_distinct_authors_with_similar_names(spark):
    # The names and misspellings are synthetic test data.
    credits = [
        *((f"Book {i}", "Marta Jane Lindqvist") for i in range(4)),
        ("Book 0", "Lindqvist, Marta J."),
        ("Book 1", "M. Lindqvist, Tomas Berg"),
        ("Book 2", "MÁRTA  JANE LINDQVIST"),
        ("Book 3", "Marta Jane Lindqvsit"),
        ("Another", "Marta Jane Lindquist"),
        *((f"His {i}", "Mark Holloway") for i in range(3)),
        *((f"Hers {i}", "Mary Holloway") for i in range(2)),
        ("Whose", "M. Holloway"),
        ("Nobody's", " , "),
        (None, None),
    ]
    resolved_df = resolve_authors(
        create_inline_table(spark, credits, "title_raw string, author_raw string")
    )
    variants = ["marta jane lindqvist", "marta j. lindqvist", "m. lindqvist"]
    variants += ["marta jane lindqvsit", "marta jane lindquist"]
    assert dict(rows(resolved_df, "author_key", "person_name")) == {
        **dict.fromkeys(variants, "Marta Jane Lindqvist"),
        **{
            name.lower(): name
            for name in ("Tomas Berg", "Mark Holloway", "Mary Holloway", "M. Holloway")
        },
    }


def test_shared_titles_and_known_names_disambiguate_authors(spark):
    # The author credits and misspellings are synthetic test data.
    long_name = "Sir " + "Long" * 200
    variants_by_author = {
        "Marta Jane Lindqvist": [("Fjord", "Lindqvist, Marta Jane")],
        "Ursula Le Guin": [("Isles", "Le Guin, Ursula")],
        "Gabriel García Márquez": [("Years", "García Márquez, Gabriel")],
        "Amy Tan": [("Amy Tan 0", "Amy Tna")],
        "Mark Holloway": [
            ("Mark Holloway 0", "M. Holloway"),
            ("Mark Holloway 1", "M. Holloway"),
        ],
    }
    credits = [(f"{name} {i}", name) for name in variants_by_author for i in range(3)]
    credits += [
        credit for variants in variants_by_author.values() for credit in variants
    ]
    credits += [
        ("Hers", "Mary Holloway"),
        ("Epics", "Homer, Virgil"),
        ("Twins", "Jon Roe, Jan Roe"),
        ("Tall", long_name),
    ]
    resolved_df = resolve_authors(
        create_inline_table(spark, credits, "title_raw string, author_raw string")
    )
    assert dict(rows(resolved_df.groupBy("person_name").agg(F.sum("mentions")))) == {
        **{name: 3 + len(variants) for name, variants in variants_by_author.items()},
        **dict.fromkeys(
            ["Mary Holloway", "Homer", "Virgil", "Jon Roe", "Jan Roe", long_name], 1
        ),
    }


def test_canonical_author_keys_resolve_to_themselves_on_sample_data(spark, sample):
    author_to_person = dict(
        rows(
            matching.author_identity_resolution(spark, sample),
            "author_key",
            "person_key",
        )
    )
    assert all(
        author_to_person[person_key] == person_key
        for person_key in author_to_person.values()
    )
    assert (
        0.9 * len(author_to_person)
        < len(set(author_to_person.values()))
        < len(author_to_person)
    )
