"""Match catalogue rows to ISBNs, deduplicate them by ISBN, and merge the feeds into book records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, explode, trim, when

from bindery.functions.isbn import is_valid_isbn10, normalize_identifier
from bindery.functions.text import is_blank, match_key, trim_to_null
from bindery.operators.joins import HotKeys
from bindery.operators.ranking import first_per_group
from bindery.plans.validate.feed_rules import parse_amazon_books, parse_bx_books
from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS, Feed

# Source feeds for each book field, highest precedence first.
SOURCE_PRECEDENCE = {
    "title": (RATINGS, AMAZON_BOOKS, BX_BOOKS),
    "description": (AMAZON_BOOKS,),
    "author_text": (AMAZON_BOOKS, BX_BOOKS),
    "publisher_name": (AMAZON_BOOKS, BX_BOOKS),
    "genre_text": (BX_BOOKS, AMAZON_BOOKS),
    "published_year": (BX_BOOKS, AMAZON_BOOKS),
    "language_code": (BX_BOOKS,),
}
# Fields that count towards a catalogue row's completeness score when they are not null.
COMPLETENESS_FIELDS = {
    AMAZON_BOOKS: ("description", "author_text", "publisher_name", "genre_text"),
    BX_BOOKS: ("title", "author_text", "publisher_name", "genre_text"),
}


def extract_title_isbn_pairs(staged_ratings: DataFrame) -> DataFrame:
    """Return distinct pairs of normalized title (``title_match``) and valid ``isbn10``, with their minimum ``title``.

    Ratings with an invalid user, score or date are included, since they still map a title to an ISBN.
    """
    # A book's ratings mostly repeat the same pair, so deduplicate before validating. Validation explodes zero or
    # one ISBN instead of filtering, because the optimizer would push a filter below the distinct, onto every row.
    is_valid_pair = ~is_blank("title_raw") & is_valid_isbn10("identifier_raw")
    isbn10 = explode(when(is_valid_pair, array(normalize_identifier("identifier_raw"))))
    raw_pairs = staged_ratings.select("title_raw", "identifier_raw").distinct()
    valid_pairs = raw_pairs.select(
        trim("title_raw").alias("title"), isbn10.alias("isbn10")
    )
    return valid_pairs.groupBy(match_key("title").alias("title_match"), "isbn10").agg(
        F.min("title").alias("title")
    )


def aggregate_isbns_by_title(title_isbn_pairs: DataFrame) -> DataFrame:
    """Return one row per normalized title with its minimum title (``title_key``), minimum ISBN and ISBN count."""
    return title_isbn_pairs.groupBy("title_match").agg(
        F.min("title").alias("title_key"),
        F.min("isbn10").alias("isbn10"),
        count("*").alias("identifier_count"),
    )


def build_title_map(staged_ratings: DataFrame) -> DataFrame:
    """Build the title-to-ISBN lookup for the title-keyed catalogue from a ratings run."""
    return aggregate_isbns_by_title(extract_title_isbn_pairs(staged_ratings))


def join_title_map(staged_books: DataFrame, title_map: DataFrame) -> DataFrame:
    """Left join the title-keyed catalogue to the title map, adding ``isbn10`` and ``identifier_count``."""
    keyed = staged_books.withColumn("title_match", match_key(trim_to_null("title_raw")))
    lookup = title_map.select("title_match", "isbn10", "identifier_count")
    return HotKeys.find(keyed, "title_match").join(
        keyed, lookup, spread_by=AMAZON_BOOKS.id_column, how="left"
    )


def deduplicate_bx_records(staged_books: DataFrame, current_year: int) -> DataFrame:
    """Return the most complete row per ISBN in the ISBN-keyed catalogue, breaking ties by highest staging ID."""
    return _select_most_complete(parse_bx_books(staged_books, current_year), BX_BOOKS)


def deduplicate_amazon_records(linked_books: DataFrame, current_year: int) -> DataFrame:
    """Return the most complete row per ISBN in the title-keyed catalogue, breaking ties by highest staging ID."""
    return _select_most_complete(
        parse_amazon_books(linked_books, current_year), AMAZON_BOOKS
    )


def merge_books(
    rated_books: DataFrame, amazon_records: DataFrame, bx_records: DataFrame
) -> DataFrame:
    """Return one record per rated ISBN, coalescing each field in source precedence order.

    ``metadata_source`` indicates which catalogues contain the book, whether or not their values were used.
    """
    merged = rated_books.alias(RATINGS.source_name)
    for feed, records in ((AMAZON_BOOKS, amazon_records), (BX_BOOKS, bx_records)):
        merged = merged.join(records.alias(feed.source_name), "isbn10", "left")
    fields = [
        coalesce(*(f"{feed.source_name}.{field}" for feed in feeds)).alias(field)
        for field, feeds in SOURCE_PRECEDENCE.items()
    ]
    return merged.select("isbn10", *fields, _metadata_source().alias("metadata_source"))


def _select_most_complete(records: DataFrame, feed: Feed) -> DataFrame:
    completeness_score = sum(
        col(field).isNotNull().cast("int") for field in COMPLETENESS_FIELDS[feed]
    )
    return first_per_group(
        records, ["isbn10"], [completeness_score.desc(), desc(feed.id_column)]
    )


def _metadata_source() -> Column:
    in_amazon, in_bx = (
        col(feed.id_column).isNotNull() for feed in (AMAZON_BOOKS, BX_BOOKS)
    )
    return (
        when(in_amazon & in_bx, "combined")
        .when(in_amazon, "amazon_metadata")
        .when(in_bx, "bx_metadata")
        .otherwise("ratings")
    )
