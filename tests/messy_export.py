"""Generate a small export with more dirty data and key skew than the sample datasets.

All values, including the corrupted ones, are synthetic. A third of the ratings are duplicates of a single
(book, user) pair, one reader likes every book, and one title appears in many catalogue rows.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from bindery.schemas import AMAZON_BOOKS, BX_BOOKS, FEEDS, RATINGS, Feed
from tests.support import make_isbn

BOOKS, READERS = 150, 60
BLANKS = [None, "", "  "]
IDENTIFIERS = [
    "B00ABC",
    " b0x",
    "0-306-40615-2",
    "9780306406157",
    "978-0-306-40615-8",
    "306406152",
    "0306406153",
]
IDENTIFIERS += ["\t0306406152", "0306406152\n", "X306406152", "０306406152", "n/a"]
SCORES = [" 4 ", "0.995", "0.994", "5.004", "5.005", "4.25", "4.249", "04.0"]
SCORES += ["4.", ".5", "+4", "4e0", "4,5", "100", "4\n"]
DATES = [
    "2020-02-29",
    "2023-02-29",
    "2020-2-9",
    "1000-01-01",
    "0999-12-31",
    "9999-12-31",
    "1582-10-10",
    " 2020-01-01",
]
DATES += ["2020-01-01\n", "2020-13-01", "2020-01-01 00:00:00"]
VOTES = [
    "-1",
    "1.0",
    " 1",
    "007",
    "4294967295",
    "4294967296",
    "9" * 25,
    "0" * 24 + "1",
    "3\n",
    "many",
]
YEARS = [
    "1994",
    "1994.0",
    "1994.00",
    "1994.",
    "1994.5",
    " 1994",
    "1449",
    "1450",
    "2026",
    "2027",
    "0",
    "1994\n",
]
AUTHORS = [
    "Ann Lee",
    "ann  lee",
    "Ánn\tLee",
    "Lee, Ann",
    "Bo Ek, bo ek,, ",
    "\t",
    ",",
    "Cy Po," + "z" * 501,
    "李四",
]
PUBLISHERS = [
    "Oak, Elm & Co",
    "OAK,  ELM & CO",
    "Óak, Elm & Co ",
    "\tPine",
    "Pine",
    "p" * 501,
    "q" + " " * 600 + "q",
]
GENRES = [
    "Nonfiction",
    "Nineteenth Century, HÍSTORY",
    "history",
    "Sci-Fi,  science   fiction,",
    "g" * 256,
    "Poetry",
]
REVIEW_DAYS = [
    None,
    date(1000, 1, 1),
    date(2022, 1, 1),
    date(2022, 2, 9),
    date(2024, 1, 1),
]
INGESTION_RUNS = [
    (1, RATINGS, "loaded"),
    (2, AMAZON_BOOKS, "loaded"),
    (3, BX_BOOKS, "loaded"),
    (4, BX_BOOKS, "loaded"),
    (2**33, RATINGS, "loaded"),
    (2**33 + 1, RATINGS, "failed"),
    (2**33 + 2, AMAZON_BOOKS, "loading"),
]


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_staging_tables(rng),
        "feed_record": _generate_feed_records(rng),
        **_generate_core_tables(rng),
        **_generate_ops_tables(rng),
    }


def _generate_title(rng: random.Random, book_id: int) -> str | None:
    if book_id % 17 == 3:
        return rng.choice(BLANKS)
    if book_id % 29 == 5:
        return f"{book_id}".ljust(500 + book_id % 2, "é")
    title = f"The Café of Room {book_id - book_id % 2 if book_id % 10 < 2 else book_id}"
    variants = [
        title.upper(),
        title.replace("é", "é"),
        f" {title} ",
        title.replace(" ", "  "),
        f"{title}!",
    ]
    return rng.choice(
        [title] * 4
        + variants
        + [f"Chain {book_id + rng.randrange(2)}" if book_id > 120 else None]
    )


def _generate_raw_values(rng: random.Random, feed: Feed) -> list[str | None]:
    def maybe_corrupt(clean_value: str, dirty_values: list[str]) -> str | None:
        return clean_value if rng.random() < 0.85 else rng.choice(dirty_values + BLANKS)

    is_duplicate = rng.random() < 1 / 3
    book_id = 7 if is_duplicate else int(BOOKS * rng.random() ** 2.5)
    identifier = maybe_corrupt(
        rng.choice([make_isbn(book_id), f" {make_isbn(book_id).lower()} "]), IDENTIFIERS
    )
    title = _generate_title(rng, book_id)
    if feed == RATINGS:
        user = f"rené{0 if is_duplicate else rng.randrange(READERS // 2)}"
        return [
            identifier,
            title,
            maybe_corrupt(
                rng.choice([user, user.upper(), user.replace("é", "e"), f" {user}"]),
                ["u" * 50, "u" * 51],
            ),
            maybe_corrupt(rng.choice(["5.0", "4.5", "4.0", "2.0"]), SCORES),
            maybe_corrupt(
                f"{rng.randrange(2021, 2025)}-0{rng.randrange(1, 3)}-01", DATES
            ),
            maybe_corrupt(
                "fine", ['says "so, so"', "two\nlines", "back\\slash\\", " 📚 "]
            ),
            maybe_corrupt(str(rng.randrange(3)), VOTES),
            maybe_corrupt(str(rng.randrange(1, 6)), VOTES + ["2\r"]),
        ]
    author, publisher, genre, year = (
        rng.choice(values + BLANKS) for values in (AUTHORS, PUBLISHERS, GENRES, YEARS)
    )
    if feed == AMAZON_BOOKS:
        title = maybe_corrupt(
            title,
            [f"The Café of Rom {book_id}", f"the cafe of room {book_id}00", "Unrated"],
        )
        return [
            title,
            rng.choice(["About it. ", "one\r\ntwo", *BLANKS]),
            author,
            publisher,
            genre,
            year,
        ]
    language = rng.choice(["EN", " de ", "Portuguese (Brazil)", *BLANKS])
    return [identifier, title, author, year, publisher, language, genre]


def _generate_staging_tables(rng: random.Random) -> dict[str, list[dict]]:
    tables = {"ingestion_run": [], **{feed.staging_table: [] for feed in FEEDS}}
    for run_id, feed, status in INGESTION_RUNS:
        audit = dict(
            source_name=feed.source_name,
            source_file="f",
            started_at=datetime(2025, 1, 1),
            status=status,
        )
        tables["ingestion_run"].append({"ingestion_run_id": run_id, **audit})
        staged_rows = tables[feed.staging_table]
        for _ in range(20 if status != "loaded" else 1500 if feed == RATINGS else 200):
            values = dict(zip(feed.raw_columns, _generate_raw_values(rng, feed)))
            staged_rows.append(
                {
                    feed.id_column: 2**40 + 3 * len(staged_rows),
                    "ingestion_run_id": run_id,
                    **values,
                }
            )
    for table in tables.values():
        rng.shuffle(table)
    return tables


def _generate_feed_records(rng: random.Random) -> list[dict]:
    def format_csv_field(value: str | None, always_quote: bool) -> str:
        if value is None:
            return "\\N"
        if always_quote or set(value) & set(',"\\\r\n'):
            return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return value

    records = []
    for feed in FEEDS:
        for filename, num_rows, always_quote in (
            ("b 1+1%.csv", 250, True),
            ("a.csv", 200, False),
            ("empty.csv", 0, False),
        ):
            lines = [",".join(feed.raw_columns)]
            for _ in range(num_rows):
                num_fields = len(feed.raw_columns) + rng.choice([0] * 20 + [1, -2])
                values = [*_generate_raw_values(rng, feed), "surplus"][:num_fields]
                lines.append(
                    ",".join(format_csv_field(value, always_quote) for value in values)
                )
            for line in lines:
                source_metadata = {
                    "source_name": feed.source_name,
                    "source_file": filename,
                }
                records.append(
                    {
                        "record_id": 5 * len(records),
                        "record_text": line,
                        **source_metadata,
                    }
                )
    rng.shuffle(records)
    return records


def _generate_core_tables(rng: random.Random) -> dict[str, list[dict]]:
    def sample_book_id() -> int:
        return int((BOOKS + 5) * rng.random() ** 3)

    pairs = [(sample_book_id(), rng.randrange(READERS + 3)) for _ in range(900)] + [
        (7, 1)
    ] * 550
    ratings = [
        (book, reader, rng.choice(["5.0", "4.5", "4.1", "4.0", "3.9", "0.5", "9.9"]))
        for book, reader in pairs
    ]
    ratings += [(book, 2, "4.5") for book in range(BOOKS)] + [
        (book, 3, "5.0") for book in range(10, BOOKS)
    ]
    ratings += [
        (BOOKS - 1 + i + offset, 100 + i, "4.0")
        for i in range(12)
        if i != 9
        for offset in (0, 1)
    ]
    return {
        "core_book": [
            {
                "book_id": book,
                "isbn10": rng.choice(
                    [make_isbn(book)] * 12
                    + [make_isbn(7), "123", make_isbn(book).lower() + " "]
                ),
                "publisher_id": rng.choice([None, 1, 1, 2]),
                "title": _generate_title(rng, book),
                "description": rng.choice(
                    ["About it.", "Dragons and goblins", *BLANKS]
                ),
                "published_year": rng.choice(
                    [None, 1449, 1450, 1994, 1999, 2200, 2201]
                ),
                "language_code": rng.choice([None, "en"]),
                "metadata_source": rng.choice(
                    ["combined", "combined", "ratings", "Combined"]
                ),
            }
            for book in range(BOOKS)
        ],
        "core_reader": [
            {
                "reader_id": reader,
                "source_user_id": rng.choice(
                    [f"rené{reader}"] * 6 + ["RENE0", "u" * 51, None]
                ),
            }
            for reader in range(READERS)
        ],
        "core_rating": [
            {
                "source_staging_rating_id": rating_id,
                "book_id": book,
                "reader_id": reader,
                "score": Decimal(score),
                "review_time": rng.choice(REVIEW_DAYS),
                "review_summary": rng.choice(["fine", "fine", *BLANKS]),
                "helpful_yes": rng.choice([None, 0, 1, 2, 3]),
                "helpful_total": rng.choice([None, 2, 3, 70_000, 2**32]),
            }
            for rating_id, (book, reader, score) in zip(
                rng.sample(range(10**6), len(ratings)), ratings
            )
        ],
        "core_author": [
            {
                "author_id": i,
                "author_name": f"Writer {i % 18}",
                "author_key": f"wr{'ií'[i % 2]}ter {i % 15}",
            }
            for i in range(20)
        ],
        "core_genre": [
            {
                "genre_id": i,
                "genre_name": f"{'lL'[i % 2]}abel {i % 7}",
                "canonical_genre": canonical_genre,
            }
            for i, canonical_genre in enumerate(["fiction", "history", "Sci-fi"] * 3)
        ],
        "core_book_author": [
            {"book_id": sample_book_id(), "author_id": rng.randrange(2, 23)}
            for _ in range(150)
        ],
        "core_book_genre": [
            {"book_id": sample_book_id(), "genre_id": rng.randrange(11)}
            for _ in range(150)
        ],
    }


def _generate_ops_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_rows(num_rows: int, **choices: Sequence) -> list[dict]:
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(num_rows)
        ]

    run_ids = [*range(40), *[7] * 20, None]
    counts = [-1, 0, 0, 1, 2, None]
    timestamps = [datetime(2025, 1, 1), None]
    table_names = [feed.staging_table for feed in FEEDS]
    texts = [None, "é" * 1000, "x" * 1001]
    return {
        "ops_ingestion_run": generate_rows(
            60,
            ingestion_run_id=range(36),
            source_name=[*(feed.source_name for feed in FEEDS), "other", None],
            status=["loaded"] * 6 + ["failed", "loading", "LOADED", None],
            rows_loaded=counts,
            rows_rejected=counts,
        ),
        "ops_staged_record": generate_rows(
            200,
            staging_id=range(6),
            source_table=table_names,
            ingestion_run_id=run_ids,
            title_raw=texts,
        ),
        "ops_rejected_record": generate_rows(
            200,
            rejected_record_id=range(500),
            ingestion_run_id=run_ids,
            source_table=[*table_names, table_names[0].upper(), "t" * 65, None],
            source_record_id=[*range(7), None],
            reason_code=["late", "LÁTE", "r" * 64, "r" * 65, None],
            disposition=["reject_record", "null_field", "Null_Field", None],
            reason_detail=texts,
            created_at=timestamps,
        ),
        "ops_transformation_run": generate_rows(
            20,
            transformation_run_id=range(25),
            **{feed.run_column: run_ids for feed in FEEDS},
            started_at=timestamps,
            status=["succeeded"] * 3 + ["failed", "running", "done", None],
            error_message=texts,
            books_loaded=counts,
            ratings_loaded=counts,
        ),
    }
