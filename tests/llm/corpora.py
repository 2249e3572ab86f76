"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from bindery.sources.tables import create_inline_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "bucket",
    "spans",
    "kept",
    "words",
    "fingerprint",
    "n_tokens",
    "copies",
    "ids",
    "point",
    "size",
)

Document = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random multiline text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "to",
        "mi",
        "ren",
        "sol",
        "ué",
        "an",
        "Be",
        "lo",
        "ther",
        "in",
        "ost",
    ]
    parts = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice(" " * 14 + "\n")
        for _ in range(num_words)
    )
    return "".join(parts).rstrip()


def make_edge_case_documents() -> list[Document]:
    """Build edge cases: nulls, blanks, duplicate rows and IDs, unusual characters, and long texts with and without spaces."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (None, generate_text(900, 60)),
        (None, None),
        (-5, generate_text(901, 90)),
        (-5, generate_text(901, 90)),
        (-6, generate_text(902, 40)),
        (-6, generate_text(903, 40)),
        (
            -7,
            "  ÉCOLE École\u00a0nbsp\x1cfs \x00nul 漢字 🙂 It's <|endoftext|> x\u2028y\n",
        ),
        (2**40, generate_text(904, 9000)),
        (-8, "ab" * 3000),
        (-9, "again " * 4500),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns that collide with internal column names."""
    df = create_inline_table(spark, rows, "doc_id long, text string").repartition(3)
    metadata_columns = {
        "lang": lit("en"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return df.withColumns(
        metadata_columns | {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
