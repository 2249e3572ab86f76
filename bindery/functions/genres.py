"""Mapping of free-text genre labels to canonical genres."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Canonical genres and their keywords, in priority order.
GENRE_TAXONOMY = {
    "sci-fi": ("science fiction", "sci-fi", "scifi"),
    "children": ("juvenile fiction", "children", "picture book"),
    "young-adult": ("young adult", "teen"),
    "romance": ("romance",),
    "fantasy": ("fantasy",),
    "mystery": ("mystery", "detective"),
    "thriller": ("thriller", "suspense"),
    "horror": ("horror",),
    "biography": ("biograph", "memoir"),
    "history": ("histor",),
    "business-economics": ("business", "econom", "finance"),
    "health-fitness": ("health", "fitness", "nutrition"),
    "medical": ("medical", "medicine"),
    "psychology": ("psychology",),
    "self-help": ("self-help", "self help"),
    "religion-spirituality": ("religion", "spiritual", "christian"),
    "technology-computers": ("computer", "programming", "software", "technology"),
    "science": ("science",),
    "fiction": ("fiction",),
}
OTHER_GENRE = "other"


def canonical_genre(
    label_key: Column, taxonomy: Mapping[str, Sequence[str]] = GENRE_TAXONOMY
) -> Column:
    """Return the first genre with a keyword that is a substring of the label's match key, or ``OTHER_GENRE``."""
    matches = [
        when(label_key.contains(keyword), genre)
        for genre, keywords in taxonomy.items()
        for keyword in keywords
    ]
    return coalesce(*matches, lit(OTHER_GENRE))
