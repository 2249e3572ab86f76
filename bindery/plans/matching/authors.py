"""Entity resolution for author names.

The model splits author lists on every comma and only merges case and accent variants. This module also
reorders ``Last, First`` names and matches misspelled and abbreviated names to their most likely canonical name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from bindery.functions.scores import sum_columns
from bindery.functions.text import match_key, normalize_whitespace, trim_to_null
from bindery.operators.edit_distance import near_matches
from bindery.operators.graphs import connected_components
from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group
from bindery.sources.scratch import checkpoint
from bindery.sources.tables import union_all

# Matches initials, alone or after given names. These are not a complete name, so they belong to the preceding surname.
_ENDS_IN_INITIAL = r"(?:^|[ .-])\p{L}\p{M}*\.$|^\p{Lu}\p{M}*(?: \p{Lu}\p{M}*)*$"


def resolve_authors(records: DataFrame) -> DataFrame:
    """Resolve each author name in the catalogue records (``title_raw``, ``author_raw``) to a person.

    A person's canonical name is their most frequent one. ``match_rule`` records how a name was matched to
    another: ``misspelling``, ``initials``, or null if it was not matched.
    """
    author_lists = records.groupBy(
        trim_to_null(match_key(normalize_whitespace("title_raw"))).alias("title"),
        _split_author_list().alias("entries"),
    )
    author_lists = checkpoint(author_lists.agg(count("*").alias("mentions")))
    credits = checkpoint(
        _parse_author_credits(author_lists).withColumn("author_key", match_key("name"))
    )
    spellings = credits.groupBy("author_key", "name").agg(
        *sum_columns("mentions"), count_distinct("title").alias("titles")
    )
    names = checkpoint(
        spellings.groupBy("author_key").agg(
            _most_frequent_spelling("name"), *sum_columns("mentions", "titles")
        )
    )

    candidates = _match_misspellings(names, credits).unionByName(
        _match_abbreviations(names, credits)
    )
    matches = checkpoint(
        first_per_group(candidates, ["author_key"], ["match_rule", "stands_for"])
    )
    components = connected_components(matches.select("author_key", "stands_for")).toDF(
        "author_key", "group"
    )
    members = checkpoint(
        names.join(components, "author_key", "left")
        .join(matches, "author_key", "left")
        .withColumn("group", coalesce("group", "author_key"))
    )
    people = members.groupBy("group").agg(
        _most_frequent_spelling("name").alias("person_name"),
        count("*").alias("person_names"),
    )
    return lookup_join(members, people, "group", spread_by="author_key").select(
        "author_key",
        col("name").alias("author_name"),
        "mentions",
        "match_rule",
        match_key("person_name").alias("person_key"),
        "person_name",
        "person_names",
    )


def _split_author_list() -> Column:
    """Split ``author_raw`` on commas and drop empty entries."""
    return array_remove(split(trim(normalize_whitespace("author_raw")), " ?, ?"), "")


def _parse_author_credits(author_lists: DataFrame) -> DataFrame:
    """Return one row per author ``name`` in each ``list``, with the list's ``title`` and ``mentions``.

    Two adjacent entries are either two authors or one ``Last, First`` name. They are merged if the second
    ends in an initial, if the merged name equals or abbreviates a name seen elsewhere, or if one entry
    is a single word and a name on the same title abbreviates the merged name.
    """
    author_lists = author_lists.withColumn("list", struct("title", xxhash64("entries")))
    entries = author_lists.select(
        "list", "title", posexplode("entries").alias("place", "entry"), "entries"
    )
    next_entry = get("entries", col("place") + 1)
    pairs = entries.select(
        "list", "title", "place", "entry", next_entry.alias("following")
    ).dropna(subset=["following"])
    pairs = checkpoint(
        pairs.withColumn(
            "words", _tokenize_name(match_key(concat_ws(" ", "following", "entry")))
        )
    )
    known_names = checkpoint(
        entries.select(
            "title", _tokenize_name(match_key("entry")).alias("words")
        ).filter(size("words") > 1)
    )

    full_form = concat_ws(" ", "words").alias("form")
    short_form = explode(_abbreviated_variants()).alias("form")
    has_single_word = ~col("entry").contains(" ") | ~col("following").contains(" ")
    known_forms = checkpoint(known_names.select(short_form).distinct())
    forms_by_title = known_names.select("title", full_form).distinct()
    rule_matches = [
        pairs.filter(col("following").rlike(_ENDS_IN_INITIAL)),
        lookup_join(
            pairs.select("*", full_form),
            known_forms,
            "form",
            spread_by="list",
            how="left_semi",
        ),
        pairs.filter(has_single_word)
        .select("*", short_form)
        .join(forms_by_title, ["title", "form"]),
    ]
    inverted_pairs = union_all(
        matches.select("list", "place") for matches in rule_matches
    ).groupBy("list")
    # An entry can belong to only one name, so the leftmost pair takes precedence when pairs overlap.
    non_overlapping_positions = aggregate(
        sort_array(collect_set("place")),
        array().cast("array<int>"),
        lambda acc, pos: when(array_contains(acc, pos - 1), acc).otherwise(
            array_append(acc, pos)
        ),
    )
    parsed = author_lists.join(
        inverted_pairs.agg(non_overlapping_positions.alias("turned")), "list", "left"
    )
    parsed = parsed.select("*", posexplode("entries").alias("place", "entry"))
    name = concat_ws(
        " ", when(array_contains("turned", col("place")), next_entry), "entry"
    )
    is_given_name = array_contains("turned", col("place") - 1).eqNullSafe(True)
    return parsed.filter(~is_given_name).select(
        "list", "title", "mentions", name.alias("name")
    )


def _tokenize_name(name: Column | str) -> Column:
    return array_remove(split(name, "[ .]"), "")


def _abbreviated_variants() -> Column:
    """Generate variants of a multi-word name in ``words``, optionally using initials or omitting middle names."""
    first = col("words")[0]
    last = element_at("words", -1)
    middle = F.slice("words", 2, size("words") - 2)
    middle_forms = (
        middle,
        transform(middle, lambda word: word.substr(1, 1)),
        array().cast("array<string>"),
    )
    given_forms = (first, first.substr(1, 1))
    variants = [
        concat_ws(" ", given_form, middle_form, last)
        for given_form in given_forms
        for middle_form in middle_forms
    ]
    return when(size("words") > 1, array_distinct(array(*variants)))


def _most_frequent_spelling(column: str) -> Column:
    """Select the spelling with the most mentions, preferring one that is not all uppercase on ties."""
    return min_by(
        column, struct(-col("mentions"), col(column) == upper(column), column)
    ).alias(column)


def _match_misspellings(names: DataFrame, credits: DataFrame) -> DataFrame:
    """Match a name to a more frequent one that differs by one substitution, deletion, insertion or transposition.

    Different people can have equally similar names, so a match needs further evidence. Either both names share
    a title, or the rarer name has at most one title and differs only by a unique surname, while the other has
    at least three titles. Names that co-occur in an author list are never matched.
    """
    keys = names.select("author_key")
    sorted_chars = [
        sort_array(split(column, "")) for column in ("left_text", "right_text")
    ]
    is_typo = (col("edit_distance") == 1) | (
        (col("edit_distance") == 2) & (sorted_chars[0] == sorted_chars[1])
    )
    pairs = (
        near_matches(keys, keys, 2)
        .filter(is_typo)
        .drop("edit_distance")
        .toDF("author_key", "stands_for")
    )
    usage = names.select(
        "author_key", struct("titles", "mentions", "author_key").alias("usage")
    )
    pairs = pairs.join(usage, "author_key").join(
        usage.toDF("stands_for", "other_usage"), "stands_for"
    )
    pairs = checkpoint(pairs.filter(col("usage") < col("other_usage")))

    source_credits = checkpoint(
        lookup_join(
            credits.select("author_key", "title", "list"), pairs, "author_key", "list"
        )
    )
    target_credits = credits.withColumnRenamed("author_key", "stands_for")
    same_title_pairs = source_credits.join(
        target_credits, ["stands_for", "title"], "left_semi"
    ).drop("title", "list")
    same_list_pairs = source_credits.join(
        target_credits, ["stands_for", "list"], "left_semi"
    )

    def extract_surname(column: str) -> Column:
        return substring_index(column, " ", -1).alias("surname")

    given_names = [
        regexp_extract(column, "^.* ", 0) for column in ("author_key", "stands_for")
    ]
    is_rare_variant = (col("usage.titles") <= 1) & (col("other_usage.titles") > 2)
    unique_surnames = (
        names.groupBy(extract_surname("author_key")).count().filter("count = 1")
    )
    rare_variants = pairs.filter(
        is_rare_variant & (given_names[0] == given_names[1]) & (given_names[0] != "")
    )
    rare_variants = (
        rare_variants.select("*", extract_surname("author_key"))
        .join(unique_surnames, "surname", "left_semi")
        .drop("surname")
    )

    candidates = same_title_pairs.unionByName(rare_variants).join(
        same_list_pairs, ["author_key", "stands_for"], "left_anti"
    )
    best_matches = first_per_group(candidates, ["author_key"], [desc("other_usage")])
    return best_matches.select(
        "author_key", "stands_for", lit("misspelling").alias("match_rule")
    )


def _match_abbreviations(names: DataFrame, credits: DataFrame) -> DataFrame:
    """Match an abbreviated name to its expansion, if that is unique overall or among names that share a title with it.

    An expansion that is itself an abbreviation of another name is excluded from the candidates.
    """
    tokenized = names.select("author_key", _tokenize_name("author_key").alias("words"))
    observed_forms = tokenized.select(
        "author_key", concat_ws(" ", "words").alias("form")
    )
    expansions = tokenized.select(
        col("author_key").alias("stands_for"),
        concat_ws(" ", "words").alias("full_form"),
        explode(_abbreviated_variants()).alias("form"),
    )
    short_forms = (
        expansions.filter("form <> full_form")
        .select(col("form").alias("full_form"))
        .distinct()
    )
    expansions = checkpoint(expansions.join(short_forms, "full_form", "left_anti"))

    titles = checkpoint(credits.select("author_key", "title").dropna().distinct())
    forms_by_title = (
        lookup_join(titles, observed_forms, "author_key", spread_by="title")
        .select("title", "form")
        .distinct()
    )
    expansions_by_title = lookup_join(
        titles.toDF("stands_for", "title"), expansions, "stands_for", spread_by="title"
    )
    same_title_expansions = expansions_by_title.join(forms_by_title, ["title", "form"])

    def filter_unambiguous(candidates: DataFrame) -> DataFrame:
        is_unambiguous = (F.min("full_form") == F.max("full_form")).alias("is_clear")
        return (
            candidates.groupBy("form")
            .agg(F.min("stands_for").alias("stands_for"), is_unambiguous)
            .filter("is_clear")
        )

    unambiguous_expansions = filter_unambiguous(expansions).unionByName(
        filter_unambiguous(same_title_expansions)
    )
    matches = observed_forms.join(unambiguous_expansions, "form").filter(
        col("author_key") != col("stands_for")
    )
    return matches.select(
        "author_key", "stands_for", lit("initials").alias("match_rule")
    )
