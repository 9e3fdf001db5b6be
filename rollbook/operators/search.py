"""Name search over users and courses, for a single term or a DataFrame of terms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    contains,
    explode,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    rlike,
    split,
    struct,
    transform,
    when,
)

from rollbook.functions.text import (
    SPECIAL_CHARACTERS,
    contains_pattern,
    fold_case_and_accents,
    full_name,
    matches_search_term,
)
from rollbook.operators.skew import skew_join
from rollbook.sources.scratch import materialize

MAX_SUGGESTIONS = 10

# Maximum number of matches to broadcast and push down as a filter on the history scan.
MAX_BROADCAST_MATCHES = 1000

# Lengths of the n-grams used as join keys between terms and names, longest first.
ANCHOR_LENGTHS = (8, 4, 2, 1)


def match_user_name(users: DataFrame, term: str | None) -> DataFrame:
    """Return users whose full name matches ``term``. A match may span the first and last name."""
    return users.filter(matches_search_term(full_name(), term))


def match_course_name(courses: DataFrame, term: str | None) -> DataFrame:
    """Return courses whose full name matches ``term``."""
    return courses.filter(matches_search_term("fullname", term))


def join_matches(
    history: DataFrame, matches: DataFrame, key: str, few: int = MAX_BROADCAST_MATCHES
) -> DataFrame:
    """Join a history table to the users or courses matched by a search.

    The optimizer cannot estimate a search's selectivity and would shuffle the whole history even for
    one student, so the search is evaluated first. Up to ``few`` matches are pushed down to the scan
    as a filter and broadcast. Larger results are materialized so that Spark can choose the join
    strategy from their actual size.
    """
    collected_matches = matches.limit(few + 1).toArrow()
    if collected_matches.num_rows > few:
        return history.join(materialize(matches), key)
    filtered_history = history.filter(col(key).isin(collected_matches[key].to_pylist()))
    return filtered_history.join(
        broadcast(
            history.sparkSession.createDataFrame(collected_matches, matches.schema)
        ),
        key,
    )


def limit_rows(
    df: DataFrame, limit: int = MAX_SUGGESTIONS, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``limit`` rows with the lowest ids, overall or for each ``per`` group.

    In both cases, each task applies the limit locally before the shuffle.
    """
    if not per:
        return df.orderBy("id").limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy("id"))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def _anchor_ngram(term_col: str) -> Column:
    """Return an n-gram that every matching name must contain. It is empty or has a length in ``ANCHOR_LENGTHS``."""
    literals = split(term_col, SPECIAL_CHARACTERS)
    literals_with_length = transform(
        literals, lambda text: struct(length(text).alias("size"), text.alias("text"))
    )
    longest = array_max(literals_with_length)
    suffixes = (
        when(longest["size"] >= size, right(longest["text"], lit(size)))
        for size in ANCHOR_LENGTHS
    )
    first_escaped_char = regexp_extract(concat(term_col, lit("%")), r"\\(.)", 1)
    return coalesce(*suffixes, first_escaped_char)


def explode_name_ngrams(names: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Explode each case- and accent-folded name into its distinct n-grams (``_piece``) of the given lengths."""

    def extract_ngrams(size: int) -> Column:
        return regexp_extract_all("_folded", lit(f"(?s)(?=(.{{{size}}}))."), 1)

    # Each name explodes into dozens of rows, so even a small input is worth repartitioning.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folded_names = names.repartition(num_partitions, "id").withColumn(
        "_folded", fold_case_and_accents("name")
    )
    all_ngrams = concat(array().cast("array<string>"), *map(extract_ngrams, lengths))
    return folded_names.select(
        *names.columns, explode(array_distinct(all_ngrams)).alias("_piece")
    )


def match_terms(
    terms: DataFrame,
    names: DataFrame,
    within: Sequence[str] = (),
    lowest: int | None = None,
) -> DataFrame:
    """Return each ``term`` with the ``id`` and ``name`` of every match that has the same ``within`` values.

    ``lowest`` limits each term to that many matches, keeping those with the lowest ids.

    Terms must be distinct and already case- and accent-folded. To avoid a cross join, each term is
    joined to the names that contain its anchor n-gram. The full term is then tested against those
    candidates, so the result is exact. Wildcard-only terms need only a minimum-length check.
    Only the distinct anchor lengths and minimum lengths are collected to the driver.
    """
    anchored_terms = terms.withColumn("_piece", _anchor_ngram("term"))
    anchored_terms = anchored_terms.withColumn(
        "_least", when(col("_piece") == "", length(replace("term", lit("%"))))
    )
    distinct_lengths = (
        anchored_terms.select(length("_piece"), "_least").distinct().collect()
    )

    pattern = when(col("term").rlike(SPECIAL_CHARACTERS), contains_pattern("term"))
    name_ngrams = explode_name_ngrams(
        names, sorted(size for size, _ in distinct_lengths if size)
    )
    candidates = skew_join(
        name_ngrams, anchored_terms.withColumn("_pattern", pattern), [*within, "_piece"]
    )
    is_match = when(
        isnull("_pattern"), contains(fold_case_and_accents("name"), "term")
    ).otherwise(rlike(fold_case_and_accents("name"), "_pattern"))
    matches = candidates.filter(is_match).select(*terms.columns, "id", "name")

    if min_lengths := sorted(
        min_length for size, min_length in distinct_lengths if not size
    ):
        join_keys = [*within, "_least"]
        names_by_length = names.withColumn("_least", explode(lit(min_lengths)))
        names_by_length = names_by_length.filter(length("name") >= col("_least"))
        wildcard_matches = (
            limit_rows(names_by_length, lowest, per=join_keys)
            if lowest
            else names_by_length
        )
        matches = matches.union(
            wildcard_matches.join(anchored_terms, join_keys).select(*matches.columns)
        )
    return limit_rows(matches, lowest, per=[*within, "term"]) if lowest else matches
