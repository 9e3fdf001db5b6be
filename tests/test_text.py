"""Tests for case and accent folding and search term matching."""

from __future__ import annotations

from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rollbook.functions.text import (
    fold_case_and_accents,
    full_name,
    matches_search_term,
)
from rollbook.operators.search import join_matches, limit_rows, match_terms
from rollbook.sources.parquet import create_local_df
from tests.support import sort_rows, collect_rows


def matches_brute_force(name: str, term: str) -> bool:
    pattern = f"%{term}%"

    @cache
    def matches_from(name_pos: int, pattern_pos: int) -> bool:
        if pattern_pos == len(pattern):
            return name_pos == len(name)
        if pattern[pattern_pos] == "%":
            return any(
                matches_from(next_pos, pattern_pos + 1)
                for next_pos in range(name_pos, len(name) + 1)
            )
        if name_pos == len(name):
            return False
        if pattern[pattern_pos] == "\\":
            return name[name_pos] == pattern[pattern_pos + 1] and matches_from(
                name_pos + 1, pattern_pos + 2
            )
        return pattern[pattern_pos] in ("_", name[name_pos]) and matches_from(
            name_pos + 1, pattern_pos + 1
        )

    return matches_from(0, 0)


def assert_matches_brute_force(spark, terms, names):
    matches_df = match_terms(
        create_local_df(spark, [(term,) for term in terms], "term string"),
        create_local_df(spark, enumerate(names), "id bigint, name string"),
    )
    pairs = product(terms, enumerate(names))
    assert collect_rows(matches_df) == sort_rows(
        (term, *row) for term, row in pairs if matches_brute_force(row[1], term)
    )


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("João CONCEIÇÃO", "joao conceicao"),
        ("Šžćę Łø ß", "szce łø ß"),
        ("İ", "i"),
        ("ΟΔΟΣ οδος", "οδοσ οδοσ"),
        ("Ёж ί", "ёж ί"),
        (" e\u0301\t", " e\u0301\t"),
        (None, None),
    ],
)
def test_fold_lowercases_and_strips_only_precomposed_latin_accents(spark, text, folded):
    assert spark.range(1).select(fold_case_and_accents(lit(text))).first()[0] == folded


@pytest.mark.parametrize(
    ("name", "term", "expected"),
    [
        ("Cálculo I", "CALCULO", True),
        ("Cálculo I", "", True),
        ("Cálculo I", None, True),
        ("Cálculo I", " cálculo", False),
        ("Física 100%", "f_sica", True),
        ("Física 100%", "\\%", True),
        ("Cálculo I", "\\%", False),
        ("Física 100%", "100\\", True),
        ("100% Física", "100\\", False),
        ("Valdorão", "\\v\\al", True),
        ("A\\B", "A\\B", False),
        ("A\\B", "A\\\\B", True),
        ("a\nb", "a_b", True),
        ("a🌱b", "a_b", True),
        ("a🌱b", "a__b", False),
        ("abc", "a.*_", False),
        ("a" * 255, "a%" * 30 + "b", False),
    ],
)
def test_matches_search_term(spark, name, term, expected):
    assert (
        spark.range(1).select(matches_search_term(lit(name), term)).first()[0]
        is expected
    )


def test_match_terms_agrees_with_brute_force_on_all_short_terms(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("a%_\\", repeat=length)
    ]
    assert_matches_brute_force(spark, texts, [text for text in texts if len(text) < 4])


TEXTS = st.text("aab %_\\.$([|\n🌱", max_size=20)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(names=st.lists(TEXTS, min_size=10, max_size=30))
def test_match_terms_agrees_with_brute_force_on_name_substrings(spark, names):
    terms = {
        name[start:end]
        for name in names
        for start, end in product((0, 1, 3), (2, 7, 12, None))
    }
    assert_matches_brute_force(spark, terms, names)


def test_full_name_is_null_when_a_name_part_is_null(spark):
    users_df = create_local_df(
        spark, [("Ana", "Lima"), ("Ana", None)], "firstname string, lastname string"
    )
    assert collect_rows(users_df.select(full_name())) == [(None,), ("Ana Lima",)]


def test_limit_rows_keeps_lowest_ids(spark):
    df = spark.range(30, 0, -1).withColumn("odd", col("id") % 2)
    assert collect_rows(limit_rows(df, 2)) == [(1, 1), (2, 0)]
    assert collect_rows(limit_rows(df, 2, per=["odd"])) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


@pytest.mark.parametrize("matched", [0, 3, 4])
def test_join_matches_equals_inner_join_on_both_sides_of_threshold(spark, matched):
    history_df = spark.range(50).withColumn("key", col("id") % 10)
    matches_df = spark.range(matched).select(
        col("id").alias("key"), lit("name").alias("name")
    )
    assert collect_rows(
        join_matches(history_df, matches_df, "key", few=3)
    ) == collect_rows(history_df.join(matches_df, "key"))
