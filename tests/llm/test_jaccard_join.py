"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit, when

from rollbook.llm import blocks, jaccard_join, queries
from rollbook.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from rollbook.llm.shingle_sets import bitmap_signature
from tests.llm.support import (
    make_corpus,
    make_corpus_from_texts,
    random_text,
    run_reference_sql,
    split_words,
)
from tests.support import assert_results_equal, get_physical_plan, collect_rows


def make_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def links_among(shingle_sets, percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def expected_clusters(texts, width, percent):
    shingle_sets = [make_shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in links_among(shingle_sets, percent):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicates(seed):
    """Generate near-duplicates by making small edits to earlier texts, so many pairs fall near the threshold."""
    rng = Random(seed)
    texts = [
        random_text(text_seed, length).split()
        for text_seed, length in enumerate([3, 8, 30, 45, 60, 200])
    ]
    for i in range(150):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(3)] = random_text(
            1000 + i, rng.randrange(4)
        ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [*map(" ".join, texts), None, None, "", " \n", "Ab  É", "aB\tÉ", "ab é"]


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(jaccard_join, "SETS_PER_TASK", 4)
    texts = make_near_duplicates(percent)
    assert collect_rows(
        find_near_duplicate_groups(make_corpus_from_texts(spark, texts), width, percent)
    ) == expected_clusters(texts, width, percent)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicates(1)
    shingle_sets = [make_shingles(text, 5) for text in texts]
    pairs_df, membership_df = find_similar_pairs(make_corpus_from_texts(spark, texts))
    set_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert collect_rows(membership_df) == list(enumerate(set_ids))
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in links_among(shingle_sets, 75)
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert collect_rows(pairs_df.select("set_a", "set_b", "overlap")) == expected


def test_threshold_is_inclusive_and_lowest_doc_id_is_kept(spark):
    rows = [
        (5, "a b c d e f g"),
        (3, "a b c d e f g h"),
        (None, "a b c d e f g"),
        (4, "a b c d e f"),
    ]
    rows += [(7, None), (7, None), (8, None), (None, "alone")]
    expected = [
        (None, "alone"),
        (3, "a b c d e f g h"),
        (4, "a b c d e f"),
        (7, None),
        (8, None),
    ]
    assert collect_rows(drop_near_duplicates(make_corpus(spark, rows))) == expected


def test_large_near_duplicate_group_avoids_pair_explosion(spark):
    # Enumerating all pairs would produce 200 million rows.
    near_duplicates_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{random_text(1, 40)} ', id DIV 2, ' ', id) AS text"
    )
    assert collect_rows(
        find_near_duplicate_groups(near_duplicates_df)
        .select("component_id", "component_size")
        .distinct()
    ) == [(0, 20_000)]


def test_duplicate_rows_do_not_produce_duplicate_pairs(spark):
    rows = [(1, random_text(1, 40))] * 3 + [(2, f"{random_text(1, 40)} end")] * 4
    pairs_df, membership_df = find_similar_pairs(make_corpus(spark, rows))
    assert collect_rows(pairs_df.select("overlap")) == [(36,)]
    assert collect_rows(
        membership_df.groupBy("doc_id").agg(count("*"), count_distinct("set_id"))
    ) == [(1, 3, 1), (2, 4, 1)]


def test_skewed_duplicate_rows_are_pruned_before_shuffle(spark):
    doc_id = when(col("id") % 3 < 2, col("id") % 3).otherwise(col("id"))
    text = when(doc_id < 2, concat_ws(" ", lit(random_text(1, 40)), doc_id)).otherwise(
        doc_id.cast("string")
    )
    deduplicated_df = drop_near_duplicates(
        spark.range(30_000).select(doc_id.alias("doc_id"), text.alias("text"))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(2, 30_000, 3),
    ]
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(deduplicated_df))


def test_signature_hamming_distance_is_bounded_by_symmetric_difference():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 300, np.uint64)
    for offset in (0, 1, 10, 100):
        signature_a = bitmap_signature(hashes[: 300 - offset], 300)
        signature_b = bitmap_signature(hashes[offset:], 300)
        assert (
            offset
            <= np.bitwise_count((signature_a ^ signature_b).view(np.uint64)).sum()
            <= 2 * offset
        )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_results_equal(
        queries.jaccard_join(spark, medium_dir),
        run_reference_sql(medium_dir, "jaccard_join"),
    )
