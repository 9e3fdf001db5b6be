"""Tests for Merkle tree fingerprints: root hashes against a plain Python reference, and tree diffs."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from rollbook.llm.fingerprints import (
    compare_trees,
    compare_versions,
    fingerprint_documents,
)
from rollbook.sources.parquet import create_local_df
from rollbook.sources.scratch import materialize
from tests.llm.support import random_sentences, make_corpus_from_texts
from tests.support import collect_rows


def split_sentences(text):
    return re.split(r"\n|(?<=[.!?]) ", text)


def root_of(text):
    def hash_node(level, parts):
        return sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for line in text.split("\n"):
        sections[-1].append(
            hash_node(
                "paragraph",
                [hash_node("sentence", sentence) for sentence in split_sentences(line)],
            )
        )
        if not line or sections[-1][-1] < "4":
            sections.append([])
    return hash_node(
        "document", [hash_node("section", section) for section in sections if section]
    )


def compare_pairs(spark, pairs):
    pairs_df = create_local_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, text string, new string",
    )
    compared_df = compare_versions(pairs_df, ["new"]).select(
        "at", "against_new", "against_new.likeness"
    )
    return [row[1:] for row in collect_rows(compared_df)]


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        "",
        "\n",
        " ",
        "a. b",
        "a.\nb",
        "a.  b",
        "a.b",
        "a. b\n",
        "b\na.",
        "🌱",
        "\n".join(random_sentences(1, 60)),
    ]
    fingerprinted_df = fingerprint_documents(
        make_corpus_from_texts(spark, [*texts, None])
    )
    roots = [
        root
        for _, root in collect_rows(fingerprinted_df.select("doc_id", "fingerprint"))
    ]
    assert roots == [*map(root_of, texts), root_of("")]
    assert len(set(roots)) == len(texts)


def test_tree_diff_locates_edits(spark):
    old = [" ".join(random_sentences(seed, 3)) for seed in range(30)]
    changed = [
        *old[:17],
        old[17].replace(random_sentences(17, 3)[1], "Another sentence."),
        *old[18:],
    ]
    versions = [old, changed, ["A new start.", *old], old[:-1], old[::-1]]
    positions = [
        [
            [(leaf["paragraph"], leaf["sentence"]) for leaf in diff[change_type]]
            for change_type in ("removed", "added")
        ]
        for diff, _ in compare_pairs(
            spark, [("\n".join(old), "\n".join(new)) for new in versions]
        )
    ]
    assert positions == [
        [[], []],
        [[(17, 1)], [(17, 1)]],
        [[], [(0, 0)]],
        [[(29, 0), (29, 1), (29, 2)], []],
        [[], []],
    ]


def test_null_versions_are_treated_as_empty(spark):
    results = compare_pairs(
        spark, [(None, ""), ("", None), (None, None), (None, "New."), ("Old.", None)]
    )
    assert [similarity for _, similarity in results] == [1, 1, 1, 0, 0]
    assert [diff["fingerprint"] for diff, _ in results] == list(
        map(root_of, ["", "", "", "New.", ""])
    )


def test_materialized_trees_can_be_diffed_without_source_text(spark):
    def materialize_tree(column_name, text):
        return materialize(
            fingerprint_documents(make_corpus_from_texts(spark, [text])).select(
                "doc_id", col("tree").alias(column_name)
            )
        )

    trees_df = materialize_tree("old", "One. Two.\nThree.").join(
        materialize_tree("new", "One.\nThree."), "doc_id"
    )
    ((diff,),) = trees_df.select(compare_trees(col("old"), col("new"))).collect()
    assert (
        [(leaf["paragraph"], leaf["sentence"]) for leaf in diff["removed"]],
        diff["added"],
    ) == ([(0, 1)], [])


def test_similarity_is_length_weighted_dice_over_sentences(spark):
    def total_length(counts):
        return sum((len(sentence) + 1) * count for sentence, count in counts.items())

    rng = Random(0)
    fragments = ["One. ", "Twö! ", "three", "\n", "One.\n"]
    pairs = [
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2)]
        for _ in range(100)
    ]
    for pair, (_, similarity) in zip(pairs, compare_pairs(spark, pairs), strict=True):
        old, new = (Counter(split_sentences(text)) for text in pair)
        assert similarity == pytest.approx(
            2 * total_length(old & new) / (total_length(old) + total_length(new))
        )
