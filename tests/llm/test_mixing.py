"""Tests for source mixing: token budgets against hand-computed values, and sampling against a sort-based reference."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from rollbook.llm import mixing
from rollbook.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    compute_leaf_budgets,
    mix_sources,
)
from rollbook.sources.parquet import create_local_df
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import sort_rows, collect_rows

SUPPLY = {
    ("en", "blogs"): 10,
    ("en", "forums"): 1000,
    ("de", "blogs"): 1000,
    ("en", "novels"): 100,
    (None, None): 500,
}
RECIPE = MixtureConfig(
    domains={"web": ["blogs", "forums"], "books": ["novels"]},
    weights={("other",): 0, (WILDCARD, "en"): 3},
)


def compute_budgets(spark, **overrides):
    documents_df = create_local_df(
        spark,
        [(0, "", *leaf, tokens) for leaf, tokens in SUPPLY.items()],
        DOCUMENTS_SCHEMA,
    )
    budgets_df = compute_leaf_budgets(
        documents_df, replace(RECIPE, **overrides), col("n_chars")
    ).select("lang", "source", "budget")
    budget_by_leaf = {
        (lang, source): budget for lang, source, budget in budgets_df.collect()
    }
    return [budget_by_leaf[leaf] for leaf in SUPPLY]


def test_shortfall_is_redistributed_to_siblings_first(spark):
    assert compute_budgets(spark, tokens=160) == [10, 50, 20, 80, 0]


def test_remaining_shortfall_propagates_to_ancestors(spark):
    assert compute_budgets(spark, tokens=500) == [10, 290, 100, 100, 0]
    assert compute_budgets(spark, tokens=1700) == [10, 1000, 590, 100, 0]


def test_max_epochs_caps_budgets(spark):
    assert compute_budgets(spark, tokens=10**9, max_epochs=3) == [
        30,
        3000,
        3000,
        300,
        0,
    ]


@pytest.mark.parametrize(
    ("seed", "broadcast_bytes"), [(1, mixing.BROADCAST_BYTES), (2, 0)]
)
def test_each_leaf_samples_shortest_prefix_that_meets_its_budget(
    spark, monkeypatch, seed, broadcast_bytes
):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", broadcast_bytes)
    leaves = [("en", "forums")] * 6 + [("de", "blogs"), ("en", "novels"), (None, None)]
    rows = [
        (doc_id, "word " * (doc_id % 11), *leaves[doc_id % 9], 0)
        for doc_id in range(600)
    ] + [(600, *[None] * 4)]
    documents_df = create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    config = replace(
        RECIPE, weights={("books",): 2}, share=0.7, max_epochs=4, seed=seed
    )

    remaining_budgets = {
        (row.lang, row.source): row.budget
        for row in compute_leaf_budgets(documents_df, config).collect()
    }
    candidates_df = documents_df.withColumn("epoch", explode(expr("sequence(0L, 3L)")))
    expected = []
    for row in candidates_df.orderBy(
        "epoch", xxhash64(lit(seed), "epoch", xxhash64("doc_id", "text"))
    ).collect():
        if row.text and remaining_budgets[row.lang, row.source] > 0:
            remaining_budgets[row.lang, row.source] -= len(row.text.split())
            expected.append((row.doc_id, row.epoch))
    assert max(epoch for _, epoch in expected) > 1
    assert collect_rows(
        mix_sources(documents_df.repartition(5), config).select("doc_id", "epoch")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "wrong", [{"share": -1}, {"max_epochs": 0}, {"weights": {("web",): -1}}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError, match="cannot be negative"):
        MixtureConfig(**wrong)
