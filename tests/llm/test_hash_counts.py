"""Tests for hash counting with single-level and multi-level bucketing."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from rollbook.llm import blocks, hash_counts, queries
from rollbook.llm.hash_counts import Listing, find_duplicate_hashes
from tests.llm.support import make_corpus_from_texts, run_reference_sql
from tests.support import assert_results_equal, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    ("fan_out", "levels"), [(hash_counts.FAN_OUT, 1), (3, 2), (2, 3)]
)
def test_each_block_receives_global_counts_of_its_duplicate_hashes(
    spark, monkeypatch, fan_out, levels
):
    def extract_hashes(block):
        hashes, counts = np.unique(
            np.array(block["text"][0].as_py().split(), np.uint64), return_counts=True
        )
        return Listing(
            hashes,
            hashes,
            np.arange(len(hashes)),
            counts,
            (block["key"][0].as_py(), hashes),
        )

    def build_output(context, duplicates):
        key, block_hashes = context
        columns = {
            "own": block_hashes[duplicates.places],
            "hash": duplicates.hashes,
            "total": duplicates.totals,
        }
        return {
            "key": [key] * len(duplicates.places),
            **columns,
            "witness": duplicates.witnesses.view(np.int64),
        }

    monkeypatch.setattr(hash_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    rng = Random(0)
    hash_pool = [rng.getrandbits(63) for _ in range(300)]
    hashes_per_doc = [
        [hash_pool[0], *rng.choices(hash_pool, k=size)] for size in range(25)
    ] + [[]]
    texts_df = make_corpus_from_texts(
        spark, [" " + " ".join(map(str, doc_hashes)) for doc_hashes in hashes_per_doc]
    ).withColumnRenamed("doc_id", "key")
    duplicates_df = find_duplicate_hashes(
        texts_df,
        extract_hashes,
        build_output,
        "key long, own long, hash long, total long, witness long",
        True,
    )
    assert get_physical_plan(duplicates_df).count("Exchange") == 2 * levels

    totals = Counter(value for doc_hashes in hashes_per_doc for value in doc_hashes)
    rows = collect_rows(duplicates_df)
    expected = [
        (key, value, value, totals[value])
        for key, doc_hashes in enumerate(hashes_per_doc)
        for value in sorted(set(doc_hashes))
    ]
    assert [row[:4] for row in rows] == [row for row in expected if row[3] > 1]
    assert len({(row[2], row[4]) for row in rows}) == len({row[2] for row in rows})


@pytest.mark.parametrize(
    "job", [queries.substring_dedup, queries.jaccard_join], ids=lambda job: job.__name__
)
def test_multi_level_bucketing_matches_reference_sql(
    spark, small_dir, monkeypatch, job
):
    monkeypatch.setattr(hash_counts, "FAN_OUT", 3)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    assert_results_equal(
        job(spark, small_dir), run_reference_sql(small_dir, job.__name__)
    )
