"""Tests for running corpus jobs from the command line."""

from __future__ import annotations

import pytest

from rollbook.llm.__main__ import main
from rollbook.llm.queries import licence_scan, read_corpus
from tests.support import assert_results_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("rollbook.llm.__main__.build_session", lambda master: spark)


def test_written_fingerprints_are_unique_per_distinct_text(spark, small_dir, tmp_path):
    main(["merkle_trees", small_dir, str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result")).join(
        read_corpus(spark, small_dir), "doc_id"
    )
    distinct_counts = {
        result_df.select(columns).distinct().count()
        for columns in (["text"], ["tree.hash"], ["text", "fingerprint"])
    }
    assert distinct_counts == {
        read_corpus(spark, small_dir).select("text").distinct().count()
    }


def test_job_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(["licence_scan", small_dir, str(tmp_path / "result")])
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "result")), licence_scan(spark, small_dir)
    )
