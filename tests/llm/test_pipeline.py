"""End-to-end tests for the five-stage corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from rollbook.llm.queries import TABLE_SCHEMAS, read_corpus
from rollbook.sources.parquet import create_local_df
from rollbook.sources.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, random_sentences, random_text
from tests.support import collect_rows


def write_data_folder(spark, data_dir, texts, labels):
    documents = [
        (doc_id, text, "en", "src1", len(text or "")) for doc_id, text in texts.items()
    ]
    create_local_df(spark, documents, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, TABLE_SCHEMAS["labels"]).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a synthetic corpus of 30 clean documents, plus low-quality and duplicate ones with ids from 100."""
    texts = {
        doc_id: "\n".join(random_sentences(doc_id, 12)) for doc_id in range(29)
    } | {29: random_text(29, 200)}
    texts |= {
        doc_id: random_text(doc_id, 60).replace(" ", " # ")
        for doc_id in range(100, 110)
    }
    texts |= {110: None, 111: "too short", 120: texts[0], 130: f"{texts[29]} and more"}
    return write_data_folder(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id < 100)) for doc_id in texts if doc_id < 108],
    )


def test_each_stage_retains_expected_documents(spark, planted):
    documents_df, ids_by_stage = read_corpus(spark, planted), {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == corpus_pipeline.COLUMNS
        assert documents_df.filter("n_chars != length(text)").isEmpty()
        documents_df = materialize(stage(spark, documents_df, planted))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_rows(documents_df.select("doc_id"))
        ]
    clean_ids = list(range(30))
    assert ids_by_stage["quality_rules"] == [*clean_ids, 120, 130]
    assert ids_by_stage["line_dedup"] == [*clean_ids, 130]
    assert ids_by_stage["jaccard_join"] == clean_ids
    assert Counter(ids_by_stage["source_mixing"]) < Counter(clean_ids)
    assert ids_by_stage["bpe_round_trip"] == ids_by_stage["source_mixing"] != []
    assert documents_df.filter(
        "n_tokens = 0 OR length(token_ids) != 4 * n_tokens"
    ).isEmpty()


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, {1: None, None: "too short"}, [])
    ).isEmpty()
