"""Contract tests for every operator: nulls, long texts, duplicate rows, empty input and extra columns."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm.bpe import encode_documents
from rollbook.llm.fingerprints import compare_versions, fingerprint_documents
from rollbook.llm.html_extraction import extract_main_text
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.licences import scan_licences
from rollbook.llm.line_dedup import remove_repeated_chunks
from rollbook.llm.mixing import MixtureConfig, mix_sources
from rollbook.llm.personal_data import find_personal_data
from rollbook.llm.quality import judge_quality
from rollbook.llm.substring_dedup import remove_repeated_passages
from rollbook.session import run_concurrently
from rollbook.sources.parquet import create_local_df
from tests.llm.support import DOCUMENTS_SCHEMA, random_sentences, random_text
from tests.support import get_physical_plan

EDGE_CASE_ROWS = [
    (None, random_text(1, 50), None, None, None),
    (1, None, "en", "web", None),
    (2, "", "en", None, 0),
    (3, "\n".join(random_sentences(2, 20_000)), None, "web", 1),
    *[(4, random_text(3, 50), "en", "web", 1)] * 2,
]
ALL_IDS = [None, 1, 2, 3, 4, 4]
EXPECTED_IDS = {"near_duplicates": [None, 1, 2, 3, 4], "mixing": [None, 3, 4, 4]}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    key fact fact_key record place path quota label node size hash chunk chunks content bucket block tokens rank
    removed n_words n_tokens kept spans tree licences epoch domain Decoded
""".split()

NATIVE_OPERATORS = [
    "personal_data",
    "quality",
    "fingerprints",
    "versions",
    "line_dedup",
]
OPERATORS = [
    *NATIVE_OPERATORS,
    "passages",
    "mixing",
    "near_duplicates",
    "html",
    "tokens",
    "licences",
]


@pytest.fixture
def operators(span_model, extractor, vocabulary):
    return {
        "passages": remove_repeated_passages,
        "personal_data": partial(find_personal_data, model=span_model),
        "mixing": partial(mix_sources, recipe=MixtureConfig()),
        "quality": partial(judge_quality, rules=()),
        "near_duplicates": drop_near_duplicates,
        "html": lambda df: extract_main_text(
            df.withColumn("html", col("text")), extractor
        ),
        "fingerprints": fingerprint_documents,
        "versions": partial(compare_versions, versions=["source"]),
        "line_dedup": remove_repeated_chunks,
        "tokens": partial(encode_documents, vocabulary=vocabulary, round_trip=True),
        "licences": scan_licences,
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, operators, name):
    def run_operator(df):
        return operators[name](df).toArrow().sort_by([("doc_id", "ascending")])

    documents_df = create_local_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).coalesce(2)
    wide_df = documents_df.select(
        "*", *(lit("own").alias(column) for column in [*CONFLICTING_COLUMNS, "a.b"])
    )
    input_dfs = (documents_df, wide_df, documents_df.limit(0))
    base_result, wide_result, empty_result = run_concurrently(
        spark, *(partial(run_operator, df) for df in input_dfs)
    )

    assert sorted(
        base_result["doc_id"].to_pylist(), key=lambda doc_id: doc_id or 0
    ) == EXPECTED_IDS.get(name, ALL_IDS)
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        base_result.column_names,
    )
    assert (
        wide_result.select(base_result.column_names).to_pylist()
        == base_result.to_pylist()
    )
    for column in [*CONFLICTING_COLUMNS, "a.b"]:
        assert column.lower() in base_result.column_names or set(
            wide_result[column].to_pylist()
        ) == {"own"}


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operators_use_no_python_udfs(spark, operators, name):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(
            operators[name](
                create_local_df(spark, EDGE_CASE_ROWS[:3], DOCUMENTS_SCHEMA)
            )
        ),
    )
