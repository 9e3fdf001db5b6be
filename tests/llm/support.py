"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.parquet import create_local_df
from rollbook.sql import load_duckdb_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "an ber co di él fa gu in ka lo men nu or pe ri sta tion ün ve".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words. Texts from different seeds share no word sequences."""
    rng = Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def random_sentences(seed: int, num_sentences: int) -> list[str]:
    """Generate ``num_sentences`` distinct random sentences."""
    return [
        f"{random_text(100_000 * seed + index, 6)}." for index in range(num_sentences)
    ]


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence[object]], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def make_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a corpus from texts, assigning sequential IDs starting at 0."""
    return make_corpus(spark, enumerate(texts))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the documents in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(load_duckdb_sql(query_name)).to_arrow_table()
