"""Corpus jobs that read tables from a data directory, run with production parameters and return compact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from rollbook.llm.blocks import BLOCK_BYTES
from rollbook.llm.bpe import encode_documents, load_vocabulary
from rollbook.llm.expressions import whole_text
from rollbook.llm.fingerprints import fingerprint_documents
from rollbook.llm.html_extraction import (
    bootstrap_labels,
    extract_main_text,
    train_extractor,
)
from rollbook.llm.jaccard_join import find_near_duplicate_groups
from rollbook.llm.licences import scan_licences
from rollbook.llm.line_dedup import remove_repeated_chunks
from rollbook.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from rollbook.llm.personal_data import (
    BASE_PII_TYPES,
    find_personal_data,
    learn_span_model,
)
from rollbook.llm.quality import judge_quality, learn_quality_rules
from rollbook.llm.substring_dedup import remove_repeated_passages

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string, html string",
}

# Spark's default batches hold thousands of rows, which can reach hundreds of megabytes for long texts.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "spark.sql.execution.arrow.maxBytesPerBatch": BLOCK_BYTES,
}

# Training data mixture: 80% of the corpus's word count, with at most two epochs per document.
DEFAULT_MIXTURE = MixtureConfig(
    domains={
        "web": [f"src{i}" for i in range(10)],
        "news": [f"src{i}" for i in range(10, 15)],
        "books": [f"src{i}" for i in range(15, 18)],
        "science": ["src18", "src19"],
    },
    weights={
        ("web",): 45,
        ("news",): 20,
        ("books",): 20,
        ("science",): 15,
        (WILDCARD, "en"): 50,
        (WILDCARD, "de"): 17,
        (WILDCARD, "fr"): 17,
        (WILDCARD, "es"): 16,
    },
    share=0.8,
    max_epochs=2,
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS``. Also applies ``SMALL_BATCH_CONF`` for the rest of the session."""
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return counts and a digest of each document's remaining words."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace(whole_text(), r"\s{2,}|[\x09-\x0D]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        size("removed").cast("bigint").alias("n_intervals"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and filter result under the fixed rules and those learned from ``labels``."""
    documents = _read_texts(spark, data_dir)
    rules = learn_quality_rules(documents, read_corpus(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_quality(documents, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    deduped_df = remove_repeated_chunks(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "text",
        size("removed").cast("bigint").alias("n_removed_chunks"),
        "n_removed_lines",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = _read_texts(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.base)
    return find_personal_data(documents, learn_span_model(documents)).select(
        "doc_id",
        *map(count_base_spans, BASE_PII_TYPES),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus according to ``DEFAULT_MIXTURE``, returning one row per sampled document and epoch."""
    mixed_df = mix_sources(read_corpus(spark, data_dir), DEFAULT_MIXTURE)
    return mixed_df.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on bootstrapped labels."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(bootstrap_labels(pages)))


def merkle_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and Merkle tree, so later versions can be compared without the text."""
    return fingerprint_documents(_read_texts(spark, data_dir)).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    encoded_df = encode_documents(
        _read_texts(spark, data_dir), load_vocabulary(), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences found in each document, and the best match with its terms and offsets (null if none)."""
    sortable_matches = transform(
        "licences",
        lambda match: struct(match.dice, match.end - match.start, match.alias("match")),
    )
    scanned_df = scan_licences(_read_texts(spark, data_dir)).withColumn(
        "best", array_max(sortable_matches)["match"]
    )
    licence_names = array_join(sort_array(array_distinct("licences.licence")), ",")
    return scanned_df.select(
        "doc_id",
        "best.licence",
        "best.terms",
        "best.dice",
        col("best.start").alias("start_word"),
        col("best.end").alias("end_word"),
        size("licences").cast("bigint").alias("n_matches"),
        licence_names.alias("licences"),
    )
