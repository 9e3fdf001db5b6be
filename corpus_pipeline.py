"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the data
directory. All but the last return the columns of ``documents`` and drop any others. Every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from rollbook.llm.bpe import encode_documents, load_vocabulary
from rollbook.llm.expressions import WORD_PATTERN
from rollbook.llm.frames import freeing_shuffles
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.line_dedup import remove_repeated_chunks
from rollbook.llm.mixing import mix_sources
from rollbook.llm.quality import judge_quality, learn_quality_rules
from rollbook.llm.queries import DEFAULT_MIXTURE, read_corpus
from rollbook.sources.scratch import materialize, new_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the rules learned from ``labels``, including null texts."""
    rules = learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    return judge_quality(docs, rules).filter("kept").select(COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents this leaves with no words."""
    deduped_df = remove_repeated_chunks(docs.select(COLUMNS))
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to ``DEFAULT_MIXTURE``, so each appears zero, one or two times."""
    return mix_sources(docs.select(COLUMNS), DEFAULT_MIXTURE).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ids (empty for null text) and the SHA-256 of the decoded text."""
    encoded_df = encode_documents(
        docs.select(COLUMNS), load_vocabulary(), round_trip=True
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mixing", mix),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_corpus(spark, sf_dir)
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs
