"""Helpers for adding columns to document DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, explode, xxhash64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until it collides with no existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct is emitted by a generator, so pushing down a later filter cannot cause it to be evaluated twice.
    """
    temp_col = unique_column_name(df, "record")
    struct_df = df.select("*", explode(array(struct)).alias(temp_col))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def is_unique(df: DataFrame, column: str) -> bool:
    """Return whether a column has no nulls and no duplicates."""
    return df.agg(count("*") == count_distinct(column)).first()[0]


def document_key(documents: DataFrame) -> Column:
    """Return a numeric join key: ``doc_id``, or a hash of id and text if any id is null or duplicated."""
    return (
        col("doc_id").cast("bigint")
        if is_unique(documents, "doc_id")
        else xxhash64("doc_id", "text")
    )


def join_document_values(
    documents: DataFrame, key: Column, values_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join the (key, value) rows of ``values_df`` and add the value as ``output_col``, null if unmatched.

    The values grow with the corpus, so they are never broadcast. They are far smaller than the texts, so
    a shuffle hash join can hold each partition's values in memory and avoid sorting the texts.
    """
    key_col = unique_column_name(documents, "fact_key")
    value_col = unique_column_name(documents, "fact")
    joined = documents.join(
        values_df.toDF(key_col, value_col).hint("shuffle_hash"),
        key == col(key_col),
        "left",
    )
    return joined.withColumn(output_col, col(value_col)).drop(key_col, value_col)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in this context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
