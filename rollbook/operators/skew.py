"""Data skew handling that keeps joins and windows parallel on hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rollbook.sources.scratch import materialize

# The column that identifies the splits of a hot key, and the number of salt values per hot key.
SALT_COLUMN = "_part"
NUM_SALTS = 4096

# A key is hot if it has more than about HOT_KEY_THRESHOLD rows, regardless of table size. Keys are counted in a
# sample with about SAMPLE_ROWS_PER_HOT_KEY rows for a key at the threshold, then hashed into NUM_BUCKETS buckets.
HOT_KEY_THRESHOLD = 50_000
SAMPLE_ROWS_PER_HOT_KEY = 100
NUM_BUCKETS = 4096


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's output partitioning. That rules out the most common cases here: joining
    a DataFrame to its own aggregate, and grouping by the join key afterwards. Wrapping the keys in
    an identity expression decouples the join from upstream and downstream partitioning.

    This also blocks predicate pushdown on the keys, so use a regular join for stored tables such as
    users and courses, where Spark already handles skew.

    No broadcast hint is applied; Spark still broadcasts a side that it measures to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: greatest(key, key) for key in keys}
    joined_df = left.withColumns(identity_exprs).join(
        right.withColumns(identity_exprs), keys, how
    )
    return joined_df.withColumns(identity_exprs)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, is_hot: Column
) -> DataFrame:
    """Inner-join two DataFrames, salting known hot keys to distribute their rows across all partitions.

    ``is_hot`` is a predicate on the key. The few rows of ``right`` that satisfy it are replicated for each salt.
    """
    num_salts = when(
        is_hot, 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).otherwise(1)
    salted_df = left.withColumn(SALT_COLUMN, pmod(F.hash(*left.columns), num_salts))
    replicated_df = right.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, SALT_COLUMN]).drop(SALT_COLUMN)


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_key_threshold: int
) -> Column | None:
    """Return a predicate that is true for all rows of hot keys, or None if there are no hot keys.

    Reads only the key columns and collects at most ``NUM_BUCKETS`` bucket ids. Sampling affects
    only how the work is partitioned, never the result.
    """
    bucket = pmod(xxhash64(*keys), lit(NUM_BUCKETS))
    sample_fraction = min(SAMPLE_ROWS_PER_HOT_KEY / hot_key_threshold, 1.0)
    key_counts = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    hot_buckets = (
        key_counts.filter(col("_rows") > sample_fraction * hot_key_threshold)
        .select(bucket)
        .distinct()
    )
    hot_bucket_ids = [bucket_id for (bucket_id,) in hot_buckets.collect()]
    return bucket.isin(hot_bucket_ids) if hot_bucket_ids else None


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], crowded_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add ``SALT_COLUMN``, which distributes the rows of hot keys by row hash.

    A window partitioned by the keys and the salt then fits in one task, and the caller merges the
    partial results. The salt is null for other keys. If there are no hot keys it is a constant, and
    the optimizer prunes the merge steps.
    """
    is_hot = _detect_hot_keys(df, keys, crowded_rows)
    salt = (
        lit(None)
        if is_hot is None
        else when(is_hot, pmod(xxhash64(*df.columns), lit(NUM_SALTS)))
    )
    return df.withColumn(SALT_COLUMN, salt.cast("int"))


def range_split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    crowded_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Like ``salt_hot_keys``, but split hot keys into contiguous slices of ``order_by``, numbered in that order."""
    is_hot = _detect_hot_keys(df, keys, crowded_rows)
    unsalted_df = df.withColumn(SALT_COLUMN, lit(None).cast("int"))
    if is_hot is None:
        return unsalted_df
    partitioned_df = df.filter(is_hot).repartitionByRange(*keys, *order_by)
    # Spark resamples the range boundaries on every evaluation, so materialize to keep them stable.
    sliced_df = materialize(
        partitioned_df.withColumn(SALT_COLUMN, spark_partition_id())
    )
    return unsalted_df.filter(~is_hot).unionByName(sliced_df)
