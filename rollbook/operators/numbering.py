"""Scalable assignment of consecutive row ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from rollbook.sources.parquet import create_local_df
from rollbook.sources.scratch import materialize


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int = 1,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Prepend an ``id`` column that numbers the rows in ``order_by`` order, beginning at ``start``.

    An unpartitioned window would send every row through a single task. Instead, rows are
    range-partitioned, numbered within each partition, and offset by the row count of the preceding
    partitions. Only one offset per partition is computed on the driver and broadcast. If the sort
    order has no ties, the ids are independent of the input's order and partitioning.

    ``keep`` materializes the sorted rows so that a retried task sees the same partitions.
    """
    sorted_df = keep(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    offsets = []
    for partition_id, min_position, row_count in sorted(
        sorted_df.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    ):
        offsets.append((partition_id, start - min_position))
        start += row_count
    offsets_df = create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
    joined_df = sorted_df.join(broadcast(offsets_df), "_range")
    return joined_df.select((col("_position") + col("_shift")).alias("id"), *df.columns)
