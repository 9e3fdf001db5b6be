"""Change feeds derived from the source's full snapshots."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    inline,
    lag,
    lit,
    struct,
    when,
)

from rollbook.schemas import SRC_ROLE_ASSIGNMENTS, SRC_USERS
from rollbook.sources.parquet import create_local_df, write_result
from rollbook.sources.snapshots import Source, write_by_snapshot

ASSIGNMENT_KEY = ("userid", "contextid", "roleid")
LOGGED_COLUMNS = ("firstname", "lastname", "email", "city", "deleted")


def assignment_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write, for each snapshot, the role assignments ``added`` or ``removed`` since the previous snapshot.

    Each row is compared with both the previous and the next snapshot, so a single aggregation diffs
    all consecutive snapshots. The comparison lookup table, two rows per snapshot, is broadcast.
    """
    source = Source(spark, data_dir)
    snapshot_pairs = pairwise(source.snapshots([SRC_ROLE_ASSIGNMENTS]))
    comparison_rows = [
        (snapshot, later, snapshot == later)
        for earlier, later in snapshot_pairs
        for snapshot in (earlier, later)
    ]
    comparisons = create_local_df(
        spark,
        comparison_rows,
        "snapshot_at timestamp, compared_at timestamp, is_later boolean",
    )

    presence_flags = (
        source.read(SRC_ROLE_ASSIGNMENTS)
        .dropna(subset=ASSIGNMENT_KEY)
        .join(broadcast(comparisons), "snapshot_at")
        .groupBy(col("compared_at").alias("snapshot_at"), *ASSIGNMENT_KEY)
        .agg(
            bool_or("is_later").alias("in_later"),
            bool_or(~col("is_later")).alias("in_earlier"),
        )
    )
    changes = presence_flags.filter(col("in_later") != col("in_earlier")).select(
        "snapshot_at",
        *ASSIGNMENT_KEY,
        when(col("in_later"), "added").otherwise("removed").alias("change"),
    )
    return write_by_snapshot(changes, out_dir, "assignment_changes")


def user_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a column-level change log of user details, preserving the old values that the load overwrites."""
    logged_values = struct(
        *(col(name).cast("string").alias(name) for name in LOGGED_COLUMNS)
    )
    versions = (
        Source(spark, data_dir)
        .read(SRC_USERS)
        .select("id", "snapshot_at", *LOGGED_COLUMNS)
        .distinct()
    )
    previous_values = lag(logged_values).over(
        Window.partitionBy("id").orderBy("snapshot_at")
    )
    changed_df = versions.select(
        "id", "snapshot_at", previous_values.alias("old"), logged_values.alias("new")
    ).filter(col("old") != col("new"))
    column_diffs = (
        struct(
            lit(name).alias("column_name"),
            col("old")[name].alias("old_value"),
            col("new")[name].alias("new_value"),
        )
        for name in LOGGED_COLUMNS
    )
    change_log = changed_df.select("id", "snapshot_at", inline(array(*column_diffs)))
    return write_result(
        change_log.filter(~col("old_value").eqNullSafe(col("new_value"))),
        out_dir,
        "user_change_log",
    )
