"""Merge strategies for loading incoming rows into a table.

Each strategy accepts rows from any number of snapshots and returns the same result as applying the
snapshots one at a time, oldest first. A backlog therefore needs only one pass over the target table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from rollbook.functions.values import greatest_strict
from rollbook.operators.latest import last_per_key
from rollbook.operators.numbering import assign_ids
from rollbook.schemas import USER_COURSE_KEY, Table
from rollbook.sources.scratch import materialize


def upsert(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert new keys, overwrite matched rows (including with nulls), and keep unmatched target rows.

    Incoming rows are deduplicated by key, keeping the last row in ``order_by`` order.
    """
    latest_df = last_per_key(incoming, keys, order_by).select(*target.columns)
    return latest_df.unionByName(target.join(latest_df, list(keys), "left_anti"))


def upsert_with_change_timestamp(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Upsert, updating ``timestamp_col`` only when a row is new or one of its values changes.

    ``incoming`` has at most one row per key and timestamp, so each window partition holds one row
    per snapshot. Reverting to an earlier value also counts as a change.
    """
    values = struct(
        *(name for name in target.columns if name not in keys and name != timestamp_col)
    )
    versions = target.withColumn("_incoming", lit(False)).unionByName(
        incoming.select(*target.columns, lit(True).alias("_incoming"))
    )
    window = Window.partitionBy(*keys).orderBy("_incoming", timestamp_col)
    changed_at = when(~values.eqNullSafe(lag(values).over(window)), col(timestamp_col))
    return (
        versions.withColumns(
            {
                "_changed_at": changed_at,
                "_final": lead("_incoming").over(window).isNull(),
            }
        )
        .withColumn(timestamp_col, last("_changed_at", ignorenulls=True).over(window))
        .filter("_final")
        .select(*target.columns)
    )


def merge_greatest(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_col: str,
    timestamp_col: str,
) -> DataFrame:
    """Insert new keys; on a match, keep the greater ``value_col`` and the incoming ``timestamp_col``.

    A null on either side of a match propagates, so a value that becomes null stays null.
    """
    incoming_agg = incoming.groupBy(*keys).agg(
        when(count(value_col) == count("*"), F.max(value_col)).alias("_value"),
        F.max(timestamp_col).alias("_stamp"),
    )
    merged_value = (
        when(isnull("_stamp"), col(value_col))
        .when(isnull(timestamp_col), col("_value"))
        .otherwise(greatest_strict(value_col, "_value"))
    )
    return target.join(incoming_agg, list(keys), "full").select(
        *keys,
        merged_value.alias(value_col),
        coalesce("_stamp", timestamp_col).alias(timestamp_col),
    )


def upsert_current_grade(target: DataFrame, grades: DataFrame) -> DataFrame:
    """Upsert the latest incoming grade for each user and course, breaking ties by highest grade."""
    return upsert(target, grades, USER_COURSE_KEY, order_by=["updated_at", "grade"])


def build_history_rows(
    df: DataFrame,
    order_by: Sequence[str],
    last_id: int,
    copies: int = 1,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Build rows to append to a history table: ``copies`` of each, with consecutive ids after ``last_id``."""
    numbered_df = assign_ids(df, order_by, start=0, keep=keep)
    id_offset = col("id") * copies + last_id
    return numbered_df.withColumn(
        "id", explode(sequence(id_offset + 1, id_offset + copies))
    )


def apply_defaults(feed: DataFrame, table: Table, load_time: Column) -> DataFrame:
    """Conform a feed to the table schema. Missing columns get their defaults; explicit nulls are preserved."""

    def resolve_column(name: str) -> Column:
        if name in feed.columns:
            return col(name)
        if name == table.stamp:
            return load_time
        if name in table.required and name not in table.defaults:
            raise ValueError(
                f"The feed omits {table.name}.{name}, which is required and has no default."
            )
        return lit(table.defaults.get(name))

    return feed.select(
        *(
            resolve_column(name).cast(sql_type).alias(name)
            for name, sql_type in table.columns.items()
        )
    )
