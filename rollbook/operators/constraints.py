"""The warehouse's integrity rules, as checks that mark rows instead of failing the job.

Every check returns all of its rows, with the columns ``reason`` and ``column_name``. Both are null
for a row that has passed so far, and a row keeps the first reason that it is given. Checks can
therefore be chained in one pass, after which ``quarantine_rows`` sets the marked rows aside.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    timestamp_seconds,
    when,
)

from rollbook.functions.times import STORABLE_EPOCH_RANGE
from rollbook.operators.skew import skew_join
from rollbook.schemas import ROLE_NAMES, Table

VIOLATION_COLUMNS = {"reason": "string", "column_name": "string"}

MISSING = "missing"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
UNKNOWN_USER = "unknown_user"
UNKNOWN_COURSE = "unknown_course"
UNKNOWN_ROLE = "unknown_role"
AFTER_ERROR = "after_error"
DUPLICATE_KEY = "duplicate_key"


def _flag_violations(
    df: DataFrame, reason: str, violations: Mapping[str, Column]
) -> DataFrame:
    """Set ``reason`` on unflagged rows that match a violation condition, recording the first failing column."""
    null_string = lit(None).cast("string")
    if "reason" not in df.columns:
        df = df.withColumns(dict.fromkeys(VIOLATION_COLUMNS, null_string))
    failed_column = coalesce(
        *(when(condition, name) for name, condition in violations.items()), null_string
    )
    return df.withColumns(
        {
            "reason": coalesce("reason", when(failed_column.isNotNull(), reason)),
            "column_name": coalesce("column_name", failed_column),
        }
    )


def check_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Flag nulls in required columns. Columns missing from ``df`` are skipped, as they are populated later."""
    return _flag_violations(
        df,
        MISSING,
        {name: isnull(name) for name in table.required if name in df.columns},
    )


def check_types(
    df: DataFrame, table: Table, conversions: Mapping[str, Column]
) -> DataFrame:
    """Flag strings that exceed their length limit, then values that are out of range for their column type.

    ``conversions`` maps each converted column to its stored value, which is null if it does not fit the type.
    """
    too_long = {name: length(name) > limit for name, limit in table.max_chars.items()}
    too_long |= {
        name: octet_length(name) > limit for name, limit in table.max_bytes.items()
    }
    out_of_range = {
        name: isnotnull(name) & converted.isNull()
        for name, converted in conversions.items()
    }
    return _flag_violations(
        _flag_violations(df, TOO_LONG, too_long), OUT_OF_RANGE, out_of_range
    )


def check_primary_key(df: DataFrame, table: Table) -> DataFrame:
    """Flag rows that conflict with the latest snapshot's row for the same primary key.

    Adds ``winner_at`` and the comma-separated ``differing_columns``. ``df`` has at most one row per
    key and snapshot, so the size of each window partition is bounded by the number of snapshots.
    """
    value_columns = [
        name for name in table.columns if name in df.columns and name not in table.key
    ]
    latest_record = F.max(struct("snapshot_at", *value_columns)).over(
        Window.partitionBy(*table.key)
    )
    conflicts = {
        name: ~col(name).eqNullSafe(col("_winner")[name]) for name in value_columns
    }
    diff_cols = concat_ws(
        ",", *(when(condition, name) for name, condition in conflicts.items())
    )
    flagged_df = _flag_violations(
        df.withColumn("_winner", latest_record), DUPLICATE_KEY, conflicts
    )
    return flagged_df.withColumns(
        {"winner_at": col("_winner.snapshot_at"), "differing_columns": diff_cols}
    ).drop("_winner")


def build_parent_keys(
    existing_df: DataFrame, column: str, incoming_df: DataFrame | None = None
) -> DataFrame:
    """Return each distinct ``column`` value as ``id``, with ``known_since``, the first snapshot that may reference it.

    Keys in ``existing_df`` are valid for all snapshots, and keys in ``incoming_df`` from their
    ``snapshot_at`` onwards. Loads never delete keys, so this single timestamp determines whether a
    key existed as of any snapshot in a backlog.
    """
    min_timestamp = timestamp_seconds(lit(STORABLE_EPOCH_RANGE[0]))
    keys_df = existing_df.select(column, min_timestamp.alias("snapshot_at"))
    if incoming_df is not None:
        keys_df = keys_df.union(incoming_df.select(column, "snapshot_at"))
    return keys_df.groupBy(col(column).alias("id")).agg(
        F.min("snapshot_at").alias("known_since")
    )


def check_foreign_key(
    df: DataFrame, column: str, parent_keys_df: DataFrame, reason: str
) -> DataFrame:
    """Flag rows whose ``column`` is not in ``parent_keys_df`` (see ``build_parent_keys``) as of their snapshot."""
    joined_df = skew_join(
        df,
        parent_keys_df.select(col("id").alias(column), "known_since"),
        column,
        "left",
    )
    is_orphan = isnull("known_since") | (col("known_since") > col("snapshot_at"))
    return _flag_violations(
        joined_df.select(*df.columns, "known_since"), reason, {column: is_orphan}
    ).drop("known_since")


def check_enrolment_keys(
    enrolments: DataFrame, users: DataFrame, courses: DataFrame
) -> DataFrame:
    """Flag enrolments that reference a user, course or role missing from the warehouse."""
    checked_df = check_foreign_key(enrolments, "user_id", users, UNKNOWN_USER)
    checked_df = check_foreign_key(checked_df, "course_id", courses, UNKNOWN_COURSE)
    return _flag_violations(
        checked_df, UNKNOWN_ROLE, {"role_id": ~col("role_id").isin(*ROLE_NAMES)}
    )


def check_grade_keys(
    grades: DataFrame, enrolments: DataFrame, incoming_df: DataFrame | None = None
) -> DataFrame:
    """Flag grades whose user or course has no existing or incoming enrolment. Each key is checked independently."""
    for column, reason in (("user_id", UNKNOWN_USER), ("course_id", UNKNOWN_COURSE)):
        grades = check_foreign_key(
            grades, column, build_parent_keys(enrolments, column, incoming_df), reason
        )
    return grades


def quarantine_rows(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into valid rows and rejected rows with their violation reasons."""
    return checked_df.filter(isnull("reason")).drop(
        *VIOLATION_COLUMNS
    ), checked_df.filter(isnotnull("reason"))


def load_until_error(checked_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Flag every row after a snapshot's first violation, in ascending ``order_by`` order with nulls last.

    The first failing row keeps its reason, and all later rows get ``after_error``. No sort is
    needed, because each row is only compared with the first failure in its snapshot.
    """
    sort_fields = [
        field
        for name in order_by
        for field in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    sort_key = struct(*sort_fields)
    failures_df = (
        checked_df.filter(isnotnull("reason"))
        .groupBy("snapshot_at")
        .agg(F.min(sort_key).alias("_failure"))
    )
    is_after_error = sort_key > col("_failure")
    return (
        checked_df.join(broadcast(failures_df), "snapshot_at", "left")
        .withColumns(
            {
                "reason": when(is_after_error, AFTER_ERROR).otherwise(col("reason")),
                "column_name": when(is_after_error, None).otherwise(col("column_name")),
            }
        )
        .select(*checked_df.columns)
    )
