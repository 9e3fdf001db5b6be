"""Derive the current state from history tables.

All of these operators reduce map-side, so hot keys shrink before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct, when

from rollbook.functions.times import utc_date
from rollbook.operators.skew import HOT_KEY_THRESHOLD, SALT_COLUMN, salt_hot_keys
from rollbook.schemas import USER_COURSE_KEY, STUDENT_ROLE_ID, TEACHER_ROLE_ID

# Sort columns that reproduce the insertion order of history rows.
INSERTION_ORDER = ("updated_at", "id")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the records with the latest timestamp for each key, including ties, in a single scan.

    Each task emits only its own latest records, so a key stays skewed after the shuffle only if it has many ties.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(timestamp_col)))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def get_latest_records_salted(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Like ``get_latest_records``, for keys that may have too many ties for one task. Scans the keys a second time.

    Hot keys are salted, and only the salt buckets that contain the key's latest timestamp are kept.
    """
    latest_df = get_latest_records(
        salt_hot_keys(df, keys, hot_key_threshold), [*keys, SALT_COLUMN], timestamp_col
    )
    unsalted_df = latest_df.filter(isnull(SALT_COLUMN))
    salted_df = latest_df.filter(isnotnull(SALT_COLUMN))
    latest_buckets = get_latest_records(
        salted_df.select(*keys, SALT_COLUMN, timestamp_col).distinct(),
        keys,
        timestamp_col,
    )
    return unsalted_df.unionByName(
        salted_df.join(latest_buckets, [*keys, SALT_COLUMN], "left_semi")
    ).select(*df.columns)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the last in ``order_by`` order (last write wins)."""
    value_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    last_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_last")
    )
    return last_df.select(*keys, "_last.*").select(*df.columns)


def enrolment_state(enrolment_history: DataFrame) -> DataFrame:
    """Return the current enrolment state for each user and course. The input may be a streaming DataFrame.

    ``updated_at`` is the pair's latest timestamp across all roles, and ``is_student`` and
    ``is_teacher`` indicate which roles have a row at that timestamp. A later teacher row therefore
    ends a student's enrolment, but being absent from later loads does not. ``last_access`` is the
    maximum over the latest student rows, and ``last_access_ever`` the maximum over all rows.

    Spark prunes any columns that the caller does not use.
    """

    def has_current_role(role_id: int) -> Column:
        return F.max(when(col("role_id") == role_id, col("updated_at"))).eqNullSafe(
            F.max("updated_at")
        )

    student_access = when(
        col("role_id") == STUDENT_ROLE_ID, struct("updated_at", "last_access")
    )
    return enrolment_history.groupBy(*USER_COURSE_KEY).agg(
        F.max("updated_at").alias("updated_at"),
        has_current_role(STUDENT_ROLE_ID).alias("is_student"),
        has_current_role(TEACHER_ROLE_ID).alias("is_teacher"),
        F.max(student_access)["last_access"].alias("last_access"),
        F.max("last_access").alias("last_access_ever"),
    )


def current_students(enrolment_history: DataFrame, *columns: str) -> DataFrame:
    """Return the user and course of each current student, plus any extra ``columns`` from ``enrolment_state``."""
    return (
        enrolment_state(enrolment_history)
        .filter("is_student")
        .select(*USER_COURSE_KEY, *columns)
    )


def current_grades(grade_history: DataFrame) -> DataFrame:
    """Return the last inserted ``grade`` for each user and course, with its timestamp as ``graded_at``."""
    latest_grades = last_per_key(grade_history, USER_COURSE_KEY, INSERTION_ORDER)
    return latest_grades.select(
        *USER_COURSE_KEY, "grade", col("updated_at").alias("graded_at")
    )


def get_daily_closing_grades(grade_history: DataFrame) -> DataFrame:
    """Return the last inserted row for each user, course and UTC ``day``."""
    dated_grades = grade_history.withColumn("day", utc_date("updated_at"))
    return last_per_key(dated_grades, [*USER_COURSE_KEY, "day"], INSERTION_ORDER)
