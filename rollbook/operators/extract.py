"""Extract users, enrolments and grades from the platform's source tables.

Every join key includes ``snapshot_at``, so multiple snapshots can be processed together without mixing.
Exports contain duplicates, so identical rows are deduplicated. Null join keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode

from rollbook.functions.times import INT32_EPOCH_RANGE, epoch_to_datetime
from rollbook.operators.skew import skew_join
from rollbook.schemas import USER_COURSE_KEY, STUDENT_ROLE_ID, TEACHER_ROLE_ID

ENROLMENT_KEY_COLUMNS = ("snapshot_at", *USER_COURSE_KEY, "role_id")


def project_rename(df: DataFrame, **column_mapping: str) -> DataFrame:
    """Select ``snapshot_at`` and the given source columns, aliased to their warehouse names."""
    return df.select(
        "snapshot_at",
        *(col(source).alias(target) for target, source in column_mapping.items()),
    )


def filter_active_users(users: DataFrame) -> DataFrame:
    """Return the users with ``deleted`` set to 0. Rows where it is null are dropped."""
    return users.filter(col("deleted") == 0)


def filter_roles(
    assignments: DataFrame, role_ids: Sequence[int] = (TEACHER_ROLE_ID, STUDENT_ROLE_ID)
) -> DataFrame:
    """Return the assignments for the given roles."""
    return assignments.filter(col("roleid").isin(*role_ids))


def filter_course_items(items: DataFrame) -> DataFrame:
    """Return the grade items that are course totals."""
    return items.filter(col("itemtype") == "course")


def join_enrolments(
    users: DataFrame,
    assignments: DataFrame,
    contexts: DataFrame,
    courses: DataFrame,
    context_level: int | None = None,
) -> DataFrame:
    """Return the teacher and student assignments whose user and course exist in the same snapshot.

    A context's instance id is treated as a course id at every level, unless ``context_level`` restricts
    it to one. The result has ``ENROLMENT_KEY_COLUMNS`` plus ``context_id`` and ``context_level``.
    """
    course_contexts = project_rename(
        contexts, context_id="id", course_id="instanceid", context_level="contextlevel"
    )
    if context_level is not None:
        course_contexts = course_contexts.filter(col("context_level") == context_level)
    course_ids = project_rename(courses, course_id="id").distinct()
    course_contexts = skew_join(
        course_contexts.distinct(),
        course_ids,
        ["snapshot_at", "course_id"],
        "left_semi",
    )

    user_roles = project_rename(
        filter_roles(assignments),
        user_id="userid",
        context_id="contextid",
        role_id="roleid",
    )
    user_ids = project_rename(users, user_id="id").distinct()
    user_roles = skew_join(
        user_roles, user_ids, ["snapshot_at", "user_id"], "left_semi"
    )
    enrolments = skew_join(user_roles, course_contexts, ["snapshot_at", "context_id"])
    return enrolments.withColumn("role_id", col("role_id").cast("int"))


def dedupe_enrolments(assignments: DataFrame) -> DataFrame:
    """Deduplicate role assignments to one row per snapshot, user, course and role."""
    # Omit the role from the grouping key so that ``join_last_access`` can reuse the partitioning.
    role_sets = assignments.groupBy("snapshot_at", *USER_COURSE_KEY).agg(
        collect_set("role_id").alias("roles")
    )
    return role_sets.select(
        "snapshot_at", *USER_COURSE_KEY, explode("roles").alias("role_id")
    )


def join_last_access(
    enrolments: DataFrame, last_access: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Add ``last_access``, the user's latest course access as local time in ``time_zone``, or null if there is none.

    Epoch values that are negative or overflow 32 bits, such as millisecond timestamps, are ignored.
    """
    valid_accesses = last_access.filter(
        col("timeaccess").between(0, INT32_EPOCH_RANGE[1])
    )
    accesses = project_rename(
        valid_accesses, user_id="userid", course_id="courseid", seconds="timeaccess"
    )
    latest_accesses = accesses.groupBy("snapshot_at", *USER_COURSE_KEY).agg(
        epoch_to_datetime(F.max("seconds"), time_zone).alias("last_access")
    )
    return enrolments.join(latest_accesses, ["snapshot_at", *USER_COURSE_KEY], "left")


def join_grade_items(grades: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct course-total grades, with the course id from their grade item.

    ``grade`` is the raw source value. A user can have multiple grades in one course.
    """
    course_items = project_rename(
        filter_course_items(items), item_id="id", course_id="courseid"
    ).distinct()
    user_grades = project_rename(
        grades, item_id="itemid", user_id="userid", grade="finalgrade"
    )
    course_grades = skew_join(user_grades, course_items, ["snapshot_at", "item_id"])
    return course_grades.select(
        "snapshot_at", *USER_COURSE_KEY, "item_id", "grade"
    ).distinct()
