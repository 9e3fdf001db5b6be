"""Joins between history tables and the user, course and role dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from rollbook.functions.text import full_name
from rollbook.operators.latest import get_latest_records
from rollbook.schemas import USER_COURSE_KEY, STUDENT_ROLE_ID


def select_user_names(
    users: DataFrame, name_col: str = "name", id_col: str = "id"
) -> DataFrame:
    """Select each user's id and full name."""
    return users.select(col("id").alias(id_col), full_name().alias(name_col))


def select_course_names(
    courses: DataFrame, name_col: str = "name", id_col: str = "id"
) -> DataFrame:
    """Select each course's id and full name."""
    return courses.select(col("id").alias(id_col), col("fullname").alias(name_col))


def with_student_name(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``student_name``, dropping rows with no matching user."""
    return df.join(select_user_names(users, "student_name", "user_id"), "user_id")


def with_course_name(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``course_name``, dropping rows with no matching course."""
    return df.join(
        select_course_names(courses, "course_name", "course_id"), "course_id"
    )


def filter_students(enrolments: DataFrame) -> DataFrame:
    """Return the enrolments with the student role."""
    return enrolments.filter(col("role_id") == STUDENT_ROLE_ID)


def build_roster(enrolments: DataFrame, users: DataFrame) -> DataFrame:
    """Return the latest enrolments that have the student role, with each user's first and last name.

    The latest records are selected across all roles before filtering to students, so a student who
    has since become a teacher is excluded. All tied records are kept.
    """
    students = filter_students(
        get_latest_records(enrolments, USER_COURSE_KEY, "updated_at")
    )
    user_names = users.select(col("id").alias("user_id"), "firstname", "lastname")
    return students.join(user_names, "user_id").select(
        *USER_COURSE_KEY, "role_id", "firstname", "lastname"
    )


def with_role_name(enrolments: DataFrame, roles: DataFrame) -> DataFrame:
    """Add the role's ``shortname``. The roles table has only three rows, so it is broadcast."""
    return enrolments.join(
        broadcast(roles.select(col("id").alias("role_id"), "shortname")), "role_id"
    )
