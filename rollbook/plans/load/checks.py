"""Source extraction and row-level validation for each load stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollbook.functions.times import epoch_to_storable_datetime
from rollbook.functions.values import grade_to_decimal
from rollbook.operators.constraints import check_grade_keys, check_not_null, check_types
from rollbook.operators.extract import (
    filter_active_users,
    join_enrolments,
    join_grade_items,
)
from rollbook.schemas import (
    COURSES,
    GRADE_HISTORY,
    SRC_CONTEXTS,
    SRC_COURSES,
    SRC_GRADE_ITEMS,
    SRC_GRADES,
    SRC_ROLE_ASSIGNMENTS,
    SRC_USERS,
    USERS,
)
from rollbook.sources.snapshots import Source


def course_conversions(zone: str = "UTC") -> dict[str, Column]:
    """Return the expressions that convert source course columns to their warehouse types."""
    return {
        "category": col("category").try_cast(COURSES.columns["category"]),
        "visible": col("visible").try_cast(COURSES.columns["visible"]),
        "startdate": epoch_to_storable_datetime("startdate", zone),
        "enddate": epoch_to_storable_datetime("enddate", zone),
    }


def grade_conversions() -> dict[str, Column]:
    """Return the expression that converts a source grade to its warehouse type, keyed by column name."""
    return {"grade": grade_to_decimal("grade")}


def source_assignments(source: Source, context_level: int | None = None) -> DataFrame:
    """Read the source role assignments that represent enrolments."""
    tables = (SRC_USERS, SRC_ROLE_ASSIGNMENTS, SRC_CONTEXTS, SRC_COURSES)
    return join_enrolments(*map(source.read, tables), context_level=context_level)


def read_source_grades(source: Source) -> DataFrame:
    """Read the course total grades from the source."""
    return join_grade_items(source.read(SRC_GRADES), source.read(SRC_GRADE_ITEMS))


def checked_users(source: Source) -> DataFrame:
    """Read non-deleted users and flag not-null and type violations."""
    users = filter_active_users(source.read(SRC_USERS)).distinct()
    return check_types(check_not_null(users, USERS), USERS, conversions={})


def validate_courses(source: Source, zone: str = "UTC") -> DataFrame:
    """Read all courses, including hidden ones, and flag not-null and type violations."""
    courses = source.read(SRC_COURSES).distinct()
    return check_types(
        check_not_null(courses, COURSES), COURSES, course_conversions(zone)
    )


def checked_grades(
    source: Source, enrolments: DataFrame, arriving: DataFrame | None = None
) -> DataFrame:
    """Read course total grades and flag not-null, type and foreign key violations.

    Keys are checked against the stored ``enrolments`` and those ``arriving`` in the same load.
    """
    grades = check_not_null(read_source_grades(source), GRADE_HISTORY)
    grades = check_types(grades, GRADE_HISTORY, grade_conversions())
    return check_grade_keys(grades, enrolments, arriving)
