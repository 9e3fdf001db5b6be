"""Reports for a single search term.

A name matches if it contains the term, ignoring case and Latin accents. In a term, ``%`` matches any
sequence of characters, ``_`` matches a single character, and a backslash escapes the next character.
An empty term matches every name. The default terms illustrate this syntax.

Reports show history rows as stored, without deduplication. Users or courses with the same name appear
in the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.values import grade_to_double
from rollbook.operators.dimensions import (
    select_course_names,
    build_roster,
    select_user_names,
    with_course_name,
    with_role_name,
    with_student_name,
)
from rollbook.operators.search import (
    join_matches,
    limit_rows,
    match_course_name,
    match_user_name,
)
from rollbook.sources.json import read_json_records, write_json
from rollbook.sources.parquet import resolve_result_folder
from rollbook.sources.warehouse import Warehouse


def _filter_by_matching_courses(
    df: DataFrame, courses_df: DataFrame, term: str
) -> DataFrame:
    if not term:
        return with_course_name(df, courses_df)
    matches_df = select_course_names(
        match_course_name(courses_df, term), "course_name", "course_id"
    )
    return join_matches(df, matches_df, "course_id")


def search_roster_by_course(warehouse: Warehouse, term: str) -> DataFrame:
    """Return the roster rows of the matching courses."""
    if not term:
        # Joining all courses filters out almost nothing, so defer the join until the history has been reduced.
        return with_course_name(
            build_roster(warehouse.recent_enrolments, warehouse.users),
            warehouse.courses,
        )
    return build_roster(
        _filter_by_matching_courses(
            warehouse.recent_enrolments, warehouse.courses, term
        ),
        warehouse.users,
    )


def search_grades_by_course(warehouse: Warehouse, term: str) -> DataFrame:
    """Return the grade rows of the matching courses, with the course name."""
    return _filter_by_matching_courses(warehouse.grade_history, warehouse.courses, term)


def search_grades_by_user(warehouse: Warehouse, term: str) -> DataFrame:
    """Return the grade rows of the matching users, with the course name."""
    matches_df = match_user_name(warehouse.users, term).select(
        col("id").alias("user_id")
    )
    return with_course_name(
        join_matches(warehouse.grade_history, matches_df, "user_id"), warehouse.courses
    )


def autocomplete_users(
    spark: SparkSession, warehouse_dir: str, term: str = "A VAL"
) -> DataFrame:
    """Suggest the ten matching users with the lowest ids."""
    return limit_rows(
        select_user_names(match_user_name(Warehouse(spark, warehouse_dir).users, term))
    )


def autocomplete_courses(
    spark: SparkSession, warehouse_dir: str, term: str = "integra_ao"
) -> DataFrame:
    """Suggest the ten matching courses with the lowest ids."""
    return limit_rows(
        select_course_names(
            match_course_name(Warehouse(spark, warehouse_dir).courses, term)
        )
    )


def all_courses(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List all courses, including hidden and ended ones."""
    return Warehouse(spark, warehouse_dir).courses.select("id", "fullname")


def users_by_course(
    spark: SparkSession, warehouse_dir: str, term: str = "INTEGRACAO"
) -> DataFrame:
    """List the students of every matching course, with their role name."""
    warehouse = Warehouse(spark, warehouse_dir)
    students_df = with_role_name(
        search_roster_by_course(warehouse, term), warehouse.roles
    )
    return students_df.select("firstname", "lastname", "shortname")


def all_students_by_course(
    spark: SparkSession, warehouse_dir: str, term: str = ""
) -> DataFrame:
    """List the names of the students of every matching course, once per course."""
    return search_roster_by_course(Warehouse(spark, warehouse_dir), term).select(
        "firstname", "lastname"
    )


def grades_by_user(
    spark: SparkSession, warehouse_dir: str, term: str = "valdorao"
) -> DataFrame:
    """List every stored grade of every matching user."""
    return search_grades_by_user(Warehouse(spark, warehouse_dir), term).select(
        "course_name", "grade"
    )


def all_grades_by_course(
    spark: SparkSession, warehouse_dir: str, term: str = "integração"
) -> DataFrame:
    """List every stored grade of every matching course."""
    return search_grades_by_course(Warehouse(spark, warehouse_dir), term).select(
        "course_name", "grade"
    )


def grade_series_for_user(
    spark: SparkSession, warehouse_dir: str, term: str = "Zoélia Valdorão"
) -> DataFrame:
    """Return bar chart data for a student: one row per stored grade, labelled by course."""
    return _to_chart_data(
        search_grades_by_user(Warehouse(spark, warehouse_dir), term), "course_name"
    )


def grade_series_for_course(
    spark: SparkSession, warehouse_dir: str, term: str = "vida academica"
) -> DataFrame:
    """Return bar chart data for a course: one row per stored grade, labelled by student."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _to_chart_data(
        with_student_name(search_grades_by_course(warehouse, term), warehouse.users),
        "student_name",
    )


def _to_chart_data(grades_df: DataFrame, label_column: str) -> DataFrame:
    return grades_df.select(
        col(label_column).alias("label"), grade_to_double("grade").alias("value")
    )


def export_report_json(
    spark: SparkSession, warehouse_dir: str, term: str = "", out_dir: str | None = None
) -> DataFrame:
    """Write the grades of the matching courses as JSON, then read back and return the records."""
    output_path = resolve_result_folder(spark, out_dir, "grade_records")
    write_json(all_grades_by_course(spark, warehouse_dir, term), output_path)
    return read_json_records(spark, output_path, "course_name string, grade string")
