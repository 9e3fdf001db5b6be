"""Course catalogue analytics: category rollups and enrolment overlap between courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnull,
    when,
)

from rollbook.functions.values import safe_mean
from rollbook.operators.graphs import connected_components, count_shared_members
from rollbook.operators.latest import current_grades, current_students
from rollbook.operators.skew import skew_join
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def category_rollup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Roll up course, enrolment and distinct student counts and mean grade by category and visibility.

    ``level`` is ``detail``, ``category`` or ``total``; it distinguishes a subtotal from a null category.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    courses = warehouse.courses.select(
        col("id").alias("course_id"), "category", "visible"
    )
    grades = current_grades(warehouse.recent_grades)
    enrolments = current_students(warehouse.recent_enrolments).join(
        grades, list(USER_COURSE_KEY), "left"
    )
    # Add one row with a null user per course, so that courses without students are counted too.
    rollup_input = enrolments.join(courses, "course_id").unionByName(
        courses, allowMissingColumns=True
    )

    level = (
        when(grouping_id() == 0, "detail")
        .when(grouping_id() == 1, "category")
        .otherwise("total")
    )
    totals = rollup_input.rollup("category", "visible").agg(
        level.alias("level"),
        count_if(isnull("user_id")).alias("courses"),
        count("user_id").alias("seats"),
        count_distinct("user_id").alias("students"),
        safe_mean(F.sum("grade"), count("grade")).alias("mean_grade"),
    )
    return totals.select(
        "level", "category", "visible", "courses", "seats", "students", "mean_grade"
    )


def course_overlap(
    spark: SparkSession, warehouse_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find the pairs of courses with at least ``min_shared`` current students in common, for timetabling."""
    return _compute_course_overlap(
        _load_current_enrolments(spark, warehouse_dir), min_shared
    )


def course_communities(
    spark: SparkSession,
    warehouse_dir: str,
    min_shared: int = 3,
    min_jaccard: float = 0.2,
) -> DataFrame:
    """Group courses into study programmes: connected components of courses with enough student overlap."""
    enrolments = _load_current_enrolments(spark, warehouse_dir)
    # The Jaccard similarity of two courses is at most the ratio of their sizes.
    overlaps = _compute_course_overlap(enrolments, min_shared, size_ratio=min_jaccard)
    edges = overlaps.filter(col("jaccard") >= min_jaccard).select(
        "course_a", "course_b"
    )
    communities = connected_components(_sizes(enrolments), edges, "course_id")
    return communities.withColumnsRenamed(
        {"component_id": "community_id", "component_size": "community_size"}
    )


def _load_current_enrolments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return materialize(
        current_students(Warehouse(spark, warehouse_dir).recent_enrolments)
    )


def _sizes(enrolments: DataFrame) -> DataFrame:
    return enrolments.groupBy("course_id").agg(count("*").alias("students"))


def _compute_course_overlap(
    enrolments: DataFrame, min_shared: int, size_ratio: float = 0.0
) -> DataFrame:
    pairs = count_shared_members(
        enrolments, "course_id", "user_id", min_shared, size_ratio
    )
    pairs = pairs.toDF("course_a", "course_b", "shared_students")
    for suffix in ("a", "b"):
        pairs = skew_join(
            pairs,
            _sizes(enrolments).toDF(f"course_{suffix}", f"students_{suffix}"),
            f"course_{suffix}",
        )
    union_size = col("students_a") + col("students_b") - col("shared_students")
    jaccard = (col("shared_students") / union_size).alias("jaccard")
    return pairs.select(
        "course_a", "course_b", "shared_students", "students_a", "students_b", jaccard
    )
