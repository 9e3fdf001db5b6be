"""Student and teacher reports across courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from rollbook.functions.times import (
    epoch_to_datetime,
    from_utc_ntz,
    to_utc_ntz,
    whole_days_between,
)
from rollbook.functions.values import safe_mean
from rollbook.operators.dimensions import (
    select_user_names,
    with_course_name,
    with_student_name,
)
from rollbook.operators.latest import INSERTION_ORDER, current_students, enrolment_state
from rollbook.operators.skew import skew_join
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.json import cast_decimals_to_string, write_json
from rollbook.sources.parquet import resolve_result_folder
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def student_transcripts(
    spark: SparkSession, warehouse_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each student's first, best and current grade per course, and their mean current grade.

    Also writes one JSON record per student, with their courses as a nested array.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    insertion_order = struct(*INSERTION_ORDER)
    grades = warehouse.grade_history.groupBy(*USER_COURSE_KEY).agg(
        min_by("grade", insertion_order).alias("first_grade"),
        F.max("grade").alias("best_grade"),
        max_by("grade", insertion_order).alias("current_grade"),
    )
    course_grades = materialize(with_course_name(grades, warehouse.courses))
    student_means = course_grades.groupBy("user_id").agg(
        safe_mean(F.sum("current_grade"), count("*")).alias("student_mean")
    )
    transcripts = skew_join(
        course_grades, with_student_name(student_means, warehouse.users), "user_id"
    )

    write_json(
        _nest_transcripts(transcripts),
        resolve_result_folder(spark, out_dir, "transcripts"),
    )
    return transcripts.select(
        *USER_COURSE_KEY,
        "student_name",
        "course_name",
        "first_grade",
        "best_grade",
        "current_grade",
        "student_mean",
    )


def _nest_transcripts(transcripts: DataFrame) -> DataFrame:
    """Collect each student's transcript rows into an array, which has at most one entry per course."""
    course_entry = struct(
        "course_id", "course_name", "first_grade", "best_grade", "current_grade"
    )
    return (
        cast_decimals_to_string(transcripts)
        .groupBy("user_id", "student_name", "student_mean")
        .agg(sort_array(collect_list(course_entry)).alias("courses"))
    )


def inactive_students(
    spark: SparkSession, warehouse_dir: str, idle_days: int = 14
) -> DataFrame:
    """List students in active courses who have never accessed them or have been idle for at least ``idle_days``.

    The reference time is the history's latest ``updated_at``, so the result is stable between loads.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.enrolment_history
    (latest_micros,) = history.select(unix_micros(F.max("updated_at"))).first()
    as_of = timestamp_micros(lit(latest_micros).cast("bigint"))

    start_date = col("startdate")
    end_date = col("enddate")
    unset_date = epoch_to_datetime(lit(0))
    has_started = start_date.isNull() | (start_date <= to_utc_ntz(as_of))
    has_not_ended = (
        end_date.isNull() | (end_date == unset_date) | (end_date > to_utc_ntz(as_of))
    )
    active_courses = warehouse.courses.filter(
        (col("visible") == 1) & has_started & has_not_ended
    )

    students = current_students(history, "last_access_ever").withColumnRenamed(
        "last_access_ever", "last_access"
    )
    inactive_df = students.withColumn(
        "idle_days", whole_days_between(from_utc_ntz("last_access"), as_of)
    ).filter(isnull("last_access") | (col("idle_days") >= idle_days))
    inactive_df = inactive_df.join(
        active_courses.select(col("id").alias("course_id")), "course_id"
    )
    inactive_df = inactive_df.join(
        warehouse.users.select(col("id").alias("user_id"), "email"), "user_id"
    )
    return inactive_df.select(*USER_COURSE_KEY, "email", "last_access", "idle_days")


def teacher_workload(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count each teacher's courses, student enrolments (``seats``), and enrolments that were never graded.

    Enrolments are aggregated per course before the join to teachers, and count in full for each teacher.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    enrolments = enrolment_state(warehouse.recent_enrolments)
    graded_keys = (
        warehouse.recent_grades.select(*USER_COURSE_KEY)
        .distinct()
        .withColumn("graded", lit(True))
    )
    course_counts = (
        enrolments.filter("is_student")
        .join(graded_keys, list(USER_COURSE_KEY), "left")
        .groupBy("course_id")
        .agg(
            count("*").alias("seats"),
            count_if(isnull("graded")).alias("ungraded_seats"),
        )
    )
    teacher_courses = skew_join(
        enrolments.filter("is_teacher").select(*USER_COURSE_KEY),
        course_counts,
        "course_id",
        "left",
    ).fillna(0)
    workload = teacher_courses.groupBy("user_id").agg(
        count("*").alias("courses"),
        F.sum("seats").alias("seats"),
        F.sum("ungraded_seats").alias("ungraded_seats"),
    )
    return select_user_names(warehouse.users, "teacher_name", "user_id").join(
        workload, "user_id"
    )
