"""Per-course grade reports and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    least,
    lit,
    median,
    percentile_approx,
    stddev_samp,
    when,
)

from rollbook.functions.values import safe_mean
from rollbook.operators.dimensions import (
    select_course_names,
    with_course_name,
    with_student_name,
)
from rollbook.operators.latest import current_grades, current_students
from rollbook.operators.skew import skew_join
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.parquet import write_result
from rollbook.sources.warehouse import Warehouse

# The rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY of a course's rows.
PERCENTILE_ACCURACY = 1000


def course_gradebook(
    spark: SparkSession, warehouse_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every course's gradebook, listing each current student's current grade and last access."""
    warehouse = Warehouse(spark, warehouse_dir)
    students = current_students(warehouse.recent_enrolments, "last_access")
    student_grades = students.join(
        current_grades(warehouse.recent_grades), list(USER_COURSE_KEY), "left"
    )
    gradebook = with_course_name(
        with_student_name(student_grades, warehouse.users), warehouse.courses
    ).select(
        "course_id",
        "user_id",
        "course_name",
        "student_name",
        "grade",
        "graded_at",
        "last_access",
    )
    return write_result(gradebook, out_dir, "gradebook")


def course_grade_statistics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute summary statistics of current grades for every course, including courses with no grades.

    The median is exact. Spark computes it from a count per distinct value, and a grade has fewer
    than 200,000 possible values regardless of course size.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    statistics = (
        current_grades(warehouse.recent_grades)
        .groupBy("course_id")
        .agg(
            count("*").alias("graded"),
            F.min("grade").alias("min_grade"),
            F.max("grade").alias("max_grade"),
            safe_mean(F.sum("grade"), count("*")).alias("mean_grade"),
            median("grade").alias("median_grade"),
            stddev_samp("grade").alias("stddev_grade"),
        )
    )
    courses = select_course_names(warehouse.courses, "course_name", "course_id")
    return courses.join(statistics, "course_id", "left").fillna(0, subset="graded")


def grade_histogram(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count each course's current grades in ten-point bands.

    Band 9 includes 100. Band -1 holds negative grades, and band 10 holds grades above 100.
    """
    grade = col("grade")
    band = (
        when(grade < 0, -1)
        .when(grade > 100, 10)
        .otherwise(least(floor(grade / 10).cast("int"), lit(9)))
    )
    band_counts = (
        current_grades(Warehouse(spark, warehouse_dir).recent_grades)
        .groupBy("course_id", band.alias("band"))
        .agg(count("*").alias("students"))
    )
    return band_counts.withColumn(
        "share",
        col("students") / F.sum("students").over(Window.partitionBy("course_id")),
    )


def top_students_per_course(
    spark: SparkSession, warehouse_dir: str, places: int = 3
) -> DataFrame:
    """Return each course's top-ranked current students by grade. Ties share a rank and are all included.

    Ranks are computed over each course's distinct grades, so no task has to sort all its students.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    student_grades = current_students(warehouse.recent_enrolments).join(
        current_grades(warehouse.recent_grades), list(USER_COURSE_KEY)
    )
    students = with_student_name(student_grades, warehouse.users)

    rank_window = Window.partitionBy("course_id").orderBy(desc("grade"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranked_grades = (
        students.groupBy("course_id", "grade")
        .count()
        .withColumn("place", rank.cast("int"))
    )
    top_students = skew_join(
        students, ranked_grades.filter(col("place") <= places), ["course_id", "grade"]
    )
    return top_students.select("course_id", "user_id", "student_name", "grade", "place")


def approx_grade_percentiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each course's full grade history in one pass."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(
        "grade", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        Warehouse(spark, warehouse_dir)
        .grade_history.groupBy("course_id")
        .agg(
            count("*").alias("grade_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
