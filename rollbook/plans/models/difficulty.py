"""Course difficulty estimation, controlling for student ability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from rollbook.functions.values import grade_to_double, is_percentage, safe_mean
from rollbook.operators.latest import current_grades
from rollbook.operators.linear import conjugate_gradient
from rollbook.operators.skew import skew_join
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.scratch import materialize, workspace
from rollbook.sources.warehouse import Warehouse


def course_difficulty(
    spark: SparkSession,
    warehouse_dir: str,
    penalty: float = 5.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Estimate the grade that an average student would get in each course; lower means harder.

    Each current grade is modelled as the global mean plus a user effect and a course effect. The
    effects are fitted by ridge regression with L2 regularisation strength ``penalty``.
    ``adjusted_grade`` is the mean plus the course effect, accurate to within ``tolerance``.

    Given the course effects, each user effect has a closed form. Substituting it leaves a linear
    system in the course effects alone. Its matrix would have an entry for every pair of courses that
    share a user, so the solver is matrix-free: each product aggregates by user and then by course.
    """
    grades = current_grades(Warehouse(spark, warehouse_dir).recent_grades).filter(
        is_percentage("grade")
    )
    with workspace(spark) as scratch:
        grades, metrics = scratch.keep_and_measure(
            grades.select(*USER_COURSE_KEY, "grade"), mean=avg(grade_to_double("grade"))
        )
        global_mean = lit(metrics["mean"]).cast("double")

        def sum_residuals_by_course(df: DataFrame) -> DataFrame:
            """Sum the residuals of ``value`` per course after subtracting the fitted user effects."""
            effect = F.sum("value") / (count("*") + penalty)
            user_effects = df.groupBy("user_id").agg(effect.alias("effect"))
            residual_sum = F.sum(col("value") - col("effect")).alias("value")
            return (
                skew_join(df, user_effects, "user_id")
                .groupBy("course_id")
                .agg(residual_sum)
            )

        course_stats = grades.groupBy("course_id").agg(
            count("*").alias("graded"),
            safe_mean(F.sum("grade"), count("*")).alias("mean_grade"),
        )
        system = sum_residuals_by_course(
            grades.withColumn("value", grade_to_double("grade") - global_mean)
        ).join(course_stats, "course_id")
        course_effects = conjugate_gradient(
            scratch,
            key="course_id",
            system=system.withColumn("scale", col("graded") + penalty),
            multiply=lambda vector: sum_residuals_by_course(
                skew_join(grades, vector, "course_id")
            ),
            ridge=penalty,
            tolerance=tolerance,
        )
        adjusted_grades = course_effects.select(
            "course_id", (global_mean + col("value")).alias("adjusted_grade")
        )
        return materialize(course_stats.join(adjusted_grades, "course_id"))
