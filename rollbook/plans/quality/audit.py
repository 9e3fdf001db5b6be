"""Referential integrity and completeness checks for the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from rollbook.functions.times import utc_date
from rollbook.operators.calendar import LoadDays
from rollbook.operators.latest import INSERTION_ORDER
from rollbook.operators.sequences import find_consecutive_runs
from rollbook.operators.skew import skew_join
from rollbook.schemas import ENROLMENT_HISTORY, GRADE_HISTORY, USER_COURSE_KEY, Table
from rollbook.sources.warehouse import Warehouse


def audit_warehouse_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the values that violate any of the five foreign keys. The result is empty if all of them hold.

    Each history table is aggregated to one row per key value before the anti join with its parent table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    enrolments = warehouse.enrolment_history
    grades = warehouse.grade_history
    rules = (
        ("enrolment_user", enrolments, "user_id", warehouse.users.select("id")),
        ("enrolment_course", enrolments, "course_id", warehouse.courses.select("id")),
        ("enrolment_role", enrolments, "role_id", warehouse.roles.select("id")),
        (
            "grade_user",
            grades,
            "user_id",
            warehouse.recent_enrolments.select("user_id").distinct(),
        ),
        (
            "grade_course",
            grades,
            "course_id",
            warehouse.recent_enrolments.select("course_id").distinct(),
        ),
    )
    return reduce(DataFrame.union, (_find_orphan_keys(*rule) for rule in rules))


def _find_orphan_keys(
    rule_name: str, history: DataFrame, column: str, parent_ids: DataFrame
) -> DataFrame:
    referenced_ids = history.groupBy(col(column).alias("missing_id")).agg(
        count("*").alias("row_count"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
    )
    return referenced_ids.join(
        parent_ids.toDF("missing_id"), "missing_id", "left_anti"
    ).select(
        lit(rule_name).alias("rule_name"),
        col("missing_id").cast("bigint"),
        "row_count",
        "first_seen",
        "last_seen",
    )


def grades_without_enrolment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find users with grades in a course that they were never enrolled in.

    The load accepts these rows because it validates a grade's user and course separately.
    ``user_known`` and ``course_known`` indicate whether the user and the course each appear in any enrolment.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    enrolments = warehouse.recent_enrolments
    grade_summary = warehouse.grade_history.groupBy(*USER_COURSE_KEY).agg(
        count("*").alias("grade_rows"),
        max_by("grade", struct(*INSERTION_ORDER)).alias("grade"),
    )
    orphan_grades = grade_summary.join(
        enrolments.select(*USER_COURSE_KEY).distinct(),
        list(USER_COURSE_KEY),
        "left_anti",
    )
    for key_column, flag_column in (
        ("user_id", "user_known"),
        ("course_id", "course_known"),
    ):
        known_ids = (
            enrolments.select(key_column).distinct().withColumn(flag_column, lit(True))
        )
        orphan_grades = skew_join(orphan_grades, known_ids, key_column, "left").fillna(
            False, subset=flag_column
        )
    return orphan_grades.select(*grade_summary.columns, "user_known", "course_known")


def incomplete_loads(
    spark: SparkSession, warehouse_dir: str, tolerated_share: float = 0.05
) -> DataFrame:
    """Count the ``stored`` and ``missed`` user-course pairs per history table and load day.

    A pair is missed if it has rows before and after that day but none on it. A few gaps are expected
    from students who left and re-enrolled; a share above ``tolerated_share`` indicates a partial load.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def compute_daily_coverage(table: Table) -> DataFrame:
        history = warehouse.read(table)
        load_days = LoadDays.of(history)
        consecutive_runs = find_consecutive_runs(
            load_days.number(history, utc_date("updated_at")), USER_COURSE_KEY, "day_no"
        )
        next_run_start = lead("first_no").over(
            Window.partitionBy(*USER_COURSE_KEY).orderBy("first_no")
        )
        # Aggregate pairs with the same run and following gap before exploding to one row per day.
        grouped_runs = consecutive_runs.withColumn("back_on", next_run_start).groupBy(
            "first_no", "last_no", "back_on"
        )
        day_numbers = sequence("first_no", coalesce(col("back_on") - 1, "last_no"))
        is_stored = col("day_no") <= col("last_no")
        return (
            grouped_runs.count()
            .withColumn("day_no", explode(day_numbers))
            .groupBy(
                lit(table.name).alias("table_name"),
                load_days.date("day_no").alias("load_day"),
            )
            .agg(
                F.sum(when(is_stored, col("count")).otherwise(0)).alias("stored"),
                F.sum(when(is_stored, 0).otherwise(col("count"))).alias("missed"),
            )
        )

    exceeds_tolerance = col("missed") > tolerated_share * (
        col("stored") + col("missed")
    )
    return (
        compute_daily_coverage(ENROLMENT_HISTORY)
        .union(compute_daily_coverage(GRADE_HISTORY))
        .withColumn("is_incomplete", exceeds_tolerance)
    )
