"""Deduplication, validity periods and point-in-time queries for the grade history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from rollbook.functions.times import utc_date
from rollbook.operators.sequences import join_as_of, build_validity_periods
from rollbook.plans.load.histories import condense
from rollbook.schemas import GRADE_HISTORY, USER_COURSE_KEY
from rollbook.sources.parquet import write_result
from rollbook.sources.warehouse import Warehouse


def latest_grades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize and return the latest grade records per user and course, including ties.

    Subsequent jobs that need current grades read these records instead of scanning earlier loads.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    condense(warehouse, GRADE_HISTORY)
    warehouse.publish()
    return warehouse.recent_grades


def dedupe_grade_history(
    spark: SparkSession, warehouse_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history by user, course, grade and day, and write it partitioned by day.

    ``copies`` holds the number of original rows in each group.
    """
    history = Warehouse(spark, warehouse_dir).grade_history
    first_records = history.groupBy(
        *USER_COURSE_KEY, "grade", utc_date("updated_at").alias("day")
    ).agg(
        F.min("id").alias("id"),
        min_by("updated_at", "id").alias("updated_at"),
        count("*").alias("copies"),
    )
    deduplicated = first_records.select(*GRADE_HISTORY.columns, "copies", "day")
    return write_result(
        deduplicated, out_dir, "deduplicated_grades", partition_by="day"
    ).drop("day")


def grade_periods(
    spark: SparkSession, warehouse_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collapse consecutive unchanged grades into validity periods and write the result."""
    history = Warehouse(spark, warehouse_dir).grade_history
    return write_result(
        build_validity_periods(history, USER_COURSE_KEY, "grade"),
        out_dir,
        "grade_periods",
    )


def grades_with_enrolment_as_of(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Join each grade record to the enrolment's role and last access as of the grade's timestamp."""
    warehouse = Warehouse(spark, warehouse_dir)
    return join_as_of(
        warehouse.grade_history,
        warehouse.enrolment_history,
        USER_COURSE_KEY,
        "enrolment",
    ).select(
        col("id").alias("grade_id"),
        *USER_COURSE_KEY,
        "grade",
        "updated_at",
        col("enrolment.id").alias("enrolment_id"),
        "enrolment.role_id",
        "enrolment.last_access",
    )
