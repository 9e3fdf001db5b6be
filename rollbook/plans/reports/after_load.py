"""End-to-end jobs that load source snapshots and then run a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.load.run import load_snapshots
from rollbook.plans.load.stages import (
    DAILY_LOAD_STAGES,
    LOAD_COURSES,
    LOAD_ENROLMENTS,
    LOAD_USERS,
)
from rollbook.plans.reports.search import search_grades_by_user, search_roster_by_course
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse


def sync_then_roster(
    spark: SparkSession,
    data_dir: str,
    term: str = "integracao",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the pending users, courses and enrolments, then list the students of the matching courses."""
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    load_snapshots(
        Source(spark, data_dir), warehouse, [LOAD_USERS, LOAD_COURSES, LOAD_ENROLMENTS]
    )
    return search_roster_by_course(warehouse, term).select(
        "user_id", "course_id", "firstname", "lastname"
    )


def first_load_then_grades(
    spark: SparkSession,
    data_dir: str,
    term: str = "valdorao",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the snapshots into a new, empty warehouse, then list the grades of the matching users."""
    warehouse = Warehouse.afresh(spark, warehouse_dir)
    load_snapshots(Source(spark, data_dir), warehouse, DAILY_LOAD_STAGES)
    return search_grades_by_user(warehouse, term).select(
        "user_id", "course_name", "grade", "updated_at"
    )
