"""Point-in-time queries, change tracking and retention for the enrolment history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    date_sub,
    inline,
    lag,
    lit,
    sort_array,
    struct,
)

from rollbook.functions.times import load_timestamp, start_of_day, utc_date
from rollbook.operators.calendar import LoadDays
from rollbook.operators.dimensions import with_course_name, with_student_name
from rollbook.operators.latest import current_students, get_latest_records_salted
from rollbook.operators.sequences import find_consecutive_runs
from rollbook.operators.skew import skew_join
from rollbook.plans.load.histories import condense, retain_rows
from rollbook.schemas import ENROLMENT_HISTORY, USER_COURSE_KEY
from rollbook.sources.warehouse import Warehouse


def latest_enrolments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize and return the latest enrolment records per user and course, including ties.

    Subsequent roster queries read these records instead of scanning earlier loads.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    condense(warehouse, ENROLMENT_HISTORY)
    warehouse.publish()
    return warehouse.recent_enrolments


def roster_as_of(
    spark: SparkSession,
    warehouse_dir: str,
    as_of: datetime | str = "2025-03-09 03:00:00",
) -> DataFrame:
    """Return each course's roster as of a UTC timestamp, using current student and course names."""
    warehouse = Warehouse(spark, warehouse_dir)
    history_as_of = warehouse.enrolment_history.filter(
        col("updated_at") <= load_timestamp(as_of)
    )
    students = current_students(history_as_of, "updated_at", "last_access")
    return with_course_name(
        with_student_name(students, warehouse.users), warehouse.courses
    ).select(
        "course_id",
        "user_id",
        "course_name",
        "student_name",
        col("updated_at").alias("loaded_at"),
        "last_access",
    )


def enrolment_spells(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return enrolment periods: one row per run of consecutive load days for each user, course and role.

    Days on which no load ran do not count as gaps.
    """
    history = Warehouse(spark, warehouse_dir).enrolment_history
    load_days = LoadDays.of(history)
    periods = find_consecutive_runs(
        load_days.number(history, utc_date("updated_at")),
        [*USER_COURSE_KEY, "role_id"],
        "day_no",
    )
    return periods.select(
        *USER_COURSE_KEY,
        "role_id",
        load_days.date("first_no").alias("first_day"),
        load_days.date("last_no").alias("last_day"),
        (col("last_no") - col("first_no") + 1).alias("load_days"),
        (col("last_no") == len(load_days)).alias("is_open"),
    )


def role_changes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the days on which a user's roles in a course differ from their previous recorded day."""
    history = Warehouse(spark, warehouse_dir).enrolment_history
    # Deduplicate by day and role. Most users only ever have one role, so they can be filtered out early.
    role_history = history.groupBy(*USER_COURSE_KEY).agg(
        collect_set(
            struct(utc_date("updated_at").alias("change_day"), "role_id")
        ).alias("held"),
        (F.min("role_id") != F.max("role_id")).alias("several_roles"),
    )
    role_history = role_history.filter("several_roles").select(
        *USER_COURSE_KEY, inline("held")
    )
    roles = array_join(sort_array(collect_set("role_id")).cast("array<string>"), ",")
    daily_roles = role_history.groupBy(*USER_COURSE_KEY, "change_day").agg(
        roles.alias("new_roles")
    )
    day_window = Window.partitionBy(*USER_COURSE_KEY).orderBy("change_day")
    transitions = daily_roles.select(
        *USER_COURSE_KEY,
        "change_day",
        lag("change_day").over(day_window).alias("previous_day"),
        lag("new_roles").over(day_window).alias("old_roles"),
        "new_roles",
    )
    return transitions.filter(col("old_roles") != col("new_roles"))


def prune_enrolment_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    keep_days: int = 7,
) -> DataFrame:
    """Prune the history to its last ``keep_days`` calendar days without changing any current roster.

    The latest records per user and course are retained regardless of age.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    history = warehouse.enrolment_history
    last_day = history.select(utc_date(F.max("updated_at"))).first()[0]
    is_recent = col("updated_at") >= start_of_day(
        date_sub(lit(last_day), keep_days - 1)
    )
    recent = history.filter(is_recent)
    latest_before_cutoff = get_latest_records_salted(
        warehouse.recent_enrolments.filter(~is_recent), USER_COURSE_KEY, "updated_at"
    )
    not_superseded = skew_join(
        latest_before_cutoff,
        recent.select(*USER_COURSE_KEY).distinct(),
        USER_COURSE_KEY,
        "left_anti",
    )
    retain_rows(warehouse, {ENROLMENT_HISTORY: recent.unionByName(not_superseded)})
    warehouse.publish()
    return warehouse.enrolment_history
