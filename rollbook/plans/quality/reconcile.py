"""Comparing the warehouse with the newest snapshot of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, struct, when

from rollbook.operators.extract import filter_roles, join_grade_items
from rollbook.operators.latest import current_grades, current_students
from rollbook.operators.skew import skew_join
from rollbook.schemas import (
    USER_COURSE_KEY,
    SRC_CONTEXTS,
    SRC_GRADE_ITEMS,
    SRC_GRADES,
    SRC_ROLE_ASSIGNMENTS,
    SRC_USERS,
    STUDENT_ROLE_ID,
    USERS,
)
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse


def reconcile_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the users who are ``not_loaded``, have ``vanished``, are ``inactive`` or whose row ``differs``.

    For the last, ``changed_columns`` names the columns. Text is compared exactly.
    """
    details = [name for name in USERS.columns if name != "id"]
    stored = Warehouse(spark, warehouse_dir or data_dir).users.select(
        "id", struct(*details).alias("stored")
    )
    newest = Source(spark, data_dir).newest(SRC_USERS).read(SRC_USERS)
    exported = newest.select(
        "id", "deleted", struct(*details).alias("exported")
    ).distinct()

    active = col("deleted").eqNullSafe(0)
    differing = (
        when(~col("stored")[name].eqNullSafe(col("exported")[name]), name)
        for name in details
    )
    changed = concat_ws(",", *differing)
    status = (
        when(isnull("stored"), when(active, "not_loaded"))
        .when(isnull("exported"), "vanished")
        .when(~active, "inactive")
        .when(changed != "", "differs")
    )
    compared = (
        stored.join(exported, "id", "full")
        .withColumn("status", status)
        .filter(isnotnull("status"))
    )
    return compared.select(
        "id",
        "status",
        when(col("status") == "differs", changed).alias("changed_columns"),
    )


def reconcile_grades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the current grades that are ``source_only``, ``warehouse_only`` or whose value ``differs``.

    Where the source has several totals for a user and course, the highest counts.
    """
    newest = Source(spark, data_dir).newest(SRC_GRADES)
    totals = join_grade_items(newest.read(SRC_GRADES), newest.read(SRC_GRADE_ITEMS))
    exported = (
        totals.dropna(subset=[*USER_COURSE_KEY, "grade"])
        .groupBy(*USER_COURSE_KEY)
        .agg(F.max("grade").cast("decimal(8,2)").alias("source_grade"))
    )
    current = current_grades(Warehouse(spark, warehouse_dir or data_dir).recent_grades)
    stored = current.select(*USER_COURSE_KEY, col("grade").alias("stored_grade"))
    status = (
        when(isnull("stored_grade"), "source_only")
        .when(isnull("source_grade"), "warehouse_only")
        .when(col("source_grade") != col("stored_grade"), "differs")
    )
    return (
        exported.join(stored, list(USER_COURSE_KEY), "full")
        .withColumn("status", status)
        .filter(isnotnull("status"))
    )


def stale_roster_entries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the students whom rosters still list although the source no longer has them in the course.

    Leaving a course writes no history row, so rosters never drop anyone. The ``reason`` is
    ``user_gone``, ``user_deleted`` or ``not_assigned``, as of the newest snapshot that has role
    assignments. Without such a snapshot nothing can be said, and nobody is listed.
    """
    newest = Source(spark, data_dir).newest(SRC_ROLE_ASSIGNMENTS)
    contexts = (
        newest.read(SRC_CONTEXTS)
        .select(col("id").alias("contextid"), "instanceid")
        .distinct()
    )
    assigned = (
        skew_join(
            filter_roles(newest.read(SRC_ROLE_ASSIGNMENTS), [STUDENT_ROLE_ID]),
            contexts,
            "contextid",
        )
        .select(col("userid").alias("user_id"), col("instanceid").alias("course_id"))
        .distinct()
        .withColumn("assigned", lit(True))
    )
    accounts = (
        newest.read(SRC_USERS)
        .select(
            col("id").alias("user_id"), col("deleted").eqNullSafe(1).alias("is_deleted")
        )
        .distinct()
    )
    students = current_students(
        Warehouse(spark, warehouse_dir or data_dir).recent_enrolments, "updated_at"
    )
    compared = skew_join(
        students.join(assigned, list(USER_COURSE_KEY), "left"),
        accounts,
        "user_id",
        "left",
    )
    reason = (
        when(isnull("is_deleted"), "user_gone")
        .when(col("is_deleted"), "user_deleted")
        .when(isnull("assigned"), "not_assigned")
    )
    stale = compared.filter(reason.isNotNull() & lit(not newest.is_empty))
    return stale.select(
        *USER_COURSE_KEY, reason.alias("reason"), col("updated_at").alias("last_loaded")
    )
