"""Propagate source deletes to the warehouse. The daily load never applies them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from rollbook.operators.deletes import (
    with_reference_count,
    delete_cascade,
    restrict_deletes,
    anti_join,
)
from rollbook.operators.skew import skew_join
from rollbook.plans.load.histories import retain_rows
from rollbook.plans.load.stages import USER_ID_COLUMNS
from rollbook.schemas import (
    COURSES,
    ENROLMENT_HISTORY,
    GRADE_HISTORY,
    USER_COURSE_KEY,
    SRC_COURSES,
    SRC_USERS,
    USERS,
    Table,
)
from rollbook.sources.parquet import write_result
from rollbook.sources.scratch import workspace
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse


def delete_restricted(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Delete users and courses removed from the source, unless the enrolment history references them.

    Writes and returns the ``outcome`` for each one: ``deleted`` or ``blocked``. An empty source table
    is treated as a failed export and triggers no deletes.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)

    def classify_deletes(
        entity: str, target: DataFrame, source_table: Table, is_present: Column
    ) -> DataFrame:
        latest_snapshot = source.newest(source_table)
        candidates = target.select("id").filter(lit(not latest_snapshot.is_empty))
        missing_ids = anti_join(
            candidates, latest_snapshot.read(source_table).filter(is_present), "id"
        )
        outcomes = restrict_deletes(
            missing_ids, warehouse.enrolment_history, f"{entity}_id"
        )
        return outcomes.select(lit(entity).alias("entity"), "*")

    users = classify_deletes(
        "user", warehouse.users, SRC_USERS, is_present=~col("deleted").eqNullSafe(1)
    )
    courses = classify_deletes(
        "course", warehouse.courses, SRC_COURSES, is_present=lit(True)
    )
    decisions = write_result(users.union(courses), out_dir, "delete_decisions")

    deleted = decisions.filter(col("outcome") == "deleted")
    warehouse.replace_together(
        {
            USERS: anti_join(
                warehouse.users, deleted.filter(col("entity") == "user"), "id"
            ),
            COURSES: anti_join(
                warehouse.courses, deleted.filter(col("entity") == "course"), "id"
            ),
        }
    )
    warehouse.publish()
    return decisions


def delete_enrolments_cascade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the enrolments of deleted users, apply the declared cascade and return the remaining rows.

    The cascade removes all grades of those users and all grades in their courses, including those
    of other users. Use ``erase_deleted_users`` to remove only the deleted users' own rows.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    latest_users = Source(spark, data_dir).newest(SRC_USERS).read(SRC_USERS)
    deleted_users = (
        latest_users.filter(col("deleted") == 1)
        .select(col("id").alias("user_id"))
        .distinct()
    )
    with workspace(spark) as scratch:
        # Materialize the keys so Spark knows their size and, if they are small, can avoid shuffling the history tables.
        delete_keys = scratch.keep(
            skew_join(
                warehouse.recent_enrolments.select(*USER_COURSE_KEY).distinct(),
                deleted_users,
                "user_id",
            )
        )
        remaining = {
            ENROLMENT_HISTORY: anti_join(
                warehouse.enrolment_history, delete_keys, "user_id"
            ),
            GRADE_HISTORY: delete_cascade(warehouse.grade_history, delete_keys),
        }
        if not delete_keys.isEmpty():
            retain_rows(warehouse, remaining)
    warehouse.publish()

    enrolments, grades = (
        warehouse.read(table).select(
            lit(table.name).alias("table_name"), "id", "user_id", "course_id"
        )
        for table in remaining
    )
    return enrolments.union(grades)


def erase_deleted_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Hard-delete users whose latest source record is flagged deleted, along with their own history.

    Their quarantined rows are also removed. Writes and returns a per-user audit report of what was deleted.
    The rows remain in the folders of older versions until those are cleaned up; see ``Warehouse.unused_folders``.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    source = Source(spark, data_dir)
    grouped_by_user = (
        source.only(source.snapshots([SRC_USERS]))
        .read(SRC_USERS)
        .groupBy(col("id").alias("user_id"))
    )
    deleted_users = grouped_by_user.agg(
        max_by("deleted", "snapshot_at").alias("deleted")
    ).filter(col("deleted") == 1)

    existing_users = warehouse.users.select(
        col("id").alias("user_id"), lit(True).alias("had_user_row")
    )
    report = (
        deleted_users.select("user_id")
        .join(existing_users, "user_id", "left")
        .fillna(False, subset="had_user_row")
    )
    report = with_reference_count(
        report, warehouse.enrolment_history, "user_id", "enrolment_rows"
    )
    report = with_reference_count(
        report, warehouse.grade_history, "user_id", "grade_rows"
    )
    report = write_result(report, out_dir, "erased_users")

    # The source soft-deletes users, so most runs find nothing new. Skip the history rewrite in that case.
    enrolment_count, grade_count = report.select(
        F.sum("enrolment_rows"), F.sum("grade_rows")
    ).first()
    delete_counts = {ENROLMENT_HISTORY: enrolment_count, GRADE_HISTORY: grade_count}
    remaining = {
        table: anti_join(
            warehouse.read(table), report.withColumnRenamed("user_id", column), column
        )
        for table, column in USER_ID_COLUMNS.items()
        if delete_counts.get(table, warehouse.has(table))
    }
    retain_rows(warehouse, remaining)
    warehouse.publish()
    return report
