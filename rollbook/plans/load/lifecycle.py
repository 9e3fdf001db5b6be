"""Warehouse creation, monitoring and maintenance, and a crash recovery simulation for the load."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from rollbook.plans.load.histories import write_tables
from rollbook.plans.load.run import FAILED_STAGES, LOAD_SUMMARY, Load, load_snapshots
from rollbook.plans.load.stages import ALL_STAGES, DAILY_LOAD_STAGES, LOAD_GRADES
from rollbook.schemas import LOADED_TABLES, WAREHOUSE_TABLES
from rollbook.sources.parquet import create_local_df
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse


class _SimulatedCrashError(Exception):
    """Raised to simulate a hard crash that bypasses the load's failure handling."""


def create_warehouse(
    spark: SparkSession, data_dir: str | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the five warehouse tables from scratch and return a summary of each.

    Existing warehouse rows are copied from ``data_dir`` if it is given; otherwise only the roles are
    populated. Replaces anything previously published at ``warehouse_dir``.
    """
    warehouse = Warehouse.afresh(spark, warehouse_dir)
    if data_dir:
        existing = Warehouse(spark, data_dir)
        warehouse.progress = existing.progress
        write_tables(
            warehouse, {table: existing.read(table) for table in LOADED_TABLES}
        )
    warehouse.publish()
    return describe_tables(warehouse)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the column names, row count and id range of each warehouse table."""
    summaries = []
    for table in WAREHOUSE_TABLES:
        df = warehouse.read(table)
        summaries.append(
            df.select(
                lit(table.name).alias("table_name"),
                lit(",".join(df.columns)).alias("column_names"),
                count("*").alias("row_count"),
                F.min("id").cast("bigint").alias("min_id"),
                F.max("id").cast("bigint").alias("max_id"),
            )
        )
    return reduce(DataFrame.union, summaries)


def course_contents(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the history row counts, distinct enrolled user count and grade sum for each course."""
    warehouse = Warehouse(spark, warehouse_dir)
    enrolments = warehouse.enrolment_history.groupBy("course_id").agg(
        count("*").alias("enrolment_rows"),
        count_distinct("user_id").alias("enrolled_users"),
    )
    grades = warehouse.grade_history.groupBy("course_id").agg(
        count("*").alias("grade_rows"),
        F.sum(col("grade").cast("decimal(10,2)")).alias("grade_sum"),
    )
    courses = warehouse.courses.select(
        col("id").alias("course_id"), "fullname", "timecreated"
    )
    return (
        courses.join(enrolments, "course_id", "left")
        .join(grades, "course_id", "left")
        .fillna(0)
    )


def sync_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the status and row counts per snapshot and stage for all published loads."""
    return Warehouse(spark, warehouse_dir).read(LOAD_SUMMARY)


def failed_stages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return every failed stage attempt with its snapshot and error message."""
    return Warehouse(spark, warehouse_dir).read(FAILED_STAGES)


def refused_rows(spark: SparkSession, warehouse_dir: str, stage: str) -> DataFrame:
    """Return a stage's quarantined (skipped or rejected) rows with their reasons."""
    quarantine_tables = {
        known_stage.name: known_stage.refused for known_stage in ALL_STAGES
    }
    if stage not in quarantine_tables:
        raise ValueError(
            f"Unknown stage {stage!r}; the stages are {', '.join(quarantine_tables)}."
        )
    return Warehouse(spark, warehouse_dir).read(quarantine_tables[stage])


def unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the folders not referenced by the latest version. They are safe to delete once no job is running."""
    folders = Warehouse(spark, warehouse_dir).unused_folders()
    return create_local_df(spark, [(folder,) for folder in folders], "folder string")


def sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash and restart on a temporary warehouse, and summarize the published tables after each phase.

    The load is ``stopped`` just before the grades stage of the latest snapshot, ``resumed`` from
    persisted state only, and then ``replayed`` with all snapshots. Readers never see the partially
    loaded snapshot, and the replay is a no-op.
    """
    source = Source(spark, data_dir)
    temp_warehouse = Warehouse.for_update(spark, data_dir, location=None)
    snapshots = source.snapshots()
    temp_warehouse.publish()

    def validate_or_crash(load: Load, batch: Source) -> DataFrame:
        if snapshots[-1] in load.snapshots:
            raise _SimulatedCrashError
        return LOAD_GRADES.check(load, batch)

    with suppress(_SimulatedCrashError):
        load_snapshots(
            source,
            temp_warehouse,
            [*DAILY_LOAD_STAGES[:-1], replace(LOAD_GRADES, check=validate_or_crash)],
        )

    summaries = [
        _describe_published_tables(Warehouse(spark, temp_warehouse.location), "stopped")
    ]
    for phase in ("resumed", "replayed"):
        load_snapshots(
            source, Warehouse(spark, temp_warehouse.location), DAILY_LOAD_STAGES
        )
        summaries.append(
            _describe_published_tables(Warehouse(spark, temp_warehouse.location), phase)
        )
    return reduce(DataFrame.union, summaries)


def _describe_published_tables(warehouse: Warehouse, phase: str) -> DataFrame:
    summaries = (
        warehouse.read(table).select(
            lit(phase).alias("moment"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            (F.max(table.stamp) if table.stamp else lit(None).cast("timestamp")).alias(
                "newest_stamp"
            ),
        )
        for table in LOADED_TABLES
    )
    return reduce(DataFrame.union, summaries)
