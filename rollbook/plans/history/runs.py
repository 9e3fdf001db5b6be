"""Reconstruct load runs from timestamps in history tables that have no run number."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    unix_micros,
    unix_seconds,
)

from rollbook.functions.times import MICROS_PER_SECOND
from rollbook.schemas import ENROLMENT_HISTORY, GRADE_HISTORY, Table
from rollbook.session import run_concurrently
from rollbook.sources.parquet import create_local_df, write_result
from rollbook.sources.warehouse import Warehouse


def recover_load_runs(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str | None = None,
    gap_seconds: int = 3600,
) -> DataFrame:
    """Sessionize both history tables into load runs, write them partitioned by run and summarize each run.

    A gap longer than ``gap_seconds`` starts a new run, so timestamps in the same ``gap_seconds``
    time slot always share a run. Only the slots are collected and broadcast: at most 24 per day
    at the default gap, regardless of row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    slot = floor(unix_seconds("updated_at") / gap_seconds)
    timestamps = warehouse.enrolment_history.select("updated_at").union(
        warehouse.grade_history.select("updated_at")
    )
    run_lookup = create_local_df(
        spark,
        _map_slots_to_runs(timestamps, slot, gap_seconds),
        "slot bigint, run_no int",
    )

    def write_by_run(history: Table) -> DataFrame:
        with_run_no = (
            warehouse.read(history)
            .withColumn("slot", slot)
            .join(broadcast(run_lookup), "slot")
            .drop("slot")
        )
        return write_result(with_run_no, out_dir, history.name, partition_by="run_no")

    enrolments, grades = run_concurrently(
        spark,
        partial(write_by_run, ENROLMENT_HISTORY),
        partial(write_by_run, GRADE_HISTORY),
    )
    combined = enrolments.select(
        "run_no", "updated_at", col("user_id").alias("enrolled_user")
    ).unionByName(grades.select("run_no", "updated_at"), allowMissingColumns=True)
    return combined.groupBy("run_no").agg(
        F.min("updated_at").alias("started_at"),
        F.max("updated_at").alias("ended_at"),
        count("enrolled_user").alias("enrolment_rows"),
        count_if(isnull("enrolled_user")).alias("grade_rows"),
        count_distinct("enrolled_user").alias("enrolled_users"),
    )


def _map_slots_to_runs(
    timestamps: DataFrame, slot: Column, gap_seconds: int
) -> Iterator[tuple[int, int]]:
    micros = unix_micros("updated_at")
    run_no, previous_end = 0, None
    for slot_no, start, end in sorted(
        timestamps.groupBy(slot).agg(F.min(micros), F.max(micros)).collect()
    ):
        if (
            previous_end is None
            or start - previous_end > gap_seconds * MICROS_PER_SECOND
        ):
            run_no += 1
        previous_end = end
        yield slot_no, run_no
