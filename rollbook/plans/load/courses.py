"""Normalize course data that does not match the warehouse schema: partial feeds and epoch dates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.functions.times import INT32_EPOCH_RANGE, epoch_to_datetime, format_epoch
from rollbook.operators.latest import last_per_key
from rollbook.operators.merge import apply_defaults
from rollbook.schemas import COURSES, SRC_COURSES
from rollbook.session import run_concurrently
from rollbook.sources.parquet import write_result
from rollbook.sources.snapshots import Source


def get_latest_valid_courses(course_snapshots: DataFrame) -> DataFrame:
    """Return the latest record for each course by ``snapshot_at``.

    A course is dropped if that record has a null name or a ``visible`` value that does not fit the warehouse type.
    """
    latest = last_per_key(course_snapshots, COURSES.key, ["snapshot_at"]).drop(
        "snapshot_at"
    )
    is_castable = (
        col("visible").try_cast(COURSES.columns["visible"]).eqNullSafe(col("visible"))
    )
    return latest.dropna(subset=["fullname", "shortname"]).filter(is_castable)


def load_course_feeds(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    load_time: Column,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each feed with the full courses schema and return their union with a ``feed`` name column.

    Missing columns are filled with the table's defaults. Explicit nulls are preserved.
    """

    def load_feed(name: str) -> DataFrame:
        written = write_result(
            apply_defaults(feeds[name], COURSES, load_time), out_dir, f"courses_{name}"
        )
        return written.select(lit(name).alias("feed"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(load_feed, name) for name in feeds)),
    )


def course_dates_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/Sao_Paulo"
) -> DataFrame:
    """Return source course dates in the institution's time zone, as timestamps and formatted strings.

    Epochs outside the 32-bit range, such as values in milliseconds, become null.
    """
    dates = (
        Source(spark, data_dir)
        .read(SRC_COURSES)
        .select("id", "snapshot_at", "startdate", "enddate")
    )
    return dates.distinct().select(
        "id",
        "snapshot_at",
        epoch_to_datetime("startdate", zone, INT32_EPOCH_RANGE).alias("start_local"),
        epoch_to_datetime("enddate", zone, INT32_EPOCH_RANGE).alias("end_local"),
        format_epoch("startdate", zone, INT32_EPOCH_RANGE).alias("start_text"),
        format_epoch("enddate", zone, INT32_EPOCH_RANGE).alias("end_text"),
    )
