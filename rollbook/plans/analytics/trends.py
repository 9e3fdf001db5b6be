"""Daily time series by course and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from rollbook.functions.times import utc_date
from rollbook.functions.values import safe_mean
from rollbook.operators.calendar import LoadDays
from rollbook.operators.dimensions import filter_students
from rollbook.operators.latest import get_daily_closing_grades
from rollbook.operators.sequences import find_consecutive_runs
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.warehouse import Warehouse

# HyperLogLog sketches of 2**14 registers have a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def daily_course_enrolment(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count each course's students on every load day, along with how many ``joined`` and ``departed``."""
    history = Warehouse(spark, warehouse_dir).enrolment_history
    load_days = LoadDays.of(history)
    periods = find_consecutive_runs(
        load_days.number(filter_students(history), utc_date("updated_at")),
        USER_COURSE_KEY,
        "day_no",
    )
    joined_event = struct(
        col("first_no").alias("day_no"),
        lit(1).alias("joined"),
        lit(0).alias("departed"),
    )
    departed_event = struct(
        (col("last_no") + 1).alias("day_no"),
        lit(0).alias("joined"),
        lit(1).alias("departed"),
    )
    events = periods.select("course_id", inline(array(joined_event, departed_event)))

    cumulative_window = Window.partitionBy("course_id").orderBy("day_no")
    return load_days.fill(events, "course_id", first_no=lit(1)).select(
        "course_id",
        load_days.date("day_no").alias("load_day"),
        F.sum(col("joined") - col("departed"))
        .over(cumulative_window)
        .alias("students"),
        "joined",
        "departed",
    )


def cohort_retention(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute retention by course category for each load day's cohort of new student enrolments.

    ``seats`` is the cohort size, ``retained`` counts enrolments present on a load day, and
    ``unbroken`` counts those present on every load day so far. Enrolments with the same period are
    aggregated before being exploded into days.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.enrolment_history
    load_days = LoadDays.of(history)
    periods = find_consecutive_runs(
        load_days.number(filter_students(history), utc_date("updated_at")),
        USER_COURSE_KEY,
        "day_no",
    )
    periods = periods.withColumn(
        "cohort_no", F.min("first_no").over(Window.partitionBy(*USER_COURSE_KEY))
    )
    period_cols = ["cohort_no", "first_no", "last_no"]
    categories = warehouse.courses.select(col("id").alias("course_id"), "category")
    course_counts = periods.groupBy("course_id", *period_cols).count()
    category_counts = (
        course_counts.join(categories, "course_id")
        .groupBy("category", *period_cols)
        .agg(F.sum("count").alias("count"))
    )

    def count_enrolments(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_first_period = col("first_no") == col("cohort_no")
    is_present = col("day_no").between(col("first_no"), col("last_no"))
    return (
        category_counts.withColumn(
            "day_no", explode(sequence("cohort_no", lit(len(load_days))))
        )
        .groupBy(
            "category",
            load_days.date("cohort_no").alias("cohort_day"),
            load_days.date("day_no").alias("load_day"),
        )
        .agg(
            count_enrolments(is_first_period).alias("seats"),
            count_enrolments(is_present).alias("retained"),
            count_enrolments(is_first_period & is_present).alias("unbroken"),
        )
        .withColumn("retention", col("retained") / col("seats"))
    )


def daily_grade_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute each course's mean grade per load day. Grades missing from a load are ``carried`` forward.

    Forward-filled rows are never generated. Each grade contributes its delta from the previous one,
    and cumulative sums of the deltas give the totals for each day.
    """
    history = Warehouse(spark, warehouse_dir).grade_history
    load_days = LoadDays.of(history)
    previous_grade = lag("grade").over(
        Window.partitionBy(*USER_COURSE_KEY).orderBy("day_no")
    )
    deltas = load_days.number(get_daily_closing_grades(history), "day").select(
        "course_id",
        "day_no",
        lit(1).alias("stored"),
        previous_grade.isNull().cast("int").alias("newly_graded"),
        (col("grade") - coalesce(previous_grade, lit(0).cast("tinyint"))).alias(
            "change"
        ),
    )

    cumulative_window = Window.partitionBy("course_id").orderBy("day_no")
    graded_count = F.sum("newly_graded").over(cumulative_window)
    return load_days.fill(deltas, "course_id", first_no=F.min("day_no")).select(
        "course_id",
        load_days.date("day_no").alias("load_day"),
        graded_count.alias("graded"),
        (graded_count - col("stored")).alias("carried"),
        safe_mean(F.sum("change").over(cumulative_window), graded_count).alias(
            "mean_grade"
        ),
    )


def approx_active_students(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate each category's active students per day and over a trailing seven-day window.

    The history is aggregated to one HLL sketch per category and day; weekly counts union the daily sketches.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    visits = filter_students(warehouse.enrolment_history).filter(
        isnotnull("last_access")
    )
    categories = warehouse.courses.select(col("id").alias("course_id"), "category")
    sketches = (
        visits.join(categories, "course_id")
        .groupBy("category", col("last_access").cast("date").alias("access_day"))
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))
    )
    weekly_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("access_day"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "category",
        "access_day",
        hll_sketch_estimate("users").alias("daily_students"),
        hll_sketch_estimate(hll_union_agg("users").over(weekly_window)).alias(
            "weekly_students"
        ),
    )
