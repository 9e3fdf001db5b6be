"""Entry points for running the daily load end to end or one stage at a time.

Each job incrementally processes its stages' pending snapshots, appending invalid rows to the
warehouse's ``refused_*`` tables and row counts to ``load_summary``. The end-to-end load publishes
after each snapshot. A single-stage job processes all snapshots in one pass and publishes once.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit, when

from rollbook.operators.constraints import AFTER_ERROR
from rollbook.operators.numbering import assign_ids
from rollbook.plans.load import stages
from rollbook.plans.load.checks import read_source_grades
from rollbook.plans.load.histories import last_id
from rollbook.plans.load.run import (
    DEFAULT_OPTIONS,
    LoadOptions,
    Stage,
    iter_snapshot_loads,
    load_snapshots,
    run_single_stage,
)
from rollbook.schemas import (
    COURSE_CONTEXT_LEVEL,
    ENROLMENT_HISTORY,
    GRADE_HISTORY,
    USER_COURSE_KEY,
)
from rollbook.sources.parquet import create_local_df, write_result
from rollbook.sources.scratch import workspace
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse


def sync_all(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load users, courses, enrolments and grades, and return a summary per snapshot and stage.

    Rows are validated against the warehouse state after all earlier stages and snapshots. No grades are
    loaded from a snapshot without enrolments. Counts always satisfy ``extracted = loaded + skipped + rejected``.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    return load_snapshots(
        Source(spark, data_dir), warehouse, stages.DAILY_LOAD_STAGES, options
    )


def sync_clean_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    zone: str = "America/Sao_Paulo",
    context_level: int = COURSE_CONTEXT_LEVEL,
    grade_copies: int = 1,
) -> DataFrame:
    """Run all stages with course-level roles only, one copy of each grade and local wall-clock times.

    Existing rows are not converted. Returns the union of the three affected tables, labelled by
    ``table_name``, with their datetime columns and their load timestamp as ``stored_at``.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    options = LoadOptions(zone, context_level, grade_copies)
    load_snapshots(
        Source(spark, data_dir), warehouse, stages.DAILY_LOAD_STAGES, options
    )

    courses = warehouse.courses.withColumnsRenamed(
        {"id": "course_id", "timecreated": "updated_at"}
    )
    tables = {
        "enrolment_history": warehouse.enrolment_history,
        "grade_history": warehouse.grade_history,
        "courses": courses,
    }
    labelled_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    value_columns = ["role_id", "last_access", "grade", "startdate", "enddate"]
    return combined.select(
        "table_name",
        *USER_COURSE_KEY,
        *value_columns,
        col("updated_at").alias("stored_at"),
    )


def sync_skipping_failed_stages(
    source: Source, warehouse: Warehouse, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Run all stages, skipping any that fail to read their source, and report the resulting row counts.

    Returns the load summary with ``rows_after``: the row count of each stage's table after the snapshot was published.
    """

    def add_row_counts(summary: DataFrame) -> DataFrame:
        row_counts = [
            (stage.name, warehouse.read(stage.writes).count())
            for stage in stages.DAILY_LOAD_STAGES
        ]
        joined = summary.join(
            broadcast(
                create_local_df(
                    source.spark, row_counts, "stage string, rows_after bigint"
                )
            ),
            "stage",
        )
        return joined.select(*summary.columns, "rows_after")

    summaries = iter_snapshot_loads(
        source,
        warehouse,
        stages.DAILY_LOAD_STAGES,
        replace(options, on_failure="continue"),
    )
    return reduce(DataFrame.union, map(add_row_counts, summaries))


def _run_stage_and_get_warehouse(
    stage: Stage,
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    options: LoadOptions,
) -> Warehouse:
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    with workspace(spark) as scratch:
        run_single_stage(
            Source(spark, data_dir), warehouse, stage, scratch, options
        ).publish()
    return warehouse


def sync_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert valid, non-deleted users and return the table. Existing users are never removed."""
    return _run_stage_and_get_warehouse(
        stages.LOAD_USERS, spark, data_dir, warehouse_dir, DEFAULT_OPTIONS
    ).users


def sync_courses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert valid courses and return the table. ``timecreated`` is updated only when a value changes."""
    return _run_stage_and_get_warehouse(
        stages.LOAD_COURSES, spark, data_dir, warehouse_dir, options
    ).courses


def sync_enrolments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append each snapshot's enrolments for known users and courses, and return the history table."""
    return _run_stage_and_get_warehouse(
        stages.LOAD_ENROLMENTS, spark, data_dir, warehouse_dir, options
    ).enrolment_history


def sync_grades(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append each snapshot's valid course totals, including unchanged ones, and return the history table."""
    return _run_stage_and_get_warehouse(
        stages.LOAD_GRADES, spark, data_dir, warehouse_dir, options
    ).grade_history


def merge_enrolments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert enrolments by user, course and role instead of appending, keeping the latest access time."""
    warehouse = _run_stage_and_get_warehouse(
        stages.MERGE_ENROLMENTS, spark, data_dir, warehouse_dir, options
    )
    return stages.read_current_state(
        warehouse, stages.MERGED_ENROLMENTS, ENROLMENT_HISTORY
    )


def upsert_current_grades(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert grades by user and course instead of appending. Each snapshot overwrites the previous grade."""
    warehouse = _run_stage_and_get_warehouse(
        stages.UPSERT_GRADES, spark, data_dir, warehouse_dir, options
    )
    return stages.read_current_state(warehouse, stages.CURRENT_GRADES, GRADE_HISTORY)


def sync_grades_until_error(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load each snapshot's grades up to the first invalid row, and return the outcome of every row.

    Rows are ordered by user, course, item and grade. ``outcome`` is ``loaded`` before the first invalid
    row, ``failed`` for that row and ``dropped`` after it.
    """
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    strict_options = replace(options, on_error="stop")
    outcome = (
        when(isnull("reason"), "loaded")
        .when(col("reason") == AFTER_ERROR, "dropped")
        .otherwise("failed")
    )
    with workspace(spark) as scratch:
        load = run_single_stage(
            Source(spark, data_dir),
            warehouse,
            stages.LOAD_GRADES,
            scratch,
            strict_options,
        )
        empty_df = warehouse.read(stages.LOAD_GRADES.refused).limit(0)
        outcomes = load.checked.get(stages.LOAD_GRADES, empty_df).select(
            "snapshot_at",
            *USER_COURSE_KEY,
            "item_id",
            col("grade").alias("finalgrade"),
            outcome.alias("outcome"),
        )
        outcomes = write_result(outcomes, out_dir, "grade_outcomes")
        load.publish()
    return outcomes


def assign_history_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign consecutive IDs to source course totals, continuing from the last grade history ID.

    Rows with a null user, course or grade are dropped.
    """
    first_id = last_id(Warehouse(spark, warehouse_dir or data_dir), GRADE_HISTORY) + 1
    non_null_grades = read_source_grades(Source(spark, data_dir)).dropna(
        subset=[*USER_COURSE_KEY, "grade"]
    )
    grades_with_ids = assign_ids(
        non_null_grades, ["snapshot_at", *stages.GRADE_ORDER], first_id
    )
    return grades_with_ids.withColumnRenamed("grade", "finalgrade")
