"""Pre-load data quality checks. These jobs reuse the load's validation and modify neither source nor warehouse."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from rollbook.operators.constraints import (
    check_enrolment_keys,
    check_primary_key,
    build_parent_keys,
    quarantine_rows,
)
from rollbook.operators.extract import (
    ENROLMENT_KEY_COLUMNS,
    dedupe_enrolments,
    project_rename,
)
from rollbook.plans.load import checks
from rollbook.schemas import (
    COURSE_CONTEXT_LEVEL,
    COURSES,
    USER_COURSE_KEY,
    SOURCE_TABLES,
    SRC_CONTEXTS,
    SRC_COURSES,
    SRC_GRADE_ITEMS,
    SRC_GRADES,
    SRC_LAST_ACCESS,
    SRC_ROLE_ASSIGNMENTS,
    SRC_USERS,
    USERS,
    Table,
)
from rollbook.session import run_concurrently
from rollbook.sources.parquet import write_result
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse

# Primary and foreign key columns of the source tables.
KEY_COLUMNS = (
    "id",
    "userid",
    "courseid",
    "contextid",
    "instanceid",
    "roleid",
    "itemid",
)

# (child table, foreign key column, parent table). The parent id must exist in the same snapshot.
FOREIGN_KEYS = (
    (SRC_ROLE_ASSIGNMENTS, "userid", SRC_USERS),
    (SRC_ROLE_ASSIGNMENTS, "contextid", SRC_CONTEXTS),
    (SRC_LAST_ACCESS, "userid", SRC_USERS),
    (SRC_LAST_ACCESS, "courseid", SRC_COURSES),
    (SRC_GRADE_ITEMS, "courseid", SRC_COURSES),
    (SRC_GRADES, "userid", SRC_USERS),
    (SRC_GRADES, "itemid", SRC_GRADE_ITEMS),
)

# (table, subject column, value column). Each table should have one value per user, subject and snapshot.
SINGLE_VALUE_RULES = (
    (SRC_LAST_ACCESS, "courseid", "timeaccess"),
    (SRC_GRADES, "itemid", "finalgrade"),
)


def profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, duplicate and null-key rows for each source table and snapshot.

    A table that is missing from a snapshot is reported with the status ``empty``.
    """
    source = Source(spark, data_dir)
    counts_df = reduce(
        DataFrame.union,
        (_profile_table(source.read(table), table) for table in SOURCE_TABLES),
    )
    counts_by_table = map_from_entries(collect_list(struct("table_name", "counts")))
    snapshots_df = counts_df.groupBy("snapshot_at").agg(counts_by_table.alias("tables"))
    expected_df = snapshots_df.withColumn(
        "table_name", explode(lit([table.name for table in SOURCE_TABLES]))
    )
    table_counts = try_element_at("tables", "table_name")
    return expected_df.select(
        "table_name",
        "snapshot_at",
        *(
            coalesce(table_counts[name], lit(0)).alias(name)
            for name in ("row_count", "repeated_rows", "keyless_rows")
        ),
        when(table_counts.isNull(), "empty").otherwise("ok").alias("status"),
    )


def _profile_table(df: DataFrame, table: Table) -> DataFrame:
    has_null_key = reduce(
        lambda a, b: a | b,
        (isnull(name) for name in KEY_COLUMNS if name in table.columns),
    )
    distinct_df = df.groupBy(*table.columns).agg(count("*").alias("copies"))
    counts = struct(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        F.sum(when(has_null_key, col("copies"))).alias("keyless_rows"),
    )
    return distinct_df.groupBy("snapshot_at").agg(
        lit(table.name).alias("table_name"), counts.alias("counts")
    )


def quarantine_users_and_courses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the users and courses that fail validation, with the reason and the failing column.

    All checked rows are written with all columns, partitioned into ``verdict=pass`` and ``verdict=fail``.
    """

    def report_failures(entity: str, checked_df: DataFrame) -> DataFrame:
        labelled_df = checked_df.withColumn(
            "verdict", when(isnull("reason"), "pass").otherwise("fail")
        )
        written_df = write_result(
            labelled_df, out_dir, f"checked_{entity}s", partition_by="verdict"
        )
        return written_df.filter(col("verdict") == "fail").select(
            lit(entity).alias("entity"), "id", "snapshot_at", "reason", "column_name"
        )

    source = Source(spark, data_dir)
    user_failures_df, course_failures_df = run_concurrently(
        spark,
        partial(report_failures, "user", checks.checked_users(source)),
        partial(report_failures, "course", checks.validate_courses(source)),
    )
    return user_failures_df.union(course_failures_df)


def primary_key_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the valid users and courses superseded by a different row with the same id in a newer snapshot.

    These are the rows that get overwritten when several snapshots are loaded together. The winning and
    superseded rows are written with all columns, partitioned into ``verdict=winner`` and ``verdict=conflict``.
    """

    def report_conflicts(entity: str, checked_df: DataFrame, table: Table) -> DataFrame:
        valid_df, _ = quarantine_rows(checked_df)
        verdict = when(isnotnull("reason"), "conflict").when(
            col("snapshot_at") == col("winner_at"), "winner"
        )
        labelled_df = (
            check_primary_key(valid_df, table)
            .withColumn("verdict", verdict)
            .dropna(subset="verdict")
        )
        written_df = write_result(
            labelled_df, out_dir, f"keyed_{entity}s", partition_by="verdict"
        )
        return written_df.filter(col("verdict") == "conflict").select(
            lit(entity).alias("entity"),
            "id",
            "snapshot_at",
            "winner_at",
            "differing_columns",
        )

    source = Source(spark, data_dir)
    user_conflicts_df, course_conflicts_df = run_concurrently(
        spark,
        partial(report_conflicts, "user", checks.checked_users(source), USERS),
        partial(report_conflicts, "course", checks.validate_courses(source), COURSES),
    )
    return user_conflicts_df.union(course_conflicts_df)


def skipped_enrolments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the source enrolments whose user or course is missing from the warehouse."""
    warehouse = Warehouse(spark, warehouse_dir or data_dir)
    checked_df = check_enrolment_keys(
        dedupe_enrolments(checks.source_assignments(Source(spark, data_dir))),
        users=build_parent_keys(warehouse.users, "id"),
        courses=build_parent_keys(warehouse.courses, "id"),
    )
    _, rejected_df = quarantine_rows(checked_df)
    return write_result(
        rejected_df.select(*ENROLMENT_KEY_COLUMNS, "reason"),
        out_dir,
        "skipped_enrolments",
    )


def quarantine_grades(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the course total grades that fail validation, with the reason."""
    warehouse = Warehouse(spark, warehouse_dir or data_dir)
    _, rejected_df = quarantine_rows(
        checks.checked_grades(Source(spark, data_dir), warehouse.recent_enrolments)
    )
    result_df = rejected_df.select(
        "snapshot_at",
        "item_id",
        *USER_COURSE_KEY,
        col("grade").alias("finalgrade"),
        "reason",
    )
    return write_result(result_df, out_dir, "quarantined_grades")


def misattributed_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments derived only from role assignments in activity or category contexts.

    The context's instance id happens to equal a course id. These are exactly the enrolments that a
    load with ``context_level=COURSE_CONTEXT_LEVEL`` would exclude.
    """
    contexts_df = (
        checks.source_assignments(Source(spark, data_dir))
        .groupBy(*ENROLMENT_KEY_COLUMNS)
        .agg(
            F.min("context_id").alias("context_id"),
            min_by("context_level", "context_id").alias("context_level"),
            count_if(col("context_level") == COURSE_CONTEXT_LEVEL).alias("in_course"),
        )
    )
    return contexts_df.filter(col("in_course") == 0).drop("in_course")


def conflicting_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with conflicting access times for a course, or grades for an item, within one snapshot.

    The load does not reject these rows: it keeps the latest access time and stores every grade.
    """

    def find_conflicts(
        table: Table, subject_column: str, value_column: str
    ) -> DataFrame:
        grouped = (
            Source(spark, data_dir)
            .read(table)
            .dropna()
            .groupBy("snapshot_at", "userid", subject_column)
        )
        ranges_df = grouped.agg(
            F.min(value_column).alias("low"), F.max(value_column).alias("high")
        )
        return ranges_df.filter(col("low") != col("high")).select(
            lit(table.name).alias("table_name"),
            "snapshot_at",
            col("userid").alias("user_id"),
            col(subject_column).alias("subject_id"),
            col("low").cast("string").alias("lowest"),
            col("high").cast("string").alias("highest"),
        )

    return reduce(
        DataFrame.union, (find_conflicts(*rule) for rule in SINGLE_VALUE_RULES)
    )


def dangling_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that have no parent row in the same snapshot.

    The load's joins silently drop most orphaned rows instead of rejecting them, so they are never counted.
    """
    source = Source(spark, data_dir)

    def find_orphaned_keys(
        child_table: Table, fk_column: str, parent_table: Table
    ) -> DataFrame:
        join_keys = ["snapshot_at", "missing_id"]
        child_keys_df = (
            project_rename(source.read(child_table), missing_id=fk_column)
            .dropna()
            .groupBy(*join_keys)
            .count()
        )
        parent_keys_df = project_rename(
            source.read(parent_table), missing_id="id"
        ).distinct()
        return child_keys_df.join(parent_keys_df, join_keys, "left_anti").select(
            lit(child_table.name).alias("table_name"),
            lit(fk_column).alias("column_name"),
            *join_keys,
            col("count").alias("row_count"),
        )

    return reduce(DataFrame.union, (find_orphaned_keys(*rule) for rule in FOREIGN_KEYS))
