"""Load stage definitions: how each stage validates its rows and writes the accepted ones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from rollbook.operators.constraints import (
    UNKNOWN_USER,
    check_enrolment_keys,
    build_parent_keys,
    load_until_error,
)
from rollbook.operators.extract import dedupe_enrolments, join_last_access
from rollbook.operators.latest import INSERTION_ORDER, last_per_key
from rollbook.operators.merge import (
    merge_greatest,
    upsert,
    upsert_current_grade,
    upsert_with_change_timestamp,
)
from rollbook.plans.load import checks
from rollbook.plans.load.histories import append_history, read_history_as_of
from rollbook.plans.load.run import Load, Stage
from rollbook.schemas import (
    COURSES,
    ENROLMENT_HISTORY,
    GRADE_HISTORY,
    USER_COURSE_KEY,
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
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse

# Sort order of grades within a snapshot, used when the load stops at the first error.
GRADE_ORDER = ("user_id", "course_id", "item_id", "grade")

# Current-state alternatives to the history tables, for consumers that do not need history.
MERGED_ENROLMENTS = Table(
    "merged_enrolments",
    {name: dtype for name, dtype in ENROLMENT_HISTORY.columns.items() if name != "id"},
    key=(*USER_COURSE_KEY, "role_id"),
)
CURRENT_GRADES = Table(
    "current_grades",
    {name: dtype for name, dtype in GRADE_HISTORY.columns.items() if name != "id"},
    key=USER_COURSE_KEY,
)


def _rename_snapshot_column(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumnRenamed("snapshot_at", table.stamp)


def read_current_state(
    warehouse: Warehouse, table: Table, history_table: Table
) -> DataFrame:
    """Read a current-state table, falling back to the latest history row per key if it does not exist yet."""
    if warehouse.has(table):
        return warehouse.read(table)
    return last_per_key(
        warehouse.read(history_table), table.key, INSERTION_ORDER
    ).select(*table.columns)


def append_enrolments(warehouse: Warehouse, accepted: DataFrame) -> None:
    """Append validated enrolments to the history table with their snapshot timestamps."""
    append_history(
        warehouse,
        ENROLMENT_HISTORY,
        _rename_snapshot_column(accepted, ENROLMENT_HISTORY),
    )


def append_grades(warehouse: Warehouse, accepted: DataFrame, copies: int) -> None:
    """Round validated grades and append them to the history table with their snapshot timestamps."""
    incoming = _rename_snapshot_column(
        accepted.withColumns(checks.grade_conversions()), GRADE_HISTORY
    )
    append_history(warehouse, GRADE_HISTORY, incoming, copies)


def _check_users(load: Load, source: Source) -> DataFrame:
    return checks.checked_users(source)


def _store_users(load: Load, accepted: DataFrame) -> None:
    load.warehouse.replace(
        USERS, upsert(load.before.users, accepted, USERS.key, ["snapshot_at"])
    )


def _check_courses(load: Load, source: Source) -> DataFrame:
    return checks.validate_courses(source, load.options.zone)


def _store_courses(load: Load, accepted: DataFrame) -> None:
    incoming = _rename_snapshot_column(
        accepted.withColumns(checks.course_conversions(load.options.zone)), COURSES
    )
    load.warehouse.replace(
        COURSES,
        upsert_with_change_timestamp(
            load.before.courses, incoming, COURSES.key, COURSES.stamp
        ),
    )


def _check_enrolments(load: Load, source: Source) -> DataFrame:
    enrolments = dedupe_enrolments(
        checks.source_assignments(source, load.options.context_level)
    )
    return check_enrolment_keys(
        join_last_access(enrolments, source.read(SRC_LAST_ACCESS), load.options.zone),
        users=build_parent_keys(load.before.users, "id", load.accepted(LOAD_USERS)),
        courses=build_parent_keys(
            load.before.courses, "id", load.accepted(LOAD_COURSES)
        ),
    )


def _store_enrolments(load: Load, accepted: DataFrame) -> None:
    append_enrolments(load.warehouse, accepted)


def _merge_enrolments(load: Load, accepted: DataFrame) -> None:
    target = read_current_state(load.before, MERGED_ENROLMENTS, ENROLMENT_HISTORY)
    incoming = _rename_snapshot_column(accepted, ENROLMENT_HISTORY)
    merged = merge_greatest(
        target, incoming, MERGED_ENROLMENTS.key, "last_access", "updated_at"
    )
    load.warehouse.replace(MERGED_ENROLMENTS, merged)


def _check_grades(load: Load, source: Source) -> DataFrame:
    if load.is_ahead(LOAD_ENROLMENTS):
        return _check_grades_against_enrolments(
            read_history_as_of(load.before, ENROLMENT_HISTORY, load.snapshots[-1]),
            load,
            source,
        )
    return _check_grades_against_enrolments(load.before.recent_enrolments, load, source)


def _check_current_grades(load: Load, source: Source) -> DataFrame:
    """Validate grades against both historical and merged enrolments, so neither history table is required."""
    enrolments = load.before.recent_enrolments.select(*USER_COURSE_KEY).union(
        load.before.read(MERGED_ENROLMENTS).select(*USER_COURSE_KEY)
    )
    return _check_grades_against_enrolments(enrolments, load, source)


def _check_grades_against_enrolments(
    enrolments: DataFrame, load: Load, source: Source
) -> DataFrame:
    checked = checks.checked_grades(source, enrolments, load.accepted(LOAD_ENROLMENTS))
    if load.options.on_error == "stop":
        return load_until_error(load.work.keep(checked), GRADE_ORDER)
    return checked


def _store_grades(load: Load, accepted: DataFrame) -> None:
    append_grades(load.warehouse, accepted, load.options.grade_copies)


def _upsert_grades(load: Load, accepted: DataFrame) -> None:
    target = read_current_state(load.before, CURRENT_GRADES, GRADE_HISTORY)
    incoming = _rename_snapshot_column(
        accepted.withColumns(checks.grade_conversions()), GRADE_HISTORY
    )
    load.warehouse.replace(CURRENT_GRADES, upsert_current_grade(target, incoming))


LOAD_USERS = Stage(
    "users", (SRC_USERS,), USERS, dict(SRC_USERS.columns), _check_users, _store_users
)
LOAD_COURSES = Stage(
    "courses",
    (SRC_COURSES,),
    COURSES,
    dict(SRC_COURSES.columns),
    _check_courses,
    _store_courses,
)
LOAD_ENROLMENTS = Stage(
    "enrolments",
    reads=(SRC_USERS, SRC_COURSES, SRC_CONTEXTS, SRC_ROLE_ASSIGNMENTS, SRC_LAST_ACCESS),
    writes=ENROLMENT_HISTORY,
    columns={
        "snapshot_at": "timestamp",
        "user_id": "bigint",
        "course_id": "bigint",
        "role_id": "int",
        "last_access": "timestamp_ntz",
    },
    check=_check_enrolments,
    store=_store_enrolments,
    follows=(LOAD_USERS, LOAD_COURSES),
    # Deleted users keep their roles in the source, so their enrolments are expected to fail validation.
    skip_reason=UNKNOWN_USER,
)
LOAD_GRADES = Stage(
    "grades",
    reads=(SRC_GRADE_ITEMS, SRC_GRADES),
    writes=GRADE_HISTORY,
    columns={
        "snapshot_at": "timestamp",
        "user_id": "bigint",
        "course_id": "bigint",
        "item_id": "bigint",
        "grade": "decimal(10,5)",
    },
    check=_check_grades,
    store=_store_grades,
    follows=(LOAD_ENROLMENTS,),
    # A snapshot with no enrolments is treated as a failed export.
    needs_rows_of=LOAD_ENROLMENTS,
    consults=(ENROLMENT_HISTORY,),
)
DAILY_LOAD_STAGES = (LOAD_USERS, LOAD_COURSES, LOAD_ENROLMENTS, LOAD_GRADES)

MERGE_ENROLMENTS = replace(
    LOAD_ENROLMENTS,
    name=MERGED_ENROLMENTS.name,
    writes=MERGED_ENROLMENTS,
    store=_merge_enrolments,
)
UPSERT_GRADES = replace(
    LOAD_GRADES,
    name=CURRENT_GRADES.name,
    writes=CURRENT_GRADES,
    check=_check_current_grades,
    store=_upsert_grades,
)
ALL_STAGES = (*DAILY_LOAD_STAGES, MERGE_ENROLMENTS, UPSERT_GRADES)

# Maps every table that a stage writes user data to onto its user ID column.
USER_ID_COLUMNS = {
    USERS: "id",
    LOAD_USERS.refused: "id",
    **dict.fromkeys(
        (ENROLMENT_HISTORY, GRADE_HISTORY, MERGED_ENROLMENTS, CURRENT_GRADES), "user_id"
    ),
    **{
        stage.refused: "user_id"
        for stage in (LOAD_ENROLMENTS, LOAD_GRADES, MERGE_ENROLMENTS, UPSERT_GRADES)
    },
    **{stage.recovered: "user_id" for stage in (LOAD_ENROLMENTS, LOAD_GRADES)},
}
