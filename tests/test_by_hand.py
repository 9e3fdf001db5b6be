"""Test job output against hand-computed rows and schemas for the ``small_campus`` dataset."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from rollbook.cli import JOBS
from rollbook.plans.load.courses import load_course_feeds, get_latest_valid_courses
from rollbook.schemas import ENROLMENT_HISTORY
from rollbook.sources.parquet import create_local_df
from tests.small_campus import (
    EARLY_VISIT,
    ENROLMENTS,
    FIRST,
    LAST,
    LATER_VISIT,
    NEWER,
    NINTH,
    OLDER,
    SECOND,
    TABLES,
    VISIT,
)
from tests.support import assert_results_equal, collect_rows, write_tables

DAY_1, DAY_2, DAY_9, DAY_16 = (
    timestamp.date() for timestamp in (FIRST, SECOND, NINTH, LAST)
)

FULLY_LOADED = [
    ("users", 6, 6, None),
    ("courses", 3, 3, NEWER),
    ("enrolment_history", 21, 21, NEWER),
    ("grade_history", 15, 15, NEWER),
]

EXPECTED = {
    "profile_snapshots": (
        """table_name string, snapshot_at timestamp, row_count bigint, repeated_rows bigint, keyless_rows bigint,
        status string""",
        ("src_users", OLDER, 4, 1, 0, "ok"),
        ("src_users", NEWER, 5, 0, 0, "ok"),
        ("src_courses", OLDER, 2, 0, 0, "ok"),
        ("src_courses", NEWER, 2, 0, 0, "ok"),
        ("src_contexts", OLDER, 1, 0, 0, "ok"),
        ("src_contexts", NEWER, 4, 0, 0, "ok"),
        ("src_role_assignments", OLDER, 3, 0, 1, "ok"),
        ("src_role_assignments", NEWER, 6, 0, 0, "ok"),
        ("src_last_access", OLDER, 0, 0, 0, "empty"),
        ("src_last_access", NEWER, 2, 0, 0, "ok"),
        ("src_grade_items", OLDER, 0, 0, 0, "empty"),
        ("src_grade_items", NEWER, 2, 0, 0, "ok"),
        ("src_grades", OLDER, 0, 0, 0, "empty"),
        ("src_grades", NEWER, 7, 0, 0, "ok"),
    ),
    "misattributed_enrolments": (
        "snapshot_at timestamp, user_id bigint, course_id bigint, role_id int, context_id bigint, context_level int",
        (NEWER, 1, 20, 5, 200, 70),
    ),
    "conflicting_source_rows": (
        "table_name string, snapshot_at timestamp, user_id bigint, subject_id bigint, lowest string, highest string",
        ("src_grades", NEWER, 1, 1, "5.00000", "99.99500"),
        ("src_last_access", NEWER, 1, 10, "100", "200"),
    ),
    "dangling_source_keys": (
        "table_name string, column_name string, snapshot_at timestamp, missing_id bigint, row_count bigint",
        ("src_grades", "itemid", NEWER, 3, 1),
        ("src_role_assignments", "userid", NEWER, 7, 1),
    ),
    "primary_key_conflicts": (
        "entity string, id bigint, snapshot_at timestamp, winner_at timestamp, differing_columns string",
        ("course", 10, OLDER, NEWER, "fullname,summary"),
    ),
    "audit_warehouse_keys": (
        "rule_name string, missing_id bigint, row_count bigint, first_seen timestamp, last_seen timestamp",
        ("enrolment_user", 9, 1, SECOND, SECOND),
        ("enrolment_course", 99, 1, FIRST, FIRST),
        ("enrolment_role", 4, 1, FIRST, FIRST),
        ("grade_user", 8, 2, FIRST, SECOND),
        ("grade_course", 77, 2, FIRST, SECOND),
    ),
    "grades_without_enrolment": (
        """user_id bigint, course_id bigint, grade_rows bigint, grade decimal(5,2), user_known boolean,
        course_known boolean""",
        (4, 20, 1, -1, True, True),
        (8, 77, 2, Decimal("100.01"), False, False),
    ),
    "incomplete_loads": (
        "table_name string, load_day date, stored bigint, missed bigint, is_incomplete boolean",
        ("enrolment_history", DAY_1, 4, 0, False),
        ("enrolment_history", DAY_2, 3, 2, True),
        ("enrolment_history", DAY_9, 2, 1, True),
        ("enrolment_history", DAY_16, 5, 0, False),
        ("grade_history", DAY_1, 4, 0, False),
        ("grade_history", DAY_2, 5, 0, False),
        ("grade_history", DAY_16, 1, 0, False),
    ),
    "reconcile_users": (
        "id bigint, status string, changed_columns string",
        (1, "differs", "firstname,city"),
        (2, "inactive", None),
        (3, "inactive", None),
        (5, "vanished", None),
        (6, "not_loaded", None),
    ),
    "reconcile_grades": (
        "user_id bigint, course_id bigint, source_grade decimal(8,2), stored_grade decimal(5,2), status string",
        (2, 10, 1200, 80, "differs"),
        (6, 10, Decimal("0.01"), None, "source_only"),
        (4, 10, None, 10, "warehouse_only"),
        (5, 10, None, 10, "warehouse_only"),
        (4, 20, None, -1, "warehouse_only"),
        (9, 20, None, 60, "warehouse_only"),
        (8, 77, None, Decimal("100.01"), "warehouse_only"),
    ),
    "stale_roster_entries": (
        "user_id bigint, course_id bigint, reason string, last_loaded timestamp",
        (2, 10, "user_deleted", LAST),
        (4, 10, "not_assigned", SECOND),
        (5, 10, "user_gone", LAST),
        (9, 20, "user_gone", SECOND),
    ),
    "namesake_users": (
        "id bigint, name string, group_id bigint, group_size bigint",
        *[
            (1, "João Silva", 1, 2),
            (2, "JOAO SILVA", 1, 2),
            (4, "Ana Lima", 4, 2),
            (5, "Ana Lima", 4, 2),
        ],
    ),
    "duplicate_account_clusters": (
        "id bigint, cluster_id bigint, cluster_size bigint",
        *[(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "roster_as_of": (
        """course_id bigint, user_id bigint, course_name string, student_name string, loaded_at timestamp,
        last_access timestamp_ntz""",
        (10, 1, "Cálculo", "João Silva", NINTH, None),
        (10, 2, "Cálculo", "JOAO SILVA", FIRST, None),
        (10, 3, "Cálculo", "joão silva ", FIRST, None),
        (10, 4, "Cálculo", "Ana Lima", SECOND, None),
    ),
    "enrolment_spells": (
        "user_id bigint, course_id bigint, role_id int, first_day date, last_day date, load_days int, is_open boolean",
        (1, 10, 5, DAY_1, DAY_16, 4, True),
        (1, 20, 5, DAY_16, DAY_16, 1, True),
        (2, 10, 5, DAY_1, DAY_1, 1, False),
        (2, 10, 5, DAY_16, DAY_16, 1, True),
        (3, 10, 5, DAY_1, DAY_1, 1, False),
        (3, 10, 3, DAY_9, DAY_9, 1, False),
        (3, 20, 3, DAY_16, DAY_16, 1, True),
        (4, 10, 3, DAY_2, DAY_2, 1, False),
        (4, 10, 5, DAY_2, DAY_2, 1, False),
        (5, 10, 5, DAY_16, DAY_16, 1, True),
        (5, 99, 4, DAY_1, DAY_1, 1, False),
        (9, 20, 5, DAY_2, DAY_2, 1, False),
    ),
    "role_changes": (
        "user_id bigint, course_id bigint, change_day date, previous_day date, old_roles string, new_roles string",
        (3, 10, DAY_9, DAY_1, "5", "3"),
    ),
    "prune_enrolment_history": (
        ENROLMENT_HISTORY.ddl,
        *(row for row in ENROLMENTS if row[0] not in (1, 2, 3, 6, 8)),
    ),
    "assignment_changes": (
        "snapshot_at timestamp, userid bigint, contextid bigint, roleid bigint, change string",
        *((NEWER, 1, context_id, 5, "added") for context_id in (101, 200, 201)),
        *[
            (NEWER, 4, 100, 3, "added"),
            (NEWER, 7, 100, 5, "added"),
            (NEWER, 5, 100, 5, "removed"),
        ],
    ),
    "user_change_log": (
        "id bigint, snapshot_at timestamp, column_name string, old_value string, new_value string",
        *[
            (1, NEWER, "firstname", "João", "Joao"),
            (1, NEWER, "city", "Recife", None),
            (2, NEWER, "deleted", "0", "1"),
        ],
    ),
    "course_gradebook": (
        """course_id bigint, user_id bigint, course_name string, student_name string, grade decimal(5,2),
        graded_at timestamp, last_access timestamp_ntz""",
        (10, 1, "Cálculo", "João Silva", 100, SECOND, EARLY_VISIT),
        (10, 2, "Cálculo", "JOAO SILVA", 80, SECOND, LATER_VISIT),
        (10, 4, "Cálculo", "Ana Lima", 10, FIRST, None),
        (10, 5, "Cálculo", "Ana Lima", 10, LAST, None),
        (20, 1, "Física", "João Silva", None, None, None),
    ),
    "course_grade_statistics": (
        """course_id bigint, course_name string, graded bigint, min_grade decimal(5,2), max_grade decimal(5,2),
        mean_grade double, median_grade double, stddev_grade double""",
        (10, "Cálculo", 4, 10, 100, 50, 45, math.sqrt(6600 / 3)),
        (20, "Física", 2, -1, 60, 29.5, 29.5, 61 / math.sqrt(2)),
        (30, "Ética", 0, None, None, None, None, None),
    ),
    "grade_histogram": (
        "course_id bigint, band int, students bigint, share double",
        *[
            (10, 1, 2, 0.5),
            (10, 8, 1, 0.25),
            (10, 9, 1, 0.25),
            (20, -1, 1, 0.5),
            (20, 6, 1, 0.5),
            (77, 10, 1, 1),
        ],
    ),
    "top_students_per_course": (
        "course_id bigint, user_id bigint, student_name string, grade decimal(5,2), place int",
        *[(10, 1, "João Silva", 100, 1), (10, 2, "JOAO SILVA", 80, 2)],
        *[(10, 4, "Ana Lima", 10, 3), (10, 5, "Ana Lima", 10, 3)],
    ),
    "daily_course_enrolment": (
        "course_id bigint, load_day date, students bigint, joined bigint, departed bigint",
        *[
            (10, DAY_1, 3, 3, 0),
            (10, DAY_2, 2, 1, 2),
            (10, DAY_9, 1, 0, 1),
            (10, DAY_16, 3, 2, 0),
        ],
        *[
            (20, DAY_1, 0, 0, 0),
            (20, DAY_2, 1, 1, 0),
            (20, DAY_9, 0, 0, 1),
            (20, DAY_16, 1, 1, 0),
        ],
    ),
    "cohort_retention": (
        """category int, cohort_day date, load_day date, seats bigint, retained bigint, unbroken bigint,
        retention double""",
        *[(1, DAY_1, DAY_1, 3, 3, 3, 1), (1, DAY_1, DAY_2, 3, 1, 1, 1 / 3)],
        *[(1, DAY_1, DAY_9, 3, 1, 1, 1 / 3), (1, DAY_1, DAY_16, 3, 2, 1, 2 / 3)],
        *[
            (1, DAY_2, DAY_2, 2, 2, 2, 1),
            (1, DAY_2, DAY_9, 2, 0, 0, 0),
            (1, DAY_2, DAY_16, 2, 0, 0, 0),
        ],
        (1, DAY_16, DAY_16, 2, 2, 2, 1),
    ),
    "daily_grade_trend": (
        "course_id bigint, load_day date, graded bigint, carried bigint, mean_grade double",
        *[
            (10, DAY_1, 3, 0, 80 / 3),
            (10, DAY_2, 3, 1, 190 / 3),
            (10, DAY_16, 4, 3, 50),
        ],
        *[(20, DAY_2, 2, 0, 29.5), (20, DAY_16, 2, 2, 29.5)],
        *[
            (77, DAY_1, 1, 0, 100.01),
            (77, DAY_2, 1, 0, 100.01),
            (77, DAY_16, 1, 1, 100.01),
        ],
    ),
    "category_rollup": (
        "level string, category int, visible tinyint, courses bigint, seats bigint, students bigint, mean_grade double",
        *[
            ("detail", 1, 1, 1, 4, 4, 50),
            ("detail", 1, 0, 1, 2, 2, 60),
            ("detail", None, 1, 1, 0, 0, None),
        ],
        *[("category", 1, None, 2, 6, 5, 52), ("category", None, None, 1, 0, 0, None)],
        ("total", None, None, 3, 6, 5, 52),
    ),
    "inactive_students": (
        "user_id bigint, course_id bigint, email string, last_access timestamp_ntz, idle_days int",
        *[
            (1, 10, "a@example.org", VISIT, 14),
            (4, 10, "", None, None),
            (5, 10, "", None, None),
        ],
    ),
    "teacher_workload": (
        "user_id bigint, teacher_name string, courses bigint, seats bigint, ungraded_seats bigint",
        *[(3, "joão silva ", 2, 6, 1), (4, "Ana Lima", 1, 4, 0)],
    ),
    "fruitless_searches": (
        "entity string, term string, requests bigint",
        ("course", "ana", 1),
        ("user", "ze", 2),
    ),
    "course_contents": (
        """course_id bigint, fullname string, timecreated timestamp, enrolment_rows bigint, enrolled_users bigint,
        grade_rows bigint, grade_sum decimal(20,2)""",
        *[
            (10, "Cálculo", FIRST, 12, 5, 7, 360),
            (20, "Física", FIRST, 3, 3, 2, 59),
            (30, "Ética", FIRST, 0, 0, 0, 0),
        ],
    ),
    "sync_restart": (
        "moment string, table_name string, row_count bigint, distinct_ids bigint, newest_stamp timestamp",
        ("stopped", "users", 5, 5, None),
        ("stopped", "courses", 3, 3, OLDER),
        ("stopped", "enrolment_history", 18, 18, OLDER),
        ("stopped", "grade_history", 11, 11, LAST),
        *(
            (phase, *table_stats)
            for phase in ("resumed", "replayed")
            for table_stats in FULLY_LOADED
        ),
    ),
}


@pytest.fixture(scope="module")
def campus_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("campus"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_output(spark, campus_dir, name):
    (job,) = (job for job in JOBS if job.__name__ == name)
    schema, *expected_rows = EXPECTED[name]
    assert_results_equal(
        job(spark, campus_dir), create_local_df(spark, expected_rows, schema)
    )


def test_course_feed_loads_latest_valid_rows_and_applies_defaults(spark):
    rows = [
        (1, "Old", "O", 1, OLDER),
        (1, "New", "N", None, NEWER),
        (2, "Named", "N", 1, OLDER),
    ]
    rows += [
        (2, None, "N", 1, NEWER),
        (3, "Fits", "F", 127, OLDER),
        (4, "Too large", "T", 128, NEWER),
    ]
    snapshots_df = create_local_df(
        spark,
        rows,
        "id long, fullname string, shortname string, visible int, snapshot_at timestamp",
    )
    courses_df = get_latest_valid_courses(snapshots_df)
    loaded_df = load_course_feeds(
        spark, {"flags": courses_df, "names": courses_df.drop("visible")}, lit(NEWER)
    )
    assert collect_rows(
        loaded_df.select("feed", "id", "fullname", "visible", "category", "timecreated")
    ) == [
        ("flags", 1, "New", None, None, NEWER),
        ("flags", 3, "Fits", 127, None, NEWER),
        ("names", 1, "New", 1, None, NEWER),
        ("names", 3, "Fits", 1, None, NEWER),
    ]
