"""Tests for the output files that jobs write in addition to their returned DataFrame."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

from rollbook.plans.analytics.people import student_transcripts
from rollbook.plans.history.grades import dedupe_grade_history
from rollbook.plans.history.runs import recover_load_runs
from rollbook.plans.quality.source import (
    primary_key_conflicts,
    quarantine_users_and_courses,
)
from rollbook.plans.reports import search
from rollbook.plans.reports.bulk import answer_report_requests
from rollbook.schemas import SRC_USERS
from rollbook.sources.json import cast_decimals_to_string
from rollbook.sources.warehouse import Warehouse
from tests.support import assert_results_equal, march, collect_rows, write_tables


def read_records(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in folder.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]


def test_bulk_responses_match_individual_reports(spark, odd_dir, tmp_path):
    reports = [
        ("autocomplete", "user", search.autocomplete_users),
        ("autocomplete", "course", search.autocomplete_courses),
        ("grades_by_user", "course", search.grades_by_user),
        ("users_by_course", None, search.users_by_course),
        ("all_students_by_course", None, search.all_students_by_course),
        ("all_grades_by_course", None, search.all_grades_by_course),
        (
            "all_courses",
            None,
            lambda spark, folder, term: search.all_courses(spark, folder),
        ),
    ]
    requests = [
        (request_id, march(1), action, kind, "A%Ó")
        for request_id, (action, kind, _) in enumerate(reports)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        report_requests=[*requests, (99, march(1), "grades", None, "")],
    )

    statuses_df = answer_report_requests(spark, data_dir, odd_dir, str(tmp_path))
    assert collect_rows(statuses_df.filter("status != 'ok'")) == [
        (99, "unknown_action", None, None)
    ]
    for request_id, (_, _, report) in enumerate(reports):
        expected = (
            cast_decimals_to_string(report(spark, odd_dir, "A%Ó")).toArrow().to_pylist()
        )
        actual = read_records(tmp_path / "answers" / f"request_id={request_id}")
        assert expected
        assert Counter(tuple(row.items()) for row in actual) == Counter(
            tuple(row.items()) for row in expected
        )


def test_transcripts_have_one_record_per_student(spark, odd_dir, tmp_path):
    rows = collect_rows(
        student_transcripts(spark, odd_dir, str(tmp_path)).select(
            "user_id", "course_id", "best_grade"
        )
    )
    records = read_records(tmp_path / "transcripts")
    assert len(records) == len({user_id for user_id, _, _ in rows})
    flattened = [
        (record["user_id"], course["course_id"], course["best_grade"])
        for record in records
        for course in record["courses"]
    ]
    assert sorted(flattened) == [
        (user_id, course_id, str(grade)) for user_id, course_id, grade in rows
    ]


def test_large_transcript_is_written_as_single_record(spark, tmp_path):
    course_ids = range(10_001)
    warehouse_dir = write_tables(
        tmp_path / "data",
        users=[(1, "Test", "Account", "", "")],
        courses=[
            (course_id, "Name", "N", None, 1, None, None, None, march(1))
            for course_id in course_ids
        ],
        grade_history=[
            (course_id, 1, course_id, 50, march(1)) for course_id in course_ids
        ],
    )
    student_transcripts(spark, warehouse_dir, str(tmp_path))
    (record,) = read_records(tmp_path / "transcripts")
    assert list(record) == ["user_id", "student_name", "student_mean", "courses"]
    assert [course["course_id"] for course in record["courses"]] == list(course_ids)


def test_primary_key_conflicts_are_written_to_separate_partition(
    spark, odd_dir, tmp_path
):
    reported_df = primary_key_conflicts(spark, odd_dir, str(tmp_path)).filter(
        "entity = 'user'"
    )
    retained_df, conflicts_df = (
        spark.read.parquet(f"{tmp_path}/keyed_users/verdict={verdict}")
        for verdict in ("winner", "conflict")
    )
    assert retained_df.count() == retained_df.select("id").distinct().count() > 0
    assert collect_rows(conflicts_df.groupBy("reason").count()) == [
        ("duplicate_key", reported_df.count())
    ]
    assert set(SRC_USERS.columns) < set(conflicts_df.columns)


def test_quarantine_writes_full_rows_partitioned_by_verdict(spark, odd_dir, tmp_path):
    reported_df = quarantine_users_and_courses(spark, odd_dir, str(tmp_path)).filter(
        "entity = 'user'"
    )
    valid_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/checked_users/verdict={verdict}")
        for verdict in ("pass", "fail")
    )
    assert invalid_df.count() == reported_df.count() > 0
    active_users_df = (
        spark.read.parquet(f"{odd_dir}/src_users.parquet")
        .filter("deleted = 0")
        .distinct()
    )
    assert_results_equal(
        valid_df.union(invalid_df).select(*SRC_USERS.columns), active_users_df
    )


def test_all_history_rows_are_partitioned_by_run(spark, odd_dir, tmp_path):
    runs_df = recover_load_runs(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.glob("grade_history/run_no=*"))) == runs_df.count()
    written_df = spark.read.parquet(f"{tmp_path}/enrolment_history").drop("run_no")
    assert_results_equal(written_df, Warehouse(spark, odd_dir).enrolment_history)


def test_deduplicated_grades_are_partitioned_by_utc_day(spark, odd_dir, tmp_path):
    dedupe_grade_history(spark, odd_dir, str(tmp_path))
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("deduplicated_grades/day=*")
    )
    assert partition_dirs == [f"day=2025-03-{day:02d}" for day in (1, 2, 5, 9, 14)]
