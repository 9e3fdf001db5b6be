"""Test that approximate aggregations stay within their error bounds, measured against exact counts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from rollbook.plans.analytics.grades import approx_grade_percentiles
from rollbook.plans.analytics.trends import approx_active_students
from tests.support import march, collect_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def large_course_dir(tmp_path_factory):
    """Write a dataset with one course that is too large for the sketches to be exact."""
    rng, row_ids = Random(1), range(100_000)
    return write_tables(
        tmp_path_factory.mktemp("large_course"),
        courses=[(1, "Indução", "I", None, 1, None, None, None, march(1))],
        enrolment_history=[
            (
                row_id,
                rng.randrange(60_000),
                1,
                5,
                datetime(2025, 3, rng.randint(1, 9)),
                march(9),
            )
            for row_id in row_ids
        ],
        grade_history=[
            (row_id, row_id, 1, Decimal(rng.randint(-500, 99_999)) / 100, march(9))
            for row_id in row_ids
        ],
    )


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir", "large_course_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_students_within_error_bounds(spark, data_dir):
    visits_sql = """
        SELECT category, last_access::DATE AS day, user_id
        FROM wh_enrolment_history JOIN wh_courses c ON c.id = course_id
        WHERE role_id = 5 AND last_access IS NOT NULL
    """
    daily_users = defaultdict(set)
    for category, day, user_id in collect_rows(run_sql(data_dir, visits_sql)):
        daily_users[category, day].add(user_id)

    estimates = collect_rows(approx_active_students(spark, data_dir))
    assert [row[:2] for row in estimates] == list(daily_users)
    for category, day, daily_estimate, weekly_estimate in estimates:
        weekly_users = set().union(
            *(daily_users[category, day - timedelta(days_ago)] for days_ago in range(7))
        )
        assert daily_estimate == pytest.approx(
            len(daily_users[category, day]), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_approx_grade_percentiles_within_error_bounds(spark, data_dir):
    grades_by_course = defaultdict(list)
    for course_id, grade in collect_rows(
        run_sql(data_dir, "SELECT course_id, grade FROM wh_grade_history")
    ):
        grades_by_course[course_id].append(grade)

    estimates = collect_rows(approx_grade_percentiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (course_id, len(grades)) for course_id, grades in grades_by_course.items()
    ]
    for course_id, grade_count, *percentiles in estimates:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.1, 0.5, 0.9), percentiles, strict=True):
            assert estimate in grades_by_course[course_id]
            assert (
                sum(grade < estimate for grade in grades_by_course[course_id])
                <= (quantile + 0.01) * grade_count + 1
            )
            assert (
                sum(grade <= estimate for grade in grades_by_course[course_id])
                >= (quantile - 0.01) * grade_count - 1
            )
