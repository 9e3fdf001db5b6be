"""Tests for the ML jobs: output rows, held-out metrics and target leakage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from rollbook.plans.models.difficulty import course_difficulty
from rollbook.plans.models.dropout import predict_dropout
from rollbook.plans.models.forecast import predict_course_grade
from rollbook.plans.models.recommend import recommend_courses
from rollbook.sql import load_duckdb_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    march,
    collect_rows,
    run_sql,
    write_tables,
)

STUDENTS_SQL = f"({load_duckdb_sql('current_students')})"
GRADES_SQL = (
    f"(FROM ({load_duckdb_sql('current_grades')}) WHERE grade BETWEEN 0 AND 100)"
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_difficulty_matches_closed_form_ridge_solution(spark, data_dir):
    grades_pdf = run_sql(
        data_dir, f"SELECT user_id, course_id, grade::DOUBLE AS grade FROM {GRADES_SQL}"
    ).to_pandas()
    course_ids = np.unique(grades_pdf.course_id)
    user_ids = np.unique(grades_pdf.user_id)
    design = np.hstack(
        [
            np.equal.outer(grades_pdf.course_id.values, course_ids),
            np.equal.outer(grades_pdf.user_id.values, user_ids),
        ]
    )
    design = design.astype(float)
    mean = grades_pdf.grade.mean()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (grades_pdf.grade - mean),
    )

    actual_pdf = course_difficulty(spark, data_dir).toPandas().sort_values("course_id")
    grades_by_course = grades_pdf.groupby("course_id").grade
    assert list(actual_pdf.course_id) == list(course_ids)
    assert list(actual_pdf.graded) == list(grades_by_course.size())
    assert list(actual_pdf.mean_grade) == pytest.approx(list(grades_by_course.mean()))
    assert list(actual_pdf.adjusted_grade) == pytest.approx(
        list(mean + effects[: len(course_ids)]), abs=1e-6
    )


def test_dropout_risk_meets_held_out_auc_threshold(spark, medium_dir, tmp_path):
    scores_pdf = predict_dropout(spark, medium_dir, str(tmp_path)).toPandas()
    pairwise_diffs = np.subtract.outer(
        scores_pdf.risk[scores_pdf.dropped].values,
        scores_pdf.risk[~scores_pdf.dropped].values,
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.66
    assert scores_pdf.risk.mean() == pytest.approx(scores_pdf.dropped.mean(), abs=0.03)
    (reported_metrics,) = collect_rows(
        spark.read.parquet(f"{tmp_path}/dropout_quality")
    )
    assert reported_metrics == pytest.approx(
        (len(scores_pdf), scores_pdf.dropped.mean(), scores_pdf.risk.mean(), auc),
        abs=1e-3,
    )


def test_dropout_risk_has_no_target_leakage(spark, odd_dir, tmp_path):
    scores_df = predict_dropout(spark, odd_dir)
    first_day_students_sql = """
        SELECT user_id, course_id, max(updated_at)::DATE < '2025-03-14' AS dropped
        FROM wh_enrolment_history GROUP BY ALL HAVING bool_or(role_id = 5 AND updated_at::DATE = '2025-03-01')
    """
    assert_results_equal(
        scores_df.where("risk BETWEEN 0 AND 1").drop("risk"),
        run_sql(odd_dir, first_day_students_sql),
    )

    user_id = scores_df.where("NOT dropped").first().user_id
    tables = generate_edge_case_tables(seed=1)
    tables["enrolment_history"] = [
        row
        for row in tables["enrolment_history"]
        if row[1] != user_id or row[5] < march(2)
    ]
    tables["grade_history"] = [
        row for row in tables["grade_history"] if row[4] < march(2)
    ]
    rescored_df = predict_dropout(spark, write_tables(tmp_path, **tables)).where(
        f"user_id = {user_id} AND dropped"
    )
    assert_results_equal(
        rescored_df.drop("dropped"),
        scores_df.where(f"user_id = {user_id}").drop("dropped"),
    )


def test_grade_predictions_outperform_mean_baseline(spark, medium_dir, tmp_path):
    graded_pdf = (
        predict_course_grade(spark, medium_dir, str(tmp_path))
        .dropna()
        .toPandas()
        .astype({"grade": float})
    )
    rmse = np.sqrt(((graded_pdf.predicted_grade - graded_pdf.grade) ** 2).mean())
    assert rmse <= 0.8 * graded_pdf.grade.std(ddof=0)
    (reported_metrics,) = collect_rows(
        spark.read.parquet(f"{tmp_path}/grade_prediction_quality")
    )
    assert reported_metrics == pytest.approx(
        (len(graded_pdf), rmse, graded_pdf.grade.std(ddof=0))
    )


def test_grade_prediction_has_no_target_leakage(spark, odd_dir, tmp_path):
    predictions_df = predict_course_grade(spark, odd_dir)
    student_grades_sql = f"SELECT user_id, course_id, grade FROM {STUDENTS_SQL} LEFT JOIN {GRADES_SQL} USING (user_id, course_id)"
    in_range_df = predictions_df.where("predicted_grade BETWEEN 0 AND 100")
    assert_results_equal(
        in_range_df.drop("predicted_grade"), run_sql(odd_dir, student_grades_sql)
    )

    user_id, course_id, _, predicted_grade = predictions_df.dropna().first()
    tables = generate_edge_case_tables(seed=1)
    tables["grade_history"] = [
        row for row in tables["grade_history"] if row[1:3] != (user_id, course_id)
    ]
    rescored_df = predict_course_grade(spark, write_tables(tmp_path, **tables))
    assert collect_rows(
        rescored_df.where(f"user_id = {user_id} AND course_id = {course_id}")
    ) == [(user_id, course_id, None, pytest.approx(predicted_grade, abs=1e-9))]


def get_candidates(data_dir):
    candidates_sql = f"""
        SELECT DISTINCT s.user_id, c.id FROM {STUDENTS_SQL} s, wh_courses c
        WHERE visible = 1
          AND NOT EXISTS (FROM wh_enrolment_history h WHERE h.user_id = s.user_id AND h.course_id = c.id)
    """
    candidates = defaultdict(set)
    for user_id, course_id in collect_rows(run_sql(data_dir, candidates_sql)):
        candidates[user_id].add(course_id)
    return candidates


def get_validated_recommendations(spark, data_dir):
    """Return recommendations by user, asserting that each user gets five candidates (or all of them, if fewer)."""
    recommended = defaultdict(list)
    candidates = get_candidates(data_dir)
    for user_id, rank, course_id in collect_rows(recommend_courses(spark, data_dir)):
        recommended[user_id].append(course_id)
        assert rank == len(recommended[user_id])
    assert recommended.keys() == candidates.keys()
    for user_id, course_ids in recommended.items():
        assert (
            len(course_ids)
            == len(set(course_ids) & candidates[user_id])
            == min(5, len(candidates[user_id]))
        )
    return recommended


def test_recommendations_predict_future_enrolments(spark, medium_dir):
    assignments_sql = f"SELECT DISTINCT user_id, course_id FROM ({load_duckdb_sql('source_assignments')})"
    future_enrolments = collect_rows(
        run_sql(
            medium_dir, f"{assignments_sql} WHERE role_id = 5 AND context_level = 50"
        )
    )
    recommended = get_validated_recommendations(spark, medium_dir)
    candidates = get_candidates(medium_dir)
    hits = [
        course_id in recommended[user_id]
        for user_id, course_id in future_enrolments
        if course_id in candidates[user_id]
    ]
    assert len(hits) >= 50
    assert np.mean(hits) >= 0.45


def test_recommends_all_candidates_when_fewer_than_five_remain(spark, tmp_path):
    enrolments = [
        (user_id, course_id) for user_id in range(1, 21) for course_id in range(user_id)
    ]
    visible_flags = [1, 1, 1, 0, None]
    data_dir = write_tables(
        tmp_path,
        courses=[
            (
                course_id,
                "",
                "",
                None,
                visible_flags[course_id % 5],
                None,
                None,
                None,
                march(1),
            )
            for course_id in range(22)
        ],
        enrolment_history=[
            (row_id, *pair, 3 if row_id % 7 == 0 else 5, None, march(1))
            for row_id, pair in enumerate(enrolments)
        ],
    )
    assert get_validated_recommendations(spark, data_dir)[20] == [20, 21]
