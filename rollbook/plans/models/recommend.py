"""Cohort-based course recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    log,
    log1p,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from rollbook.operators.latest import enrolment_state
from rollbook.operators.numbering import assign_ids
from rollbook.operators.skew import salted_join, skew_join
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.scratch import ScratchSpace, materialize, workspace
from rollbook.sources.warehouse import Warehouse

# The cohort containing all students, and its weight relative to a cohort of similar students.
GLOBAL_COHORT = "everyone"
GLOBAL_COHORT_WEIGHT = 0.4

# The global cohort's top ranks are hot keys because nearly every student joins to them, so they are salted.
HOT_RANK_LIMIT = 100


def recommend_courses(
    spark: SparkSession, warehouse_dir: str, count: int = 5, sweeps: int = 2
) -> DataFrame:
    """Recommend ``count`` visible courses to each current student, excluding any they have ever had a role in.

    Each student belongs to the global cohort and to a few cohorts with similar enrolments. Each cohort
    ranks courses by the share of its members enrolled in them. A student's candidates are the
    top-ranked courses of their cohorts, scored by the sum of those shares.

    This avoids a student-by-course cross join and pairwise comparisons of students or courses. For a
    student with ``n`` past or current courses, the top ``n + count`` of each ranking always leave
    enough candidates after filtering. The cost is therefore linear in the number of enrolments.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    visible_courses = warehouse.courses.filter(col("visible") == 1).select(
        col("id").alias("course_id")
    )
    with workspace(spark) as scratch:
        all_enrolments = scratch.keep(
            enrolment_state(warehouse.recent_enrolments).select(
                *USER_COURSE_KEY, "is_student"
            )
        )
        student_enrolments = all_enrolments.filter("is_student").select(
            *USER_COURSE_KEY
        )
        memberships = _find_cohorts(scratch, student_enrolments, sweeps)
        shares = scratch.keep(
            _compute_cohort_shares(student_enrolments, memberships, visible_courses)
        )
        rankings = assign_ids(
            shares, ["cohort", desc("share"), "course_id"], keep=scratch.keep
        )

        top_courses = _get_top_ranked_courses(
            memberships.join(all_enrolments.groupBy("user_id").count(), "user_id"),
            rankings,
            count,
        )
        candidates = (
            top_courses.groupBy(*USER_COURSE_KEY)
            .agg(_deterministic_sum("share").alias("score"))
            .join(all_enrolments, list(USER_COURSE_KEY), "left_anti")
        )
        rank = row_number().over(
            Window.partitionBy("user_id").orderBy(desc("score"), "course_id")
        )
        recommendations = candidates.select(
            "user_id", rank.alias("place"), "course_id"
        ).filter(col("place") <= count)
        return materialize(recommendations)


def _deterministic_sum(column: str) -> Column:
    """Sum as decimals so that the result is order-independent and ties break the same way in every run."""
    return F.sum(col(column).cast("decimal(12,9)"))


def _find_cohorts(
    scratch: ScratchSpace, enrolments: DataFrame, sweeps: int
) -> DataFrame:
    """Return one row per student and ``cohort``, using label propagation (Raghavan, Albert and Kumara, 2007).

    Each course starts with its own label. In each iteration, students take the highest-weighted label
    among their courses, then courses take the most common label among their students. Each iteration
    gives coarser cohorts than the last. Two weighting schemes (the ``view`` column) run together: one
    favours small courses, and the other favours courses that are popular but not universal.
    """
    students = scratch.keep(enrolments.select("user_id").distinct())
    course_size = F.count("*")
    inverse_frequency = students.count() / course_size
    course_weights = enrolments.groupBy("course_id").agg(
        log1p(inverse_frequency).alias("small"),
        (log1p(course_size) * log(inverse_frequency)).alias("attended"),
    )
    weighted_edges = scratch.keep(
        skew_join(enrolments, course_weights, "course_id")
    ).unpivot(list(USER_COURSE_KEY), None, "view", "weight")

    def select_top_label(
        votes: DataFrame, node_column: str, score_expr: Column
    ) -> DataFrame:
        label_scores = votes.groupBy("view", node_column, "label").agg(
            score_expr.alias("votes")
        )
        return label_scores.groupBy("view", node_column).agg(
            min_by("label", struct(-col("votes"), "label")).alias("label")
        )

    cohorts = [students.withColumn("cohort", lit(GLOBAL_COHORT))]
    votes = weighted_edges.withColumn("label", col("course_id"))
    for iteration in range(sweeps):
        student_labels = scratch.keep(
            select_top_label(votes, "user_id", _deterministic_sum("weight"))
        )
        cohorts.append(
            student_labels.select(
                "user_id",
                concat_ws("/", "view", lit(iteration), "label").alias("cohort"),
            )
        )
        course_labels = select_top_label(
            skew_join(weighted_edges, student_labels, ["view", "user_id"]),
            "course_id",
            F.count("*"),
        )
        votes = skew_join(weighted_edges, course_labels, ["view", "course_id"])
    return reduce(DataFrame.union, cohorts)


def _compute_cohort_shares(
    enrolments: DataFrame, memberships: DataFrame, visible_courses: DataFrame
) -> DataFrame:
    """Compute the weighted ``share`` of each cohort enrolled in each visible course.

    ``GLOBAL_COHORT`` includes every visible course, even those with no enrolments.
    """
    cohort_enrolments = skew_join(
        skew_join(enrolments, visible_courses, "course_id"), memberships, "user_id"
    )
    cohort_courses = cohort_enrolments.unionByName(
        visible_courses.withColumn("cohort", lit(GLOBAL_COHORT)),
        allowMissingColumns=True,
    )
    enrolment_counts = cohort_courses.groupBy("cohort", "course_id").agg(
        F.count("user_id").alias("takers")
    )
    weight = when(col("cohort") == GLOBAL_COHORT, GLOBAL_COHORT_WEIGHT).otherwise(1.0)
    # Add 1 to the denominator as smoothing, so that very small cohorts do not produce overconfident shares.
    share = weight * col("takers") / (col("count") + 1)
    with_cohort_sizes = salted_join(
        enrolment_counts,
        memberships.groupBy("cohort").count(),
        "cohort",
        col("cohort") == GLOBAL_COHORT,
    )
    return with_cohort_sizes.select("cohort", "course_id", share.alias("share"))


def _get_top_ranked_courses(
    memberships: DataFrame, rankings: DataFrame, num_recommendations: int
) -> DataFrame:
    """Return the top-ranked courses for each of a student's cohorts.

    ``memberships`` must have a ``count`` column with each student's number of courses.
    """
    id_ranges = rankings.groupBy("cohort").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    last_id = least("last_id", col("first_id") + col("count") + num_recommendations - 1)
    is_global_cohort = col("cohort") == GLOBAL_COHORT
    ranking_id = explode(sequence("first_id", last_id)).alias("id")
    candidate_ids = salted_join(
        memberships, id_ranges, "cohort", is_global_cohort
    ).select("user_id", ranking_id)
    first_global_id = rankings.filter(is_global_cohort).agg(F.min("id")).first()[0] or 0
    return salted_join(
        candidate_ids,
        rankings,
        "id",
        col("id").between(first_global_id, first_global_id + HOT_RANK_LIMIT - 1),
    ).select(*USER_COURSE_KEY, "share")
