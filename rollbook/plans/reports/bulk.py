"""Batch processing for a table of report requests.

Requests are joined to the data rather than collected to the driver, so the number of warehouse scans
does not depend on the number of requests. A term shared by several requests is matched only once.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rollbook.functions.text import fold_case_and_accents
from rollbook.operators.dimensions import (
    select_course_names,
    build_roster,
    select_user_names,
    with_course_name,
    with_role_name,
)
from rollbook.operators.search import MAX_SUGGESTIONS, match_terms
from rollbook.operators.skew import skew_join
from rollbook.schemas import REPORT_REQUESTS
from rollbook.session import run_concurrently
from rollbook.sources.json import write_json
from rollbook.sources.parquet import read_table, resolve_result_folder, write_result
from rollbook.sources.scratch import workspace
from rollbook.sources.warehouse import Warehouse

AUTOCOMPLETE = "autocomplete"
ENTITIES = ("user", "course")

# Deduplication key: requests with equal values in these columns have the same result.
QUERY_COLUMNS = ["status", "action", "entity", "term"]

# Supported actions other than autocomplete, mapped to the entity that their term is matched against.
ENTITY_BY_ACTION = {
    "grades_by_user": "user",
    "users_by_course": "course",
    "all_courses": "course",
    "all_students_by_course": "course",
    "all_grades_by_course": "course",
}


def route_requests(requests_df: DataFrame) -> DataFrame:
    """Derive each request's ``action``, searched ``entity``, normalized ``term`` and validation ``status``."""
    action = col("action_name")
    entity = when(
        (action == AUTOCOMPLETE) & col("search_type").isin(*ENTITIES),
        col("search_type"),
    )
    for action_name, entity_name in ENTITY_BY_ACTION.items():
        entity = entity.when(action == action_name, entity_name)
    status = (
        when(entity.isNotNull(), "ok")
        .when(action == AUTOCOMPLETE, "unknown_type")
        .otherwise("unknown_action")
    )
    term = coalesce(
        when(action != "all_courses", fold_case_and_accents("term")), lit("")
    )
    return requests_df.select(
        "request_id",
        action.alias("action"),
        entity.alias("entity"),
        term.alias("term"),
        status.alias("status"),
    )


def find_request_matches(
    routed_df: DataFrame, warehouse: Warehouse, lowest: int | None = None
) -> DataFrame:
    """Return the ``entity``, ``term``, ``id`` and ``name`` of the matches for each valid request's term.

    If ``lowest`` is set, keep only that many matches per entity and term, lowest ids first.
    """
    users_df = select_user_names(warehouse.users).withColumn("entity", lit("user"))
    courses_df = select_course_names(warehouse.courses).withColumn(
        "entity", lit("course")
    )
    terms_df = (
        routed_df.filter(col("status") == "ok").select("entity", "term").distinct()
    )
    return match_terms(
        terms_df, users_df.union(courses_df), within=["entity"], lowest=lowest
    )


def _build_suggestions(routed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    autocomplete_df = routed_df.filter(col("action") == AUTOCOMPLETE)
    top_matches_df = find_request_matches(autocomplete_df, warehouse, MAX_SUGGESTIONS)
    return skew_join(autocomplete_df, top_matches_df, ["entity", "term"]).select(
        "request_id", "id", "name"
    )


def _resolve_report_subjects(routed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the users or courses matched by each non-autocomplete request."""
    requests_df = routed_df.filter(col("action") != AUTOCOMPLETE)
    matched_df = skew_join(
        find_request_matches(requests_df, warehouse), requests_df, ["entity", "term"]
    )
    return matched_df.select("request_id", "action", "id", "name")


def _build_report_rows(subjects_df: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
    """Build the results of the non-autocomplete requests, as one DataFrame per row type."""

    def filter_subjects(key_column: str, *actions: str) -> DataFrame:
        return subjects_df.filter(col("action").isin(*actions)).withColumnRenamed(
            "id", key_column
        )

    courses_df = filter_subjects("id", "all_courses").select(
        "request_id", "id", col("name").alias("fullname")
    )

    user_grades_df = warehouse.grade_history.join(
        filter_subjects("user_id", "grades_by_user"), "user_id"
    )
    user_grades_df = with_course_name(user_grades_df, warehouse.courses).select(
        "request_id", "course_name", "grade"
    )
    course_grades_df = warehouse.grade_history.join(
        filter_subjects("course_id", "all_grades_by_course"), "course_id"
    )
    course_grades_df = course_grades_df.select(
        "request_id", col("name").alias("course_name"), "grade"
    )

    roster_requests_df = filter_subjects(
        "course_id", "users_by_course", "all_students_by_course"
    )
    enrolments_df = skew_join(
        warehouse.recent_enrolments,
        roster_requests_df.select("course_id").distinct(),
        "course_id",
    )
    students_df = with_role_name(
        build_roster(enrolments_df, warehouse.users), warehouse.roles
    )
    students_df = students_df.join(roster_requests_df, "course_id").select(
        "request_id",
        "firstname",
        "lastname",
        when(col("action") == "users_by_course", col("shortname")).alias("shortname"),
    )
    return [courses_df, user_grades_df, course_grades_df, students_df]


def answer_autocomplete_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten matches with the lowest ids for each autocomplete request."""
    routed_df = route_requests(read_table(spark, data_dir, REPORT_REQUESTS))
    return _build_suggestions(routed_df, Warehouse(spark, warehouse_dir or data_dir))


def answer_report_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each request's result as JSON, then write and return its status, row count and grade total.

    Results are written to ``answers/request_id=<id>``; an empty result has no partition. An invalid
    request gets the status ``unknown_action`` or ``unknown_type`` and does not block other requests.
    """
    warehouse = Warehouse(spark, warehouse_dir or data_dir)
    routed_df = route_requests(read_table(spark, data_dir, REPORT_REQUESTS))
    output_path = resolve_result_folder(spark, out_dir, "answers")
    with workspace(spark) as scratch:
        # Deduplicate requests so that each query is computed and aggregated once, under its lowest request id.
        valid_df = routed_df.filter(col("status") == "ok")
        queries_df = scratch.keep(
            valid_df.groupBy(*QUERY_COLUMNS).agg(
                F.min("request_id").alias("request_id")
            )
        )
        suggestions_df, subjects_df = run_concurrently(
            spark,
            lambda: scratch.keep(_build_suggestions(queries_df, warehouse)),
            lambda: scratch.keep(_resolve_report_subjects(queries_df, warehouse)),
        )
        # Columns that belong to other report types are null, so they are omitted from the JSON.
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        results_df = scratch.keep(
            reduce(
                union_by_name,
                _build_report_rows(subjects_df, warehouse),
                suggestions_df,
            )
        )
        results_df = results_df.withColumnRenamed("request_id", "first_id")
        requests_df = routed_df.join(
            queries_df.withColumnRenamed("request_id", "first_id"),
            QUERY_COLUMNS,
            "left",
        )
        responses_df = results_df.join(
            requests_df.select("first_id", "request_id"), "first_id"
        ).drop("first_id")
        write_json(
            responses_df, output_path, partition_by="request_id", keep_nulls=False
        )

        totals_df = results_df.groupBy("first_id").agg(
            count("*").alias("rows"),
            F.sum(col("grade").cast("decimal(10,2)")).alias("grade_sum"),
        )
        row_count = when(col("status") == "ok", coalesce("rows", lit(0)))
        statuses_df = skew_join(requests_df, totals_df, "first_id", "left").select(
            "request_id", "status", row_count.alias("row_count"), "grade_sum"
        )
        return write_result(statuses_df, out_dir, "statuses")


def fruitless_searches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the user and course search terms that have no matches, with their request counts.

    These indicate names that are missing from the warehouse or that users spell differently.
    """
    routed_df = route_requests(read_table(spark, data_dir, REPORT_REQUESTS)).filter(
        col("status") == "ok"
    )
    matches_df = find_request_matches(
        routed_df, Warehouse(spark, warehouse_dir or data_dir), lowest=1
    )
    request_counts_df = routed_df.groupBy("entity", "term").agg(
        count("*").alias("requests")
    )
    return request_counts_df.join(matches_df, ["entity", "term"], "left_anti")
