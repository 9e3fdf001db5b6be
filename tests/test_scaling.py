"""Tests that query plans scale to large and skewed datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when, xxhash64

from rollbook.operators.dimensions import with_course_name
from rollbook.operators.search import explode_name_ngrams
from rollbook.operators.skew import (
    SALT_COLUMN,
    salted_join,
    skew_join,
    range_split_hot_keys,
)
from rollbook.plans.analytics import catalogue, grades, people, trends
from rollbook.plans.history.enrolments import (
    enrolment_spells,
    role_changes,
    roster_as_of,
)
from rollbook.plans.history.grades import grades_with_enrolment_as_of
from rollbook.plans.load.histories import write_tables
from rollbook.plans.quality import accounts, audit, source
from rollbook.plans.reports import bulk, search
from rollbook.schemas import GRADE_HISTORY
from rollbook.sources.parquet import create_local_df
from rollbook.sources.warehouse import Warehouse
from tests.support import (
    march,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SCALED_DOWN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 150_000, numPartitions=8).withColumns(
        {"key": key, "value": xxhash64("id")}
    )


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, skewed):
    def get_final_plan(joined_df):
        result_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        assert len(result_df.collect()) == 5000
        return get_physical_plan(result_df)

    with settings(spark, SCALED_DOWN_CONF):
        key_counts_df = skewed.groupBy("key").count()
        assert "skew=true" not in get_final_plan(skewed.join(key_counts_df, "key"))
        assert "skew=true" in get_final_plan(skew_join(skewed, key_counts_df, "key"))


def test_course_name_join_splits_hot_key(spark, skewed):
    courses_df = spark.range(5000).withColumn("fullname", lit("Name"))
    with settings(spark, SCALED_DOWN_CONF):
        result_df = with_course_name(
            skewed.withColumnRenamed("key", "course_id"), courses_df
        ).agg(F.max("value"))
        result_df.collect()
        assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_spreads_known_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(
            skewed, spark.range(5000).toDF("key"), "key", col("key") == 0
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 150_000
    assert max(partition_sizes) < 10_000


def test_hot_key_threshold_is_independent_of_table_size(spark):
    df = spark.range(1_000_000).withColumn("key", greatest("id", lit(1500)))
    assert (
        range_split_hot_keys(df, ["key"], ["id"], crowded_rows=500)
        .where("key = 1500")
        .dropna()
        .count()
        == 1501
    )


@pytest.mark.usefixtures("many_partitions")
def test_user_or_course_lookup_skips_most_history_rows(spark):
    columns = {"user_id": xxhash64("id"), "course_id": col("id") % 100, "grade": lit(1)}
    history_df = spark.range(80_000).withColumns(
        columns | {"updated_at": lit(march(1))}
    )
    warehouse = Warehouse.afresh(spark, None)
    write_tables(warehouse, {GRADE_HISTORY: history_df})
    for column in ("user_id", "course_id"):
        assert (
            0
            < count_scanned_rows(
                warehouse.grade_history.where(
                    col(column).isin(history_df.first()[column])
                )
            )
            < 20_000
        )


def test_name_ngrams_are_distinct_and_limited_to_requested_lengths(spark):
    names_df = create_local_df(spark, [(1, "Ána Ana🌱")], "id long, name string")
    assert collect_rows(explode_name_ngrams(names_df, [2, 8])) == [
        (1, "Ána Ana🌱", ngram)
        for ngram in (" a", "a ", "an", "ana ana🌱", "a🌱", "na")
    ]


@pytest.mark.usefixtures("many_partitions")
def test_only_hot_keys_are_range_split(skewed):
    counts_by_salt = dict(
        collect_rows(
            range_split_hot_keys(skewed, ["key"], ["id"], crowded_rows=1000)
            .groupBy(SALT_COLUMN)
            .count()
        )
    )
    assert sum(counts_by_salt.values()) == 150_000
    assert counts_by_salt.pop(None) > 99_000
    assert max(counts_by_salt.values()) < 15_000


def test_selective_search_pushes_down_filter_and_avoids_shuffle(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            search.all_grades_by_course(spark, small_dir, "integração")
        )
    assert re.search(r"PushedFilters: \[.*(In|EqualTo)\(course_id", plan)
    assert "struct<course_id:bigint,grade:decimal(5,2)>" in plan
    assert "hashpartitioning" not in plan


def test_roster_applies_window_group_limit_before_single_shuffle(spark, small_dir):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    plan = get_physical_plan(search.all_students_by_course(spark, small_dir))
    assert get_job_count() == initial_job_count
    assert len(re.findall(r"FileScan parquet \[[^\]]*role_id", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_roster_as_of_pushes_down_filters(spark, small_dir):
    assert "LessThanOrEqual(updated_at" in get_physical_plan(
        roster_as_of(spark, small_dir)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(roster_as_of(spark, small_dir).where("course_id = 7"))
    assert "EqualTo(course_id,7)" in plan
    assert "EqualTo(id,7)" in plan


def test_autocomplete_applies_limit_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        search.autocomplete_users(spark, small_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(bulk.answer_autocomplete_requests(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job", [grades_with_enrolment_as_of, enrolment_spells, role_changes]
)
def test_temporal_jobs_use_single_shuffle(spark, small_dir, job):
    assert (
        get_physical_plan(job(spark, small_dir)).count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        search.all_students_by_course,
        bulk.answer_autocomplete_requests,
        source.profile_snapshots,
        source.misattributed_enrolments,
        audit.audit_warehouse_keys,
        audit.incomplete_loads,
        accounts.namesake_users,
        enrolment_spells,
        role_changes,
        grades.course_grade_statistics,
        grades.top_students_per_course,
        trends.daily_course_enrolment,
        trends.daily_grade_trend,
        trends.approx_active_students,
        catalogue.category_rollup,
        catalogue.course_overlap,
        people.inactive_students,
        people.teacher_workload,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, small_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas",
        get_physical_plan(job(spark, small_dir)),
    )
