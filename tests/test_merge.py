"""Tests that merging snapshots in one batch is equivalent to applying them sequentially."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rollbook.operators.merge import (
    apply_defaults,
    build_history_rows,
    merge_greatest,
    upsert,
    upsert_with_change_timestamp,
)
from rollbook.operators.numbering import assign_ids
from rollbook.plans.load.courses import load_course_feeds
from rollbook.schemas import COURSES, ROLES
from rollbook.sources.parquet import create_local_df
from tests.support import march, sort_rows, collect_rows

SCHEMA = "key int, value int, stamp int"
KEYS = st.integers(0, 11)
VALUES = st.sampled_from([None, 1, 2])
TARGET_ROWS = st.dictionaries(KEYS, st.tuples(VALUES, st.integers(0, 9)))
INCOMING_ROWS = st.dictionaries(st.tuples(st.integers(1, 4), KEYS), VALUES, min_size=15)
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def make_merge_inputs(spark, stored, incoming):
    target_df = create_local_df(
        spark, [(key, *row) for key, row in stored.items()], SCHEMA
    )
    return target_df, create_local_df(
        spark,
        [(key, value, timestamp) for (timestamp, key), value in incoming.items()],
        SCHEMA,
    )


def reference_upsert(stored, incoming, on_match):
    table = dict(stored)
    for (timestamp, key), value in sorted(incoming.items()):
        table[key] = (
            on_match(table[key], (value, timestamp))
            if key in table
            else (value, timestamp)
        )
    return sort_rows((key, *row) for key, row in table.items())


@hypothesis_settings
@given(stored=TARGET_ROWS, incoming=INCOMING_ROWS)
def test_upsert_overwrites_and_is_idempotent(spark, stored, incoming):
    target_df, incoming_df = make_merge_inputs(spark, stored, incoming)
    merged_df = upsert(target_df, incoming_df, ["key"], ["stamp"])
    expected = reference_upsert(stored, incoming, lambda old, new: new)
    assert (
        collect_rows(merged_df)
        == collect_rows(upsert(merged_df, incoming_df, ["key"], ["stamp"]))
        == expected
    )


@hypothesis_settings
@given(stored=TARGET_ROWS, incoming=INCOMING_ROWS)
def test_change_timestamp_updates_only_when_values_change(spark, stored, incoming):
    merged_df = upsert_with_change_timestamp(
        *make_merge_inputs(spark, stored, incoming), ["key"], "stamp"
    )
    assert collect_rows(merged_df) == reference_upsert(
        stored, incoming, lambda old, new: old if old[0] == new[0] else new
    )


@hypothesis_settings
@given(stored=TARGET_ROWS, incoming=INCOMING_ROWS)
def test_merge_greatest_propagates_nulls(spark, stored, incoming):
    def on_match(old, new):
        return None if None in (old[0], new[0]) else max(old[0], new[0]), new[1]

    merged_df = merge_greatest(
        *make_merge_inputs(spark, stored, incoming), ["key"], "value", "stamp"
    )
    assert collect_rows(merged_df) == reference_upsert(stored, incoming, on_match)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_follow_sort_order_regardless_of_partitioning(spark, partitions):
    values = [(i % 3 == 0, i * 7919 % 1009) for i in range(1000)]
    df = create_local_df(spark, values, "hot boolean, value int").repartition(
        partitions
    )
    expected = [(2**40 + offset, *row) for offset, row in enumerate(sorted(values))]
    assert collect_rows(assign_ids(df, ["hot", "value"], start=2**40)) == expected


def test_duplicated_history_rows_get_consecutive_ids(spark):
    df = create_local_df(spark, [("b",), ("a",)], "name string")
    assert collect_rows(build_history_rows(df, ["name"], last_id=10, copies=2)) == [
        (11, "a"),
        (12, "a"),
        (13, "b"),
        (14, "b"),
    ]


def test_defaults_fill_missing_columns_and_preserve_nulls(spark, tmp_path):
    flags_df = create_local_df(
        spark,
        [(1, "Ética", "E", None)],
        "id bigint, fullname string, shortname string, visible int",
    )
    loaded_df = load_course_feeds(
        spark,
        {"flags": flags_df, "names": flags_df.drop("visible")},
        lit(march(1)),
        str(tmp_path),
    )
    assert collect_rows(loaded_df) == [
        ("flags", 1, "Ética", "E", None, None, None, None, None, march(1)),
        ("names", 1, "Ética", "E", None, 1, None, None, None, march(1)),
    ]
    assert (
        dict(spark.read.parquet(f"{tmp_path}/courses_names").dtypes) == COURSES.columns
    )


def test_required_column_needs_value_or_default(spark):
    roles_df = spark.range(1).withColumn("description", lit("guest"))
    assert collect_rows(apply_defaults(roles_df, ROLES, lit(march(1)))) == [
        (0, "", "", "guest", 0, "")
    ]
    with pytest.raises(ValueError, match=r"roles\.description"):
        apply_defaults(spark.range(1), ROLES, lit(march(1)))
