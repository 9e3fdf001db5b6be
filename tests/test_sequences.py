"""Tests for latest records, validity periods, as-of joins, consecutive runs and sessions against plain Python."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from rollbook.operators.latest import get_latest_records_salted
from rollbook.operators.sequences import (
    assign_sessions,
    find_consecutive_runs,
    join_as_of,
    build_validity_periods,
)
from rollbook.operators.skew import HOT_KEY_THRESHOLD
from rollbook.sources.parquet import create_local_df
from tests.support import sort_rows, collect_rows

SCHEMA = "key int, updated_at int, id int, value int"

pytestmark = pytest.mark.usefixtures("many_partitions")
parametrize_skew_threshold = pytest.mark.parametrize(
    "crowded_rows", [HOT_KEY_THRESHOLD, 100], ids=["whole", "split"]
)


def make_skewed_history(seed: int, size: int) -> list[tuple]:
    """Generate rows with many tied timestamps. Keys 0 and 1 each get about a third, and key 1 has a constant value."""
    rng = Random(seed)
    keys = [rng.choice([0, 1, rng.randrange(2, 40)]) for _ in range(size)]
    values = [7 if key == 1 else rng.choice([7, 7, 7, 8, None]) for key in keys]
    return [
        (key, rng.randrange(20), row_id, value)
        for row_id, (key, value) in enumerate(zip(keys, values, strict=True))
    ]


@parametrize_skew_threshold
def test_get_latest_records_salted_keeps_all_ties(spark, crowded_rows):
    rows = make_skewed_history(seed=1, size=900)
    max_timestamps = {key: timestamp for key, timestamp, _, _ in sort_rows(rows)}
    latest_df = get_latest_records_salted(
        create_local_df(spark, rows, SCHEMA), ["key"], "updated_at", crowded_rows
    )
    assert collect_rows(latest_df) == sort_rows(
        row for row in rows if row[1] == max_timestamps[row[0]]
    )


@parametrize_skew_threshold
def test_build_validity_periods(spark, crowded_rows):
    rows = make_skewed_history(seed=1, size=900)
    expected = []
    for key, key_rows in groupby(sort_rows(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        starts = [*(run[0][1] for run in runs), None]
        expected += [
            (key, i + 1, run[0][3], starts[i], starts[i + 1], len(run))
            for i, run in enumerate(runs)
        ]
    assert (
        collect_rows(
            build_validity_periods(
                create_local_df(spark, rows, SCHEMA), ["key"], "value", crowded_rows
            )
        )
        == expected
    )


@parametrize_skew_threshold
@pytest.mark.parametrize("records", [6, 600])
def test_join_as_of(spark, crowded_rows, records):
    left_rows = make_skewed_history(seed=2, size=900)
    right_rows = make_skewed_history(seed=3, size=records)
    left_df, right_df = (
        create_local_df(spark, rows, SCHEMA) for rows in (left_rows, right_rows)
    )
    joined_df = join_as_of(left_df, right_df, ["key"], "then", crowded_rows)

    def get_record_id_as_of(key, timestamp):
        candidates = [
            record[1:3]
            for record in right_rows
            if record[0] == key and record[1] <= timestamp
        ]
        return max(candidates)[1] if candidates else None

    actual_df = joined_df.select("id", joined_df["then.id"].alias("record_id"))
    assert collect_rows(actual_df) == [
        (row_id, get_record_id_as_of(key, timestamp))
        for key, timestamp, row_id, _ in left_rows
    ]


def test_consecutive_runs_ignore_duplicates(spark):
    df = create_local_df(
        spark, [(1, 1), (1, 2), (1, 2), (1, 4), (2, 3)], "key int, number int"
    )
    assert collect_rows(find_consecutive_runs(df, ["key"], "number")) == [
        (1, 1, 2),
        (1, 4, 4),
        (2, 3, 3),
    ]


def test_sessions_end_only_when_gap_is_exceeded(spark):
    rng = Random(4)
    rows = sorted((rng.randrange(3), rng.randrange(-300, 300)) for _ in range(200))
    expected = []
    for key, timestamp in rows:
        is_same_session = (
            expected and expected[-1][0] == key and timestamp - expected[-1][1] <= 10
        )
        expected.append(
            (key, timestamp, expected[-1][2] if is_same_session else timestamp)
        )
    assert (
        collect_rows(
            assign_sessions(
                create_local_df(spark, rows, "key int, at int"), "key", "at", gap=10
            )
        )
        == expected
    )
