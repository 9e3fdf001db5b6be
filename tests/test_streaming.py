"""Tests that streaming results match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import os
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, make_dt_interval

from rollbook.plans.load.lifecycle import sync_summary
from rollbook.plans.load.sync import sync_all
from rollbook.schemas import (
    ENROLMENT_HISTORY,
    GRADE_HISTORY,
    LOADED_TABLES,
    SRC_GRADE_ITEMS,
    SRC_GRADES,
    SRC_LAST_ACCESS,
)
from rollbook.sources.notices import announce_snapshot, stream_notices
from rollbook.sources.parquet import create_local_df
from rollbook.sources.store import TableStore
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import live_table
from rollbook.streaming.activity import (
    stream_course_totals,
    stream_daily_course_activity,
    stream_study_sessions,
)
from rollbook.streaming.histories import stream_current_roster, stream_grade_drops
from rollbook.streaming.sync import list_ready_snapshots, start_sync, sync_announced
from tests.odd_tables import SNAPSHOTS, generate_edge_case_tables
from tests.support import (
    add_file,
    assert_results_equal,
    march,
    collect_rows,
    write_tables,
)
from tests.two_days import make_export

STREAMS = (
    stream_current_roster,
    stream_grade_drops,
    stream_course_totals,
    stream_daily_course_activity,
    stream_study_sessions,
)


def crash_when_publishing(monkeypatch, run_stream, after_publishing):
    """Run a stream and inject a failure just before or just after it publishes its first version."""
    original_publish = TableStore.publish

    def failing_publish(store):
        if after_publishing:
            original_publish(store)
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream()


@pytest.fixture
def after_arrival(spark, tmp_path):
    """Return a helper that adds a file to a table, runs a stream over the available data and collects the result."""

    def append_and_run(stream, table, rows):
        add_file(data_dir, table, rows)
        return collect_rows(stream(spark, data_dir, str(tmp_path / "out")))

    data_dir = write_tables(tmp_path / "data")
    return append_and_run


def test_teacher_row_removes_roster_entry_only_if_newer(after_arrival):
    expected_roster = [(10, 1, None, march(2))]
    assert (
        after_arrival(
            stream_current_roster, ENROLMENT_HISTORY, [(1, 1, 10, 5, None, march(2))]
        )
        == expected_roster
    )
    assert (
        after_arrival(
            stream_current_roster, ENROLMENT_HISTORY, [(2, 1, 10, 3, None, march(1))]
        )
        == expected_roster
    )
    assert (
        after_arrival(
            stream_current_roster, ENROLMENT_HISTORY, [(3, 1, 10, 3, None, march(3))]
        )
        == []
    )


def test_late_grade_retracts_alert(after_arrival):
    grades = [(1, 1, 10, Decimal(80), march(1)), (2, 1, 10, Decimal(70), march(3))]
    assert after_arrival(stream_grade_drops, GRADE_HISTORY, grades) == [
        (1, 10, march(3).date(), march(1).date(), 80, 70)
    ]
    assert (
        after_arrival(
            stream_grade_drops, GRADE_HISTORY, [(3, 1, 10, Decimal(75), march(2))]
        )
        == []
    )


def test_late_visit_merges_two_sessions(after_arrival):
    start = int(march(1).timestamp())
    initial_visits = [(1, 10, start, march(2)), (1, 20, start + 3600, march(2))]
    assert (
        len(after_arrival(stream_study_sessions, SRC_LAST_ACCESS, initial_visits)) == 2
    )
    late_visits = [(1, 10, start + 1800, march(3)), (1, 20, start + 3600, march(3))]
    assert after_arrival(stream_study_sessions, SRC_LAST_ACCESS, late_visits) == [
        (1, march(1), march(1, 3600), 3, 2)
    ]


def test_visits_are_deduplicated_across_snapshots(after_arrival):
    visited_at = int(march(1).timestamp())
    for snapshot in (march(2), march(3)):
        activity = after_arrival(
            stream_daily_course_activity,
            SRC_LAST_ACCESS,
            [(1, 10, visited_at, snapshot)],
        )
        assert activity == [(10, march(1).date(), 1, 1)]


def test_visits_evicted_from_state_are_not_double_counted(
    spark, tmp_path, monkeypatch, after_arrival
):
    def run_and_count_visits_and_state_rows(days_later, user_ids):
        monkeypatch.setattr(
            F,
            "current_timestamp",
            lambda: original_current_timestamp() + make_dt_interval(lit(days_later)),
        )
        access_rows = [
            (user_id, 10, int(march(1).timestamp()), march(2)) for user_id in user_ids
        ]
        ((_, _, visit_count, _),) = after_arrival(
            stream_daily_course_activity, SRC_LAST_ACCESS, access_rows
        )
        return (
            visit_count,
            spark.read.format("statestore")
            .load(str(tmp_path / "out" / "_checkpoint"))
            .count(),
        )

    original_current_timestamp = current_timestamp
    assert run_and_count_visits_and_state_rows(0, [1, 2, 3]) == (3, 3)
    assert run_and_count_visits_and_state_rows(100, [1, 4]) == (4, 2)
    assert run_and_count_visits_and_state_rows(200, [2]) == (4, 1)


def test_grades_are_counted_only_after_their_grade_item_arrives(after_arrival):
    grades = [
        (7, 1, Decimal(50), march(1)),
        (7, 1, Decimal(50), march(1)),
        (7, 2, None, march(1)),
    ]
    assert after_arrival(stream_course_totals, SRC_GRADES, grades) == []
    item = (7, 10, "course", march(1))
    assert after_arrival(stream_course_totals, SRC_GRADE_ITEMS, [item]) == [
        (march(1), 10, 1, 1, 50)
    ]


def read_last_write(spark, out_dir, table_name):
    store = TableStore(spark, str(out_dir))
    return spark.read.parquet(store.path_of(store.folders[table_name][-1]))


def test_late_visit_rewrites_only_affected_session(spark, tmp_path, after_arrival):
    visits = [
        (user_id, 10, int(march(day).timestamp()), march(9))
        for user_id in (1, 2)
        for day in range(1, 6)
    ]
    after_arrival(stream_study_sessions, SRC_LAST_ACCESS, visits)
    sessions = after_arrival(
        stream_study_sessions, SRC_LAST_ACCESS, [(1, 10, visits[2][2] - 60, march(10))]
    )
    assert (len(sessions), sessions[2]) == (10, (1, march(3, -60), march(3), 2, 1))
    written_df = read_last_write(spark, tmp_path / "out", "study_sessions").select(
        "user_id", "started_at", live_table.PRESENT_COLUMN
    )
    assert collect_rows(written_df) == [(1, march(3, -60), True), (1, march(3), False)]


def test_late_grade_rewrites_only_affected_course_totals(
    spark, tmp_path, after_arrival
):
    items = [
        (7, 10, "course", march(1)),
        (8, 10, "course", march(1)),
        (9, 20, "course", march(1)),
    ]
    add_file(tmp_path / "data", SRC_GRADE_ITEMS, items)
    after_arrival(
        stream_course_totals,
        SRC_GRADES,
        [(item_id, 1, Decimal(50), march(1)) for item_id in (7, 8, 9)],
    )
    totals = after_arrival(stream_course_totals, SRC_GRADES, [(7, 2, None, march(1))])
    assert totals == [(march(1), 10, 2, 1, 100), (march(1), 20, 1, 0, 50)]
    assert collect_rows(
        read_last_write(spark, tmp_path / "out", "course_totals")
        .select("course_id")
        .distinct()
    ) == [(10,)]


def test_late_grade_rewrites_only_adjacent_alerts(spark, tmp_path, after_arrival):
    for days in ((1, 2, 4, 5), (6,)):
        grades = [
            (10 * day + user_id, user_id, 10, Decimal(80), march(day))
            for day in days
            for user_id in range(4)
        ]
        after_arrival(stream_grade_drops, GRADE_HISTORY, grades)
    assert (
        len(
            after_arrival(
                stream_grade_drops, GRADE_HISTORY, [(99, 1, 10, Decimal(60), march(3))]
            )
        )
        == 1
    )
    written_df = read_last_write(spark, tmp_path / "out", "grade_drops").select(
        "user_id", "alert_day"
    )
    assert collect_rows(written_df) == [(1, march(3).date()), (1, march(4).date())]
    assert read_last_write(spark, tmp_path / "out", "last_grades").count() == 1


def test_stream_reads_only_published_warehouse_data(spark, odd_dir, tmp_path):
    warehouse = Warehouse.for_update(spark, odd_dir, None)
    warehouse.publish()
    initial_count = stream_current_roster(
        spark, warehouse.location, str(tmp_path)
    ).count()

    new_enrolment_df = create_local_df(
        spark, [(1, 77, 10, 5, None, march(20))], ENROLMENT_HISTORY.ddl
    )
    warehouse.append(ENROLMENT_HISTORY, new_enrolment_df)
    assert (
        stream_current_roster(spark, warehouse.location, str(tmp_path)).count()
        == initial_count
    )
    warehouse.publish()
    assert (
        stream_current_roster(spark, warehouse.location, str(tmp_path)).count()
        == initial_count + 1
    )


def test_late_file_with_old_modification_time_is_read(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    assert stream_current_roster(spark, data_dir, str(tmp_path / "out")).isEmpty()
    late_file = add_file(data_dir, ENROLMENT_HISTORY, [(1, 1, 10, 5, None, march(1))])
    os.utime(late_file, (0, march(1).timestamp()))
    assert stream_current_roster(spark, data_dir, str(tmp_path / "out")).count() == 1


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_current_roster(spark, str(tmp_path))


def test_only_contiguous_snapshots_are_ready():
    predecessors = {march(1): None, march(2): march(1), march(4): march(3)}
    assert list_ready_snapshots(predecessors, applied=None) == [march(1), march(2)]
    assert list_ready_snapshots(predecessors, applied=march(2)) == []
    assert list_ready_snapshots(predecessors, applied=march(3)) == [march(4)]
    assert list_ready_snapshots({march(2): march(1)}, applied=None) == []


def test_streaming_load_matches_batch_load(spark, odd_dir, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables(seed=1))
    streaming_dir = str(tmp_path / "streamed")
    first, second, third, fourth = SNAPSHOTS
    assert sync_announced(spark, data_dir, streaming_dir).isEmpty()

    announce_snapshot(spark, data_dir, first, None)
    announce_snapshot(spark, data_dir, third, second)
    crash_when_publishing(
        monkeypatch,
        lambda: sync_announced(spark, data_dir, streaming_dir),
        after_publishing=True,
    )
    assert collect_rows(
        sync_summary(spark, streaming_dir).select("snapshot_at").distinct()
    ) == [(first,)]

    for snapshot, predecessor in ((fourth, third), (second, first), (first, None)):
        announce_snapshot(spark, data_dir, snapshot, predecessor)
    sync_announced(spark, data_dir, streaming_dir)
    # Each snapshot is published as its own version, and the version number prefixes its summary folder name.
    versions = {
        folder.partition("-")[0]
        for folder in Warehouse(spark, streaming_dir).folders["load_summary"]
    }
    assert len(versions) == len(SNAPSHOTS)

    sync_all(spark, odd_dir, str(tmp_path / "batch"))
    batch_warehouse = Warehouse(spark, str(tmp_path / "batch"))
    for table in LOADED_TABLES:
        assert_results_equal(
            Warehouse(spark, streaming_dir).read(table), batch_warehouse.read(table)
        )


def test_running_query_loads_new_snapshots(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    query = start_sync(
        stream_notices(spark, data_dir), data_dir, warehouse_dir, every="1 second"
    )
    try:
        for day, predecessor in ((1, None), (2, march(1))):
            write_tables(data_dir, **make_export(day))
            announce_snapshot(spark, data_dir, march(day), predecessor)
            query.processAllAvailable()
            assert Warehouse(spark, warehouse_dir).grade_history.count() == 6 * day
    finally:
        query.stop()
