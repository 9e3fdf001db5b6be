"""The daily load, on exports whose outcome is known."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from rollbook.functions.times import STORABLE_EPOCH_RANGE
from rollbook.operators.latest import current_grades, current_students
from rollbook.plans.load import checks, histories, sync
from rollbook.plans.load.deletes import (
    delete_enrolments_cascade,
    delete_restricted,
    erase_deleted_users,
)
from rollbook.plans.load.lifecycle import (
    create_warehouse,
    failed_stages,
    refused_rows,
    sync_summary,
    unused_folders,
)
from rollbook.plans.load.retry import retry_refused_rows
from rollbook.plans.load.run import LoadOptions, load_snapshots
from rollbook.plans.load.stages import DAILY_LOAD_STAGES, LOAD_GRADES, USER_ID_COLUMNS
from rollbook.plans.quality.source import quarantine_grades
from rollbook.plans.reports import search
from rollbook.plans.reports.after_load import sync_then_roster
from rollbook.schemas import (
    COURSE_CONTEXT_LEVEL,
    LOADED_TABLES,
    USER_COURSE_KEY,
    SOURCE_TABLES,
)
from rollbook.sources.notices import announce_snapshot
from rollbook.sources.snapshots import Source, add_snapshot
from rollbook.sources.warehouse import Warehouse
from tests.odd_tables import SNAPSHOTS
from tests.support import assert_results_equal, march, collect_rows, write_tables
from tests.two_days import make_export


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("two_days")
    write_tables(folder, **make_export(1))
    return write_tables(folder, **make_export(2))


@pytest.fixture(scope="module")
def loaded_dir(spark, data_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("loaded"))
    sync.sync_all(spark, data_dir, location)
    return location


@pytest.fixture
def own_copy(spark, loaded_dir, tmp_path):
    """A loaded warehouse that a test may change."""
    copy = Warehouse.for_update(spark, loaded_dir, str(tmp_path / "warehouse"))
    copy.publish()
    return copy.location


def test_summary_accounts_for_every_row(spark, loaded_dir):
    assert collect_rows(sync_summary(spark, loaded_dir)) == [
        (march(1), "courses", "ok", 2, 2, 0, 0),
        (march(1), "enrolments", "ok", 7, 5, 2, 0),
        (march(1), "grades", "ok", 6, 3, 0, 3),
        (march(1), "users", "ok", 4, 3, 0, 1),
        (march(2), "courses", "ok", 2, 2, 0, 0),
        (march(2), "enrolments", "ok", 5, 3, 2, 0),
        (march(2), "grades", "ok", 6, 3, 0, 3),
        (march(2), "users", "ok", 3, 2, 0, 1),
    ]


def test_users_are_overwritten_and_never_removed(spark, loaded_dir):
    assert collect_rows(Warehouse(spark, loaded_dir).users.select("id", "city")) == [
        (1, "Recife"),
        (2, "Belém"),
        (4, ""),
    ]


def test_only_changed_courses_are_stamped(spark, loaded_dir):
    assert collect_rows(
        Warehouse(spark, loaded_dir).courses.select(
            "id", "startdate", "enddate", "timecreated"
        )
    ) == [
        (10, datetime(2024, 1, 1), datetime(1970, 1, 1), march(1)),
        (20, None, None, march(2)),
    ]


def test_every_snapshot_appends_its_enrolments(spark, loaded_dir):
    assert collect_rows(Warehouse(spark, loaded_dir).enrolment_history) == [
        (1, 1, 10, 5, datetime(2024, 1, 2), march(1)),
        (2, 2, 10, 5, None, march(1)),
        (3, 4, 10, 3, None, march(1)),
        (4, 4, 10, 5, None, march(1)),
        (5, 2, 20, 5, None, march(1)),
        (6, 1, 10, 5, datetime(2024, 1, 1), march(2)),
        (7, 2, 10, 3, None, march(2)),
        (8, 2, 20, 5, datetime(2024, 1, 3), march(2)),
    ]


def test_refused_rows_are_kept_with_their_reasons(spark, loaded_dir):
    def refused(stage, *columns):
        return collect_rows(
            refused_rows(spark, loaded_dir, stage)
            .select(*columns, "reason", "column_name")
            .distinct()
        )

    assert refused("users", "firstname") == [("Eva", "missing", "city")]
    assert refused("courses", "id") == []
    assert refused("enrolments", "user_id") == [
        (3, "unknown_user", "user_id"),
        (5, "unknown_user", "user_id"),
    ]
    assert refused("grades", "user_id", "course_id") == [
        (2, 10, "missing", "grade"),
        (2, 20, "out_of_range", "grade"),
        (3, 10, "unknown_user", "user_id"),
    ]
    with pytest.raises(ValueError, match="Unknown stage"):
        refused("teachers")


def test_reports_read_the_loaded_warehouse(spark, loaded_dir):
    roster = search.users_by_course(spark, loaded_dir, "calculo")
    assert collect_rows(roster) == [
        ("João", "Silva", "student"),
        ("Rui", "Costa", "student"),
    ]
    grades = [
        grade
        for _, grade in collect_rows(search.grades_by_user(spark, loaded_dir, "joao"))
    ]
    assert grades == [Decimal("85.56")] * 2 + [90] * 2 + [70] * 4
    assert collect_rows(search.autocomplete_users(spark, loaded_dir, "o s")) == [
        (1, "João Silva")
    ]
    assert collect_rows(search.autocomplete_courses(spark, loaded_dir, "\\%")) == [
        (20, "Física 100%")
    ]


def test_options_for_a_clean_history(spark, data_dir, tmp_path):
    options = LoadOptions(
        zone="America/Sao_Paulo", context_level=COURSE_CONTEXT_LEVEL, grade_copies=1
    )
    sync.sync_all(spark, data_dir, str(tmp_path), options)
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_rows(
        warehouse.enrolment_history.select("course_id", "last_access").distinct()
    ) == [
        (10, None),
        (10, datetime(2023, 12, 31, 21)),
        (10, datetime(2024, 1, 1, 21)),
    ]
    assert collect_rows(warehouse.grade_history.select("grade")) == [
        (60,),
        (60,),
        (Decimal("85.56"),),
        (90,),
    ]


def test_the_year_limits_apply_to_local_time(spark, tmp_path):
    first, last = STORABLE_EPOCH_RANGE
    courses = [
        (1, "Early", "E", 1, 1, first, 0, None, march(1)),
        (2, "Late", "L", 1, 1, 0, last + 1, None, march(1)),
    ]
    stored = sync.sync_clean_history(spark, write_tables(tmp_path, src_courses=courses))
    assert collect_rows(stored) == [
        (
            "courses",
            None,
            2,
            None,
            None,
            None,
            datetime(1969, 12, 31, 21),
            datetime(9999, 12, 31, 21),
            march(1),
        )
    ]


def test_a_strict_load_stops_each_snapshot_at_its_first_bad_grade(
    spark, data_dir, tmp_path
):
    sync.sync_all(spark, data_dir, str(tmp_path), LoadOptions(on_error="stop"))
    assert collect_rows(
        Warehouse(spark, str(tmp_path)).grade_history.groupBy("user_id").count()
    ) == [(1, 8)]
    reasons = refused_rows(spark, str(tmp_path), "grades").groupBy("reason").count()
    assert collect_rows(reasons) == [("after_error", 6), ("missing", 2)]


@pytest.mark.parametrize(
    "wrong", [{"grade_copies": 0}, {"on_error": "ignore"}, {"on_failure": "retry"}]
)
def test_wrong_options_are_refused(wrong):
    with pytest.raises(ValueError, match="must be"):
        LoadOptions(**wrong)


def test_merging_keeps_one_row_per_role(spark, data_dir, own_copy):
    assert collect_rows(sync.merge_enrolments(spark, data_dir, own_copy)) == [
        (1, 10, 5, datetime(2024, 1, 2), march(2)),
        (2, 10, 3, None, march(2)),
        (2, 10, 5, None, march(1)),
        (2, 20, 5, None, march(2)),
        (4, 10, 3, None, march(1)),
        (4, 10, 5, None, march(1)),
    ]


def test_a_warehouse_can_do_without_histories(spark, data_dir, tmp_path):
    for job in (sync.sync_users, sync.sync_courses, sync.merge_enrolments):
        job(spark, data_dir, str(tmp_path))
    grades = sync.upsert_current_grades(spark, data_dir, str(tmp_path))
    assert collect_rows(grades) == [
        (1, 10, 90, march(2)),
        (1, 20, 70, march(2)),
        (4, 10, 60, march(2)),
    ]
    assert Warehouse(spark, str(tmp_path)).enrolment_history.isEmpty()


def test_snapshots_that_were_applied_are_ignored(spark, data_dir, own_copy):
    assert sync.sync_all(spark, data_dir, own_copy).isEmpty()
    assert sync.sync_grades(spark, data_dir, own_copy).count() == 12
    assert Warehouse(spark, own_copy).version == 1


def test_a_load_ends_the_same_after_a_partial_one(
    spark, odd_dir, tmp_path, monkeypatch
):
    sync.sync_all(spark, odd_dir, str(tmp_path / "alone"))
    monkeypatch.setattr(histories, "APPENDS_BEFORE_CONDENSING", 1)
    sync_then_roster(spark, odd_dir, warehouse_dir=str(tmp_path / "in_steps"))
    sync.sync_all(spark, odd_dir, str(tmp_path / "in_steps"))
    alone, in_steps = (
        Warehouse(spark, str(tmp_path / name)) for name in ("alone", "in_steps")
    )
    assert alone.version == len(SNAPSHOTS)

    for table in LOADED_TABLES:
        assert_results_equal(in_steps.read(table), alone.read(table))
    assert_results_equal(
        sync_summary(spark, in_steps.location), sync_summary(spark, alone.location)
    )

    assert (
        in_steps.recent_enrolments.count()
        < alone.recent_enrolments.count()
        < alone.enrolment_history.count()
    )
    assert_results_equal(
        current_students(in_steps.recent_enrolments),
        current_students(alone.enrolment_history),
    )
    assert_results_equal(
        current_grades(in_steps.recent_grades), current_grades(alone.grade_history)
    )


def make_export_with_new_user(day, enrolled):
    """An export in which user 7 has a grade in course 10."""
    tables = make_export(day)
    tables["src_users"].append((7, "Lia", "Melo", "", "", 0, 0, march(day)))
    tables["src_grades"].append((1, 7, Decimal(40), march(day)))
    if enrolled:
        tables["src_role_assignments"].append((7, 100, 5, march(day)))
    return tables


def test_an_enrolment_of_a_later_snapshot_lets_a_grade_in_only_on_retry(
    spark, own_copy, tmp_path
):
    def stamps():
        return collect_rows(
            Warehouse(spark, own_copy)
            .grade_history.filter("user_id = 7")
            .select("updated_at")
        )

    for day in (3, 4):
        data_dir = write_tables(
            tmp_path / "data", **make_export_with_new_user(day, enrolled=day == 4)
        )
    sync_then_roster(spark, data_dir, warehouse_dir=own_copy)
    sync.sync_all(spark, data_dir, own_copy)
    assert stamps() == [(march(4),)] * 2

    for expected in ([("grades", march(3), 7, 10, None, None, 40, "recovered")], []):
        assert (
            collect_rows(
                retry_refused_rows(spark, own_copy).filter("outcome != 'unknown_user'")
            )
            == expected
        )
        assert stamps() == [(march(3),)] * 2 + [(march(4),)] * 2
    assert refused_rows(spark, own_copy, "grades").count() == 12
    assert Warehouse(spark, own_copy).read(LOAD_GRADES.recovered).count() == 1


def test_merged_enrolments_let_no_grade_into_the_history(spark, own_copy, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **make_export_with_new_user(3, enrolled=True)
    )
    for job in (sync.sync_users, sync.merge_enrolments, sync.sync_grades):
        job(spark, data_dir, own_copy)
    refused = collect_rows(
        refused_rows(spark, own_copy, "grades").select(
            "snapshot_at", *USER_COURSE_KEY, "reason"
        )
    )[6:]
    assert refused == collect_rows(
        quarantine_grades(spark, data_dir, own_copy).select(
            "snapshot_at", *USER_COURSE_KEY, "reason"
        )
    )
    assert (march(3), 7, 10, "unknown_user") in refused


def test_a_load_can_go_past_unreadable_files(spark, data_dir, tmp_path):
    for day in (1, 2):
        contents = {
            table: Source(spark, data_dir).only([march(day)]).read(table)
            for table in SOURCE_TABLES
        }
        add_snapshot(spark, str(tmp_path), contents, march(day))
    for path in tmp_path.glob("src_contexts.parquet/snapshot=20250302*/*.parquet"):
        # The file is corrupted on purpose for this test.
        path.write_bytes(b"not a Parquet file")
    warehouse = Warehouse.afresh(spark, None)
    assert collect_rows(
        sync.sync_skipping_failed_stages(Source(spark, str(tmp_path)), warehouse)
    )[4:] == [
        (march(2), "courses", "ok", 2, 2, 0, 0, 2),
        (march(2), "enrolments", "failed", 0, 0, 0, 0, 5),
        (march(2), "grades", "ok", 6, 3, 0, 3, 12),
        (march(2), "users", "ok", 3, 2, 0, 1, 3),
    ]
    ((snapshot, stage, error),) = collect_rows(failed_stages(spark, warehouse.location))
    assert (snapshot, stage) == (march(2), "enrolments")
    assert "src_contexts" in error


@pytest.mark.parametrize(
    "change", [create_warehouse, erase_deleted_users], ids=lambda job: job.__name__
)
def test_the_load_after_a_rewrite_reads_only_latest_rows(
    spark, tmp_path, monkeypatch, change
):
    def noting_files(source, enrolled, arriving):
        read.extend(enrolled.inputFiles())
        return checked_grades(source, enrolled, arriving)

    history = [(1, 1, 10, 5, None, march(1)), (2, 4, 10, 5, None, march(1))]
    grades = [(1, 4, 10, 50, march(1))]
    data_dir = write_tables(
        tmp_path / "data",
        **make_export(2),
        enrolment_history=history,
        grade_history=grades,
    )
    warehouse_dir = str(tmp_path / "warehouse")
    change(spark, data_dir, warehouse_dir)
    read, checked_grades = [], checks.checked_grades
    monkeypatch.setattr(checks, "checked_grades", noting_files)
    monkeypatch.delattr(histories, "condense")
    sync.sync_all(spark, data_dir, warehouse_dir)
    assert read
    assert all("/latest_enrolments/" in path for path in read)
    # Id 2 is not given out again, even where its row was erased.
    assert collect_rows(Warehouse(spark, warehouse_dir).enrolment_history.select("id"))[
        -3:
    ] == [(3,), (4,), (5,)]


def test_an_unannounced_snapshot_erases_nobody(spark, own_copy, tmp_path):
    for day in (1, 2):
        data_dir = write_tables(tmp_path / "data", **make_export(day))
    announce_snapshot(spark, data_dir, march(1), None)
    assert collect_rows(erase_deleted_users(spark, data_dir, own_copy)) == [
        (3, False, 0, 0)
    ]


def test_a_failed_load_shows_nothing_and_can_be_repeated(spark, own_copy, tmp_path):
    def fail(load, accepted):
        raise OSError("disk full")

    third_day = write_tables(tmp_path / "data", **make_export(3))
    failing = [*DAILY_LOAD_STAGES[:-1], replace(LOAD_GRADES, store=fail)]
    with pytest.raises(OSError, match="disk full"):
        load_snapshots(Source(spark, third_day), Warehouse(spark, own_copy), failing)
    assert Warehouse(spark, own_copy).enrolment_history.count() == 8
    assert collect_rows(failed_stages(spark, own_copy)) == [
        (march(3), "grades", "disk full")
    ]
    assert any(
        "enrolment_history" in folder
        for (folder,) in collect_rows(unused_folders(spark, own_copy))
    )

    sync.sync_all(spark, third_day, own_copy)
    assert collect_rows(Warehouse(spark, own_copy).enrolment_history.select("id")) == [
        (row,) for row in range(1, 12)
    ]


def test_an_export_without_enrolments_loads_no_grades(spark, own_copy, tmp_path):
    broken = write_tables(tmp_path / "data", **make_export(3) | {"src_users": []})
    users_before = Warehouse(spark, own_copy).folders["users"]
    statuses = dict(
        collect_rows(sync.sync_all(spark, broken, own_copy).select("stage", "status"))
    )
    assert statuses == {
        "users": "empty",
        "courses": "ok",
        "enrolments": "empty",
        "grades": "not_run",
    }
    assert Warehouse(spark, own_copy).folders["users"] == users_before
    assert Warehouse(spark, own_copy).grade_history.count() == 12


def test_creating_a_warehouse_replaces_the_one_before(spark, own_copy):
    counts = dict(
        collect_rows(
            create_warehouse(spark, warehouse_dir=own_copy).select(
                "table_name", "row_count"
            )
        )
    )
    assert counts == {
        "users": 0,
        "courses": 0,
        "roles": 3,
        "enrolment_history": 0,
        "grade_history": 0,
    }
    assert sync_summary(spark, own_copy).isEmpty()
    assert collect_rows(Warehouse(spark, own_copy).roles) == [
        (1, "", "manager", "", 1, "manager"),
        (3, "", "teacher", "", 3, "teacher"),
        (5, "", "student", "", 5, "student"),
    ]


def test_erasing_removes_a_user_from_every_table(spark, data_dir, own_copy):
    sync.upsert_current_grades(spark, data_dir, own_copy)
    assert collect_rows(erase_deleted_users(spark, data_dir, own_copy)) == [
        (3, False, 0, 0),
        (4, True, 2, 4),
    ]
    warehouse = Warehouse(spark, own_copy)
    left = {
        user
        for table, column in USER_ID_COLUMNS.items()
        for (user,) in collect_rows(warehouse.read(table).select(column))
    }
    assert left == {1, 2, 5}
    assert warehouse.grade_history.count() == 8

    erase_deleted_users(spark, data_dir, own_copy)
    assert (
        Warehouse(spark, own_copy).folders["grade_history"]
        == warehouse.folders["grade_history"]
    )


def test_the_cascade_takes_other_users_grades_too(spark, data_dir, own_copy):
    delete_enrolments_cascade(spark, data_dir, own_copy)
    warehouse = Warehouse(spark, own_copy)
    assert warehouse.enrolment_history.count() == 6
    assert collect_rows(
        warehouse.grade_history.select("user_id", "course_id").distinct()
    ) == [(1, 20)]


def test_history_blocks_a_restricted_delete(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src_users=[
            (1, "A", "A", "", "", None, 0, march(2)),
            (2, "B", "B", "", "", 1, 0, march(2)),
        ],
        users=[(user, "A", "A", "", "") for user in (1, 2, 3)],
        courses=[(10, "Ética", "E", None, 1, None, None, None, march(1))],
        enrolment_history=[(1, 2, 99, 5, None, march(1))],
    )
    decisions = delete_restricted(spark, data_dir, data_dir)
    assert collect_rows(decisions) == [
        ("user", 2, 1, "blocked"),
        ("user", 3, 0, "deleted"),
    ]
    assert collect_rows(Warehouse(spark, data_dir).users.select("id")) == [(1,), (2,)]
    assert Warehouse(spark, data_dir).courses.count() == 1
