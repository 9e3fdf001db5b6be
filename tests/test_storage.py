"""Tests for versioned tables, result outputs and intermediate files."""

from __future__ import annotations

import json
import shutil
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rollbook.plans.load.histories import condense
from rollbook.schemas import GRADE_HISTORY, SRC_GRADES, Table
from rollbook.session import run_concurrently
from rollbook.sources.filesystem import list_names
from rollbook.sources.json import write_json
from rollbook.sources.notices import announce_snapshot, enable_notices
from rollbook.sources.parquet import get_table_file_name, read_table, write_result
from rollbook.sources.scratch import get_shared_folder, workspace
from rollbook.sources.snapshots import Source, write_by_snapshot
from rollbook.sources.store import ConcurrentWriteError, TableStore
from rollbook.sources.warehouse import Warehouse
from tests.odd_tables import SNAPSHOTS
from tests.support import (
    assert_results_equal,
    get_physical_plan,
    collect_rows,
    write_tables,
)

LEFT = Table("left", {"id": "bigint"})
RIGHT = Table("right", {"id": "bigint"})


def test_changes_become_visible_atomically_on_publish(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.replace_together({LEFT: spark.range(2), RIGHT: spark.range(3)})
    writer.append(LEFT, spark.range(5))
    assert TableStore(spark, str(tmp_path)).read(LEFT).isEmpty()

    writer.publish()
    reader = TableStore(spark, str(tmp_path))
    assert (reader.read(LEFT).count(), reader.read(RIGHT).count()) == (7, 3)


def test_reader_is_isolated_from_later_versions(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.replace(LEFT, spark.range(3))
    writer.publish()
    reader = TableStore(spark, str(tmp_path))

    writer.replace(LEFT, writer.read(LEFT).filter("id > 1"))
    writer.publish()
    assert (reader.read(LEFT).count(), writer.read(LEFT).count()) == (3, 1)
    assert writer.unused_folders() == [
        reader.path_of(folder) for folder in reader.folders["left"]
    ]


def test_table_store_is_relocatable(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path / "first"))
    writer.replace(LEFT, spark.range(3))
    writer.publish()
    copied_store = TableStore(
        spark, str(shutil.copytree(tmp_path / "first", tmp_path / "second"))
    )
    assert all("/second/" in path for path in copied_store.read(LEFT).inputFiles())
    assert copied_store.unused_folders() == []


def test_concurrent_publish_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.progress["by"] = "first"
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
    assert TableStore(spark, str(tmp_path)).progress == {"by": "first"}


def test_replacing_history_invalidates_its_latest_rows(spark, odd_dir):
    warehouse = Warehouse.for_update(spark, odd_dir, None)
    condense(warehouse, GRADE_HISTORY)
    warehouse.replace(GRADE_HISTORY, warehouse.grade_history.filter("user_id = 1"))
    assert_results_equal(warehouse.recent_grades, warehouse.grade_history)


def test_export_is_updated_from_its_own_tables(spark, odd_dir, empty_dir):
    assert not Warehouse.for_update(spark, empty_dir, odd_dir).users.isEmpty()


def test_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Warehouse(spark, str(tmp_path / "mistyped")).users.count()


def test_write_result_does_not_overwrite_existing_output(spark, tmp_path):
    original_df = write_result(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_result(spark.range(5), str(tmp_path), "numbers")
    assert original_df.count() == 3


def test_workspace_uses_shared_folder_and_is_cleaned_up_on_exit(spark):
    with workspace(spark) as scratch:
        materialized_df, metrics = scratch.keep_and_measure(
            spark.range(4), total=F.sum("id")
        )
        assert (materialized_df.count(), metrics) == (4, {"total": 6})
        assert scratch.folder.startswith(get_shared_folder(spark))
        assert list_names(spark, scratch.folder)
    assert not list_names(spark, scratch.folder)


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(mock_spark)


def test_snapshot_partitions_are_pruned(spark, odd_dir, tmp_path):
    write_by_snapshot(
        read_table(spark, odd_dir, SRC_GRADES),
        str(tmp_path),
        get_table_file_name(SRC_GRADES),
    )
    flat_source = Source(spark, odd_dir)
    partitioned_source = Source(spark, str(tmp_path))
    assert len(list(tmp_path.glob("*/snapshot=*"))) == len(SNAPSHOTS)
    assert (
        partitioned_source.since(SNAPSHOTS[0]).snapshots([SRC_GRADES]) == SNAPSHOTS[1:]
    )

    second_snapshot_df = partitioned_source.only(SNAPSHOTS[1:2]).read(SRC_GRADES)
    assert_results_equal(
        second_snapshot_df, flat_source.only(SNAPSHOTS[1:2]).read(SRC_GRADES)
    )
    assert "PartitionFilters: []" not in get_physical_plan(second_snapshot_df)


def test_unannounced_snapshots_are_ignored_when_notices_are_enabled(spark, tmp_path):
    source = Source(
        spark,
        write_tables(
            tmp_path, src_grades=[(1, 1, None, snapshot) for snapshot in SNAPSHOTS]
        ),
    )
    assert source.snapshots() == SNAPSHOTS
    enable_notices(spark, source.data_dir)
    assert source.snapshots() == []
    announce_snapshot(spark, source.data_dir, SNAPSHOTS[1], None)
    assert source.snapshots() == SNAPSHOTS[1:2]


def test_write_json_serializes_decimals_as_strings_and_keeps_nulls(spark, tmp_path):
    columns = {
        "name": lit('"é"\\\n🌱'),
        "grade": lit(Decimal("7.50")),
        "note": lit(None).cast("string"),
    }
    write_json(spark.range(1).withColumns(columns), str(tmp_path / "out"))
    (line,) = "".join(
        path.read_text(encoding="utf-8")
        for path in Path(tmp_path, "out").glob("*.json")
    ).splitlines()
    assert list(json.loads(line).items()) == [
        ("id", 0),
        ("name", '"é"\\\n🌱'),
        ("grade", "7.50"),
        ("note", None),
    ]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, spark.range(3).count, lambda: collect_rows(spark.range(1))
    ) == [3, [(0,)]]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
