"""Append to and rewrite history tables, and maintain latest-row tables for fast current-state queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.functions.times import load_timestamp, utc_date
from rollbook.operators.latest import get_latest_records_salted
from rollbook.operators.merge import build_history_rows
from rollbook.schemas import LATEST_ROW_TABLES, USER_COURSE_KEY, Table
from rollbook.session import run_concurrently
from rollbook.sources.scratch import workspace
from rollbook.sources.warehouse import Warehouse

# Refresh a history's latest-row table once the number of appends since the last refresh exceeds this.
APPENDS_BEFORE_CONDENSING = 7


def last_id(warehouse: Warehouse, history: Table) -> int:
    """Return the highest id assigned in a history table, or 0. Scans the table only if none is recorded yet."""
    recorded_id = warehouse.progress.get(f"{history.name}.last_id")
    if recorded_id is not None:
        return recorded_id
    return warehouse.read(history).agg(F.max("id")).first()[0] or 0


def record_last_id(warehouse: Warehouse, history: Table, max_id: int) -> None:
    """Record the highest assigned id so that it is never reused, even if its row is deleted."""
    warehouse.progress[f"{history.name}.last_id"] = max_id


def append_history(
    warehouse: Warehouse, history: Table, df: DataFrame, copies: int = 1
) -> None:
    """Append each row ``copies`` times, assigning new ids.

    Rows are numbered and written in timestamp, course and user order. This makes ids independent of how
    snapshots are batched into loads, and lets queries that filter on a few courses skip most row groups.
    """
    leading_columns = ["updated_at", "course_id", "user_id"]
    order_by = [
        *leading_columns,
        *(name for name in history.columns if name not in ("id", *leading_columns)),
    ]
    previous_max_id = last_id(warehouse, history)
    with workspace(warehouse.spark) as scratch:
        with_ids = build_history_rows(
            df.select(*order_by), order_by, previous_max_id, copies, scratch.keep
        )
        appended = warehouse.append(history, with_ids)
    warehouse.progress.setdefault(
        f"{history.name}.first_loaded_id", previous_max_id + 1
    )
    record_last_id(warehouse, history, previous_max_id + appended.count())
    if len(warehouse.uncondensed_folders(history)) > APPENDS_BEFORE_CONDENSING:
        condense(warehouse, history)


def read_history_as_of(
    warehouse: Warehouse, history: Table, snapshot: datetime
) -> DataFrame:
    """Read a history table, excluding rows from later snapshots. Migrated rows are included regardless of timestamp."""
    first_loaded_id = warehouse.progress.get(f"{history.name}.first_loaded_id")
    df = warehouse.read(history)
    if first_loaded_id is None:
        return df
    return df.filter(
        (col("id") < first_loaded_id) | (col("updated_at") <= load_timestamp(snapshot))
    )


def condense(warehouse: Warehouse, history: Table) -> None:
    """Incrementally refresh a history's latest-row table from its previous contents and the rows appended since."""
    warehouse.keep_latest_rows(
        history,
        get_latest_records_salted(
            warehouse.recent(history), USER_COURSE_KEY, "updated_at"
        ),
    )


def bootstrap_latest_rows(
    warehouse: Warehouse, histories: Iterable[Table] = LATEST_ROW_TABLES
) -> None:
    """Build any missing latest-row tables so that later loads avoid a full history scan."""
    uninitialized = [
        history
        for history in histories
        if not warehouse.has(LATEST_ROW_TABLES[history])
    ]
    run_concurrently(
        warehouse.spark,
        *(partial(condense, warehouse, history) for history in uninitialized),
    )


def write_tables(warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite tables. History tables are sorted by day, course and user, and their latest-row tables are rebuilt."""

    def write_table(table: Table, df: DataFrame) -> None:
        if table in LATEST_ROW_TABLES:
            warehouse.replace(
                table, df.orderBy(utc_date("updated_at"), "course_id", "user_id", "id")
            )
            condense(warehouse, table)
        else:
            warehouse.replace(table, df)

    run_concurrently(
        warehouse.spark,
        *(partial(write_table, table, df) for table, df in dfs_by_table.items()),
    )


def retain_rows(warehouse: Warehouse, remaining: Mapping[Table, DataFrame]) -> None:
    """Overwrite each table with its remaining rows. The ids of deleted history rows are never reused."""
    for history in remaining.keys() & LATEST_ROW_TABLES.keys():
        record_last_id(warehouse, history, last_id(warehouse, history))
    write_tables(warehouse, remaining)
