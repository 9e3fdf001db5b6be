"""Helpers for writing small test datasets and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rollbook.schemas import LOADED_TABLES, REPORT_REQUESTS, SOURCE_TABLES, Table
from rollbook.sources.parquet import get_table_file_name

INPUT_TABLES = (*SOURCE_TABLES, *LOADED_TABLES, REPORT_REQUESTS)

ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,5)": pa.decimal128(10, 5),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def march(day: int, seconds: float = 0) -> datetime:
    """Return the UTC timestamp ``seconds`` after midnight on the given day of March 2025."""
    return datetime(2025, 3, day, tzinfo=UTC) + timedelta(seconds=seconds)


def add_file(
    data_dir: Path | str, table: Table, rows: Iterable[Sequence[object]]
) -> Path:
    """Append rows to a table in ``data_dir`` as a new Parquet file and return its path."""
    schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()]
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path = Path(data_dir, get_table_file_name(table), f"{uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return path


def write_tables(
    data_dir: Path | str, **rows_by_table: Iterable[Sequence[object]]
) -> str:
    """Append rows, keyed by table name, to the tables in ``data_dir``. Omitted tables get an empty file."""
    for table in INPUT_TABLES:
        add_file(data_dir, table, rows_by_table.pop(table.name, []))
    if rows_by_table:
        raise ValueError(f"Unknown tables: {list(rows_by_table)}")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, get_table_file_name(table))
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}', hive_partitioning = false)"
            )
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""

    def sort_key(value: object) -> tuple:
        return (
            ()
            if value is None
            else (round(value, 6) if isinstance(value, float) else value,)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with timezone-aware timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_integer(column_type) or pa.types.is_decimal(column_type):
        return f"number with {getattr(column_type, 'scale', 0)} decimals"
    if pa.types.is_timestamp(column_type):
        return "instant" if column_type.tz else "wall time"
    return str(column_type)


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, including duplicates. Row order is ignored and doubles use a tolerance.

    DuckDB has its own numeric type promotion rules, so integer width and decimal precision are ignored for Arrow tables.
    """
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes, f"{actual.dtypes} != {expected.dtypes}"
        expected = expected.toArrow()
    actual_table = actual.toArrow()
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual_table, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows = collect_rows(actual_table)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        approx_row = tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return its scan's row count after data skipping. The plan must have no joins or shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
