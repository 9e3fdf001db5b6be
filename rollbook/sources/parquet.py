"""Plain Parquet tables, always read with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.schemas import WAREHOUSE_TABLES, Table
from rollbook.sources.filesystem import exists
from rollbook.sources.scratch import materialize, new_scratch_path


def get_table_file_name(table: Table) -> str:
    """Return the name of a table's file or subdirectory within a data directory."""
    return (
        f"wh_{table.name}.parquet"
        if table in WAREHOUSE_TABLES
        else f"{table.name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory, including any discovered partition columns."""
    return spark.read.schema(table.ddl).parquet(
        f"{data_dir}/{get_table_file_name(table)}"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from a data directory as a file stream."""
    return stream_files(
        spark, [f"{data_dir}/{get_table_file_name(table)}"], table, files_per_batch
    )


def stream_files(
    spark: SparkSession,
    paths: Sequence[str],
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files and directories on one file system as a stream. Paths may be added when the stream restarts."""
    for path in paths:
        if not exists(spark, path):
            raise FileNotFoundError(path)
    # By default Spark ignores files that are over a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts only one directory or glob pattern, so combine the paths into a glob.
    parent_dir = commonprefix(paths).rpartition("/")[0] + "/"
    return reader.parquet(
        parent_dir
        + "{"
        + ",".join(path.removeprefix(parent_dir) for path in paths)
        + "}"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that the optimizer knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def resolve_result_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return a result's output path: under ``out_dir`` if given, otherwise a new scratch path."""
    return f"{out_dir}/{name}" if out_dir else new_scratch_path(spark, name)


def write_result(
    df: DataFrame, out_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a job's result, then read it back and return it. Existing output is never overwritten."""
    spark = df.sparkSession
    output_path = resolve_result_folder(spark, out_dir, name)
    if partition_by is None:
        return materialize(df, output_path)
    # Rebalance so that a small partition gets one file and a large one is split across many tasks.
    df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
        output_path
    )
    return spark.read.schema(df.schema).parquet(output_path).select(*df.columns)
