"""JSON I/O in the format that report clients expect: one flat object per row, with decimals as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import DecimalType


def cast_decimals_to_string(df: DataFrame) -> DataFrame:
    """Cast decimal columns to strings, so that clients see ``"7.50"`` rather than ``7.5``."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("string") for name in decimal_columns})


def write_json(
    df: DataFrame, path: str, partition_by: str | None = None, keep_nulls: bool = True
) -> None:
    """Write a DataFrame as UTF-8 JSON Lines, with fields in column order."""
    df = cast_decimals_to_string(df)
    if partition_by is None:
        writer = df.write
    else:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.json(path, encoding="UTF-8", ignoreNullFields=not keep_nulls)


def read_json_records(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read JSON Lines into the columns declared by ``ddl``, plus the raw JSON text as ``record``."""
    lines_df = spark.read.text(path)
    parsed = from_json("value", ddl, {"mode": "FAILFAST"})
    return lines_df.select(
        parsed.alias("members"), col("value").alias("record")
    ).select("members.*", "record")
