"""Scratch storage for intermediate results, kept in a shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.sources.filesystem import get_fs_and_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/rollbook/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Like a checkpoint, this truncates the lineage. It also allows column pruning downstream and gives
    the optimizer accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class ScratchSpace:
    """A temporary directory for a job's intermediate results."""

    folder: str

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame. The result is valid until the workspace closes."""
        return materialize(rows, f"{self.folder}/{uuid4().hex}")

    def keep_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a DataFrame and collect aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def workspace(spark: SparkSession, within: str | None = None) -> Iterator[ScratchSpace]:
    """Create a scratch space, by default in the shared directory, and delete it on exit."""
    folder = (
        f"{within}/_work-{uuid4().hex}" if within else new_scratch_path(spark, "work")
    )
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield ScratchSpace(folder)
    finally:
        fs.delete(hadoop_path, True)
