"""Versioned Parquet tables with atomic multi-table commits.

Rows are always written to new directories. A numbered JSON manifest under ``_versions`` lists the
directories of each table, and creating the next manifest commits all changes atomically. A job that
stops before committing leaves orphan directories that readers ignore. Only one writer may run at a time.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Mapping
from functools import partial
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.schemas import Table
from rollbook.session import run_concurrently
from rollbook.sources import filesystem
from rollbook.sources.parquet import create_local_df, stream_files


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed a version since this job opened the store."""


class TableStore:
    """The latest committed version at a location, plus the changes made through this instance.

    Attributes:
        version: The version that was opened or last committed; 0 if there is none.
        folders: The Parquet directories of each table, oldest first. Paths written by this store are
            relative to the location, so that it can be moved; paths inherited from elsewhere are absolute.
        progress: Metadata that is committed with the data, such as the last snapshot applied.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.folders: dict[str, list[str]] = {}
        self.progress: dict[str, Any] = {}
        file_names = filesystem.list_names(spark, f"{self.location}/_versions")
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._version_file(self.version))
            )
            self.folders = manifest["folders"]
            self.progress = manifest["progress"]

    def frozen(self) -> Self:
        """Return a point-in-time copy that is unaffected by later changes through this instance."""
        store_copy = copy.copy(self)
        store_copy.folders, store_copy.progress = dict(self.folders), dict(
            self.progress
        )
        return store_copy

    def path_of(self, folder: str) -> str:
        """Resolve an entry of ``folders`` to its full path."""
        return f"{self.location}/{folder}" if folder.startswith("tables/") else folder

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.folders

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. Later changes do not affect the result."""
        return self._read(table, self.folders.get(table.name, []))

    def appended_since(self, baseline: TableStore, table: Table) -> DataFrame:
        """Read the rows added since ``baseline``, assuming the table has only been appended to."""
        return self._read(
            table, self.folders[table.name][len(baseline.folders[table.name]) :]
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's current directories. When resumed on a later version, it reads the new ones."""
        paths = [self.path_of(folder) for folder in self.folders.get(table.name, [])]
        if not paths:
            raise FileNotFoundError(
                f"Nothing has been written to {table.name} at {self.location} yet."
            )
        return stream_files(self.spark, paths, table, files_per_batch)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current rows."""
        self.folders[table.name] = [self._write(table, df)]

    def replace_together(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, df) for table, df in table_dfs.items()),
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing files, and return the new rows as read back from storage."""
        folder = self._write(table, df)
        self.folders[table.name] = [*self.folders.get(table.name, []), folder]
        return self._read(table, [folder])

    def publish(self) -> None:
        """Commit all pending changes atomically."""
        manifest_json = json.dumps(
            {"folders": self.folders, "progress": self.progress},
            indent=1,
            sort_keys=True,
        )
        try:
            filesystem.create_text_atomically(
                self.spark, self._version_file(self.version + 1), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed while this job ran; run it again."
            ) from error
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List the orphan directories left by older versions and interrupted jobs.

        They are listed rather than deleted, because only the operator knows when no job is still
        reading or writing them.
        """
        referenced_folders = {
            folder for folders in self.folders.values() for folder in folders
        }
        all_folders = (
            f"tables/{table}/{name}"
            for table in filesystem.list_names(self.spark, f"{self.location}/tables")
            for name in filesystem.list_names(
                self.spark, f"{self.location}/tables/{table}"
            )
        )
        return [
            self.path_of(folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(
            *map(self.path_of, folders), recursiveFileLookup=True
        )

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"tables/{table.name}/{self.version + 1:08d}-{uuid4().hex}"
        typed_cols = [
            col(name).cast(sql_type) for name, sql_type in table.columns.items()
        ]
        writer = df.select(*typed_cols).write.option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        for name in table.looked_up_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", True)
        writer.parquet(self.path_of(folder))
        return folder

    def _version_file(self, version: int) -> str:
        return f"{self.location}/_versions/{version:08d}.json"
