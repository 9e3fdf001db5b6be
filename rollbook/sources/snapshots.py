"""Read and write the platform's daily exports: seven tables versioned by ``snapshot_at``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, translate, unix_micros

from rollbook.functions.times import from_micros, load_timestamp, to_utc_ntz
from rollbook.schemas import SOURCE_TABLES, Table
from rollbook.session import run_concurrently
from rollbook.sources.filesystem import list_names, rename_if_absent
from rollbook.sources.notices import list_announced_snapshots, notices_enabled
from rollbook.sources.parquet import get_table_file_name, read_table, write_result
from rollbook.sources.scratch import workspace

# The partition column of tables that are partitioned by snapshot.
SNAPSHOT_PARTITION_COLUMN = "snapshot"


def format_snapshot_partition(timestamp: Column | str) -> Column:
    """Format a timestamp as a partition value, such as ``20250315T062530``. Values sort chronologically."""
    return translate(to_utc_ntz(timestamp).cast("string"), " -:", "T")


def write_by_snapshot(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write rows with one partition per ``snapshot_at``, then read them back."""
    output_df = df.withColumn(
        SNAPSHOT_PARTITION_COLUMN, format_snapshot_partition("snapshot_at")
    )
    return write_result(
        output_df, out_dir, name, partition_by=SNAPSHOT_PARTITION_COLUMN
    ).drop(SNAPSHOT_PARTITION_COLUMN)


def add_snapshot(
    spark: SparkSession,
    data_dir: str,
    table_dfs: Mapping[Table, DataFrame],
    snapshot: datetime,
) -> None:
    """Stage a snapshot of each source table, and move the partitions into place once all are written.

    A partition left by an earlier attempt is kept, so retries do not create duplicates.
    """
    snapshot_at = load_timestamp(snapshot)
    (partition_value,) = (
        spark.range(1).select(format_snapshot_partition(snapshot_at)).first()
    )
    with workspace(spark, within=data_dir) as scratch:
        writers = {
            table: df.withColumn("snapshot_at", snapshot_at).write
            for table, df in table_dfs.items()
        }
        run_concurrently(
            spark,
            *(
                partial(writer.parquet, f"{scratch.folder}/{table.name}")
                for table, writer in writers.items()
            ),
        )
        for table in table_dfs:
            partition_dir = f"{data_dir}/{get_table_file_name(table)}/{SNAPSHOT_PARTITION_COLUMN}={partition_value}"
            rename_if_absent(spark, f"{scratch.folder}/{table.name}", partition_dir)


@dataclass(frozen=True)
class Source:
    """A reader for the source tables in a directory, optionally filtered by snapshot.

    Attributes:
        after: If set, only later snapshots are read.
        among: If set, only these snapshots are read.
    """

    spark: SparkSession
    data_dir: str
    after: datetime | None = None
    among: tuple[datetime, ...] | None = None

    def since(self, snapshot: datetime | None) -> Source:
        """Return a copy that reads only snapshots strictly after ``snapshot``."""
        return replace(self, after=snapshot)

    def only(self, snapshots: Iterable[datetime]) -> Source:
        """Return a copy that reads only the given snapshots."""
        return replace(self, among=tuple(snapshots))

    def newest(self, table: Table) -> Source:
        """Return a copy that reads only the latest snapshot with rows in ``table``, or none if it is empty."""
        return self.only(self.snapshots([table])[-1:])

    @property
    def is_empty(self) -> bool:
        """Whether the snapshot selection is explicitly empty."""
        return self.among == ()

    def read(self, table: Table) -> DataFrame:
        """Read the selected snapshots of a table, with partition pruning if it is partitioned by snapshot."""
        df = read_table(self.spark, self.data_dir, table)
        is_partitioned = SNAPSHOT_PARTITION_COLUMN in df.columns
        filter_col = col(SNAPSHOT_PARTITION_COLUMN if is_partitioned else "snapshot_at")

        def to_filter_value(snapshot: datetime) -> Column:
            return (
                format_snapshot_partition(load_timestamp(snapshot))
                if is_partitioned
                else load_timestamp(snapshot)
            )

        if self.after is not None:
            df = df.filter(filter_col > to_filter_value(self.after))
        if self.among is not None:
            df = df.filter(
                filter_col.isin([to_filter_value(snapshot) for snapshot in self.among])
            )
        return df.select(*table.columns)

    def snapshots(self, tables: Iterable[Table] = SOURCE_TABLES) -> list[datetime]:
        """List the distinct snapshots in any of the tables, oldest first, with one value per export.

        If the exporter writes completion notices, a snapshot without one is incomplete and is excluded.
        """
        return self._announced(self._scan_stamps(tables))

    def exports(self, tables: Iterable[Table]) -> list[datetime]:
        """Like ``snapshots``, but discover partitions by directory name, even if they are empty or unreadable."""
        snapshots, unpartitioned_tables = set(), []
        for table in tables:
            name_parts = (
                name.partition("=")
                for name in list_names(
                    self.spark, f"{self.data_dir}/{get_table_file_name(table)}"
                )
            )
            partitions = {
                datetime.fromisoformat(f"{value}Z")
                for key, _, value in name_parts
                if key == SNAPSHOT_PARTITION_COLUMN
            }
            snapshots.update(filter(self._is_chosen, partitions))
            if not partitions:
                unpartitioned_tables.append(table)
        return self._announced(
            snapshots | self._scan_stamps(unpartitioned_tables)
            if unpartitioned_tables
            else snapshots
        )

    def _is_chosen(self, snapshot: datetime) -> bool:
        return (self.after is None or snapshot > self.after) and (
            self.among is None or snapshot in self.among
        )

    def _scan_stamps(self, tables: Iterable[Table]) -> set[datetime]:
        timestamps_df = reduce(
            DataFrame.union,
            (self.read(table).select("snapshot_at") for table in tables),
        )
        return {
            from_micros(micros)
            for (micros,) in timestamps_df.distinct()
            .select(unix_micros("snapshot_at"))
            .collect()
        }

    def _announced(self, snapshots: set[datetime]) -> list[datetime]:
        if notices_enabled(self.spark, self.data_dir):
            return sorted(
                snapshots.intersection(
                    list_announced_snapshots(self.spark, self.data_dir)
                )
            )
        return sorted(snapshots)
