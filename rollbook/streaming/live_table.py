"""Materialized results that are maintained incrementally by a stream.

The streams set no event-time watermark, because rows can arrive days or months late and must all be
counted. A late row can therefore update or retract earlier results. Each micro-batch writes only the
groups of rows that it affects, and readers take each group from its latest write (merge-on-read).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollbook.operators.latest import get_latest_records_salted
from rollbook.operators.search import MAX_BROADCAST_MATCHES
from rollbook.operators.skew import skew_join
from rollbook.schemas import Table
from rollbook.sources.scratch import ScratchSpace, new_scratch_path, workspace
from rollbook.sources.store import TableStore

# Compact a table after this many writes to limit read amplification.
MAX_WRITES = 16

# A row with this column set to false is a tombstone: it supersedes its group but is hidden from readers.
PRESENT_COLUMN = "_present"


def start_stream(
    writer: DataStreamWriter, location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``location``.

    The query polls for new input at ``trigger_interval``, such as ``"24 hours"``. Without an interval,
    it processes the available input and stops.
    """
    writer = writer.option("checkpointLocation", f"{location}/_checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


@dataclass(frozen=True)
class GroupedTable:
    """A merge-on-read table whose rows are upserted a whole group at a time, grouped by ``table.key``."""

    table: Table

    @property
    def _writes(self) -> Table:
        return replace(
            self.table,
            columns={
                **self.table.columns,
                "_write": "bigint",
                PRESENT_COLUMN: "boolean",
            },
        )

    def read(
        self,
        store: TableStore,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows. If ``prefilter`` keeps a row, it must also keep all later writes of its group."""
        writes_df = prefilter(store.read(self._writes))
        if len(store.folders.get(self.table.name, [])) > 1:
            writes_df = get_latest_records_salted(writes_df, self.table.key, "_write")
        return writes_df.filter(PRESENT_COLUMN).select(*self.table.columns)

    def replace_groups(self, store: TableStore, changes_df: DataFrame) -> None:
        """Upsert the groups in ``changes_df``, which must include ``PRESENT_COLUMN``."""
        write_version = lit(store.version + 1)
        store.append(self._writes, changes_df.withColumn("_write", write_version))
        if len(store.folders[self.table.name]) > MAX_WRITES:
            store.replace(
                self._writes,
                self.read(store).withColumns(
                    {"_write": write_version, PRESENT_COLUMN: lit(True)}
                ),
            )


@dataclass(frozen=True)
class LiveTable:
    """A result table upserted directly from a streaming aggregation whose output includes ``PRESENT_COLUMN``."""

    result: Table

    def start(
        self, stream_df: DataFrame, location: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that maintains the result at ``location``."""
        # Use this session for the tables, because a micro-batch's session may have adaptive query execution disabled.
        spark = stream_df.sparkSession
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            partial(self._apply, spark, location)
        )
        return start_stream(writer, location, trigger_interval)

    def catch_up(self, stream_df: DataFrame, location: str | None) -> DataFrame:
        """Process all available input and return the result."""
        location = location or new_scratch_path(
            stream_df.sparkSession, self.result.name
        )
        self.start(stream_df, location).awaitTermination()
        return self.read(stream_df.sparkSession, location)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the result as of the last committed micro-batch."""
        return GroupedTable(self.result).read(TableStore(spark, location))

    def _apply(
        self, spark: SparkSession, location: str, batch_df: DataFrame, batch_id: int
    ) -> None:
        store = TableStore(spark, location)
        if batch_id == store.progress.get("batch_id"):
            # This batch was committed before the stream stopped. Replay it only to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with workspace(spark) as scratch:
            changes_df = self.changes(store, batch_df, scratch)
            if changes_df is None:
                return
            GroupedTable(self.result).replace_groups(store, changes_df)
        store.progress["batch_id"] = batch_id
        store.publish()

    def changes(
        self, store: TableStore, batch_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame | None:
        """Return the rows to upsert for a micro-batch, including ``PRESENT_COLUMN``, or None to skip it."""
        return batch_df


@dataclass(frozen=True)
class DerivedTable(LiveTable):
    """A result table that recomputes the groups affected by each micro-batch from a Parquet fact table.

    Attributes:
        facts: The table that stores the stream's rows, with each file sorted by the table's key.
        derive: Computes the result rows for a set of groups from all facts of those groups.
        repeats_facts: Whether later batches may redeliver a fact, in which case the duplicate is dropped.
    """

    facts: Table
    derive: Callable[[DataFrame], DataFrame]
    repeats_facts: bool = False

    def changes(
        self, store: TableStore, batch_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame | None:
        """Append a micro-batch to the fact table and recompute the affected groups."""
        if self.repeats_facts and store.version:
            batch_df = scratch.keep(batch_df)
            if batch_df.isEmpty():
                return None
            existing_df = filter_by_keys(
                store.read(self.facts), batch_df, self.facts.key
            )
            batch_df = batch_df.join(existing_df, list(self.facts.key), "left_anti")
        new_facts_df = store.append(
            self.facts, batch_df.sortWithinPartitions(*self.facts.key)
        )
        if not store.version:
            return self.derive(new_facts_df).withColumn(PRESENT_COLUMN, lit(True))

        groups_df, facts_df = self.affected(store, new_facts_df, scratch)
        # Also write a tombstone for every affected group, in case it no longer has any rows.
        tombstones_df = groups_df.withColumn(PRESENT_COLUMN, lit(False))
        return (
            self.derive(facts_df)
            .withColumn(PRESENT_COLUMN, lit(True))
            .unionByName(tombstones_df, allowMissingColumns=True)
        )

    def affected(
        self, store: TableStore, new_facts_df: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the groups that the new facts may change, and all facts needed to recompute them."""
        key = self.result.key
        return new_facts_df.select(*key).distinct(), filter_by_keys(
            store.read(self.facts), new_facts_df, key
        )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on ``keys``. ``keys_df`` is evaluated several times.

    A key column with few distinct values in ``keys_df``, such as dates or the users in a small late batch,
    is also pushed down as a scan filter. This skips most of the data in files sorted by that column.
    """
    for col_name in keys:
        values = (
            keys_df.select(col_name)
            .distinct()
            .limit(MAX_BROADCAST_MATCHES + 1)
            .toArrow()[col_name]
        )
        if len(values) <= MAX_BROADCAST_MATCHES:
            df = df.filter(col(col_name).isin(values.drop_null().to_pylist()))
    return skew_join(df, keys_df.select(*keys).distinct(), keys, "left_semi").select(
        *df.columns
    )
