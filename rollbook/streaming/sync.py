"""Incremental load that applies each snapshot exactly once, as soon as it is complete.

The load streams the exporter's completion notices. If a notice arrives out of order, its snapshot is
deferred until the preceding snapshot has been applied.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.times import from_micros
from rollbook.plans.load.lifecycle import sync_summary
from rollbook.plans.load.run import (
    DEFAULT_OPTIONS,
    LoadOptions,
    get_min_watermark,
    load_snapshots,
)
from rollbook.plans.load.stages import DAILY_LOAD_STAGES
from rollbook.sources.notices import stream_notices
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.live_table import start_stream


def list_ready_snapshots(
    predecessors: Mapping[datetime, datetime | None], applied: datetime | None
) -> list[datetime]:
    """List the announced snapshots after ``applied`` in order, stopping at the first missing predecessor."""
    ready_snapshots = []
    for snapshot in sorted(predecessors):
        if applied and snapshot <= applied:
            continue
        if predecessors[snapshot] and (
            applied is None or predecessors[snapshot] > applied
        ):
            break
        ready_snapshots.append(snapshot)
        applied = snapshot
    return ready_snapshots


def start_sync(
    notices: DataFrame,
    data_dir: str,
    warehouse_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that loads snapshots from ``data_dir`` as their notices arrive.

    The warehouse commits its watermark atomically with the data, so replaying a micro-batch after a
    crash is idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = notices.sparkSession
        # In complete mode, the batch holds all notices so far: one row per export.
        rows = batch_df.select(
            unix_micros("snapshot_at"), unix_micros("follows")
        ).collect()
        predecessors = {
            from_micros(micros): (
                None if prev_micros is None else from_micros(prev_micros)
            )
            for micros, prev_micros in rows
        }
        warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
        ready_snapshots = list_ready_snapshots(
            predecessors, get_min_watermark(warehouse, DAILY_LOAD_STAGES)
        )
        load_snapshots(
            Source(spark, data_dir).only(ready_snapshots),
            warehouse,
            DAILY_LOAD_STAGES,
            options,
        )

    announced_df = notices.groupBy("snapshot_at").agg(F.max("follows").alias("follows"))
    return start_stream(
        announced_df.writeStream.outputMode("complete").foreachBatch(process_batch),
        warehouse_dir,
        every,
    )


def sync_announced(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    notices: DataFrame | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> DataFrame:
    """Load the snapshots announced so far and return the warehouse's load summary.

    ``notices`` defaults to the notice stream of ``data_dir``. If ``every`` is set to a trigger interval,
    such as ``"24 hours"``, the job keeps running and loads new snapshots at that interval.
    """
    if notices is None:
        notices = stream_notices(spark, data_dir)
    warehouse = Warehouse.for_update(spark, data_dir, warehouse_dir)
    if not warehouse.version:
        warehouse.publish()
    start_sync(notices, data_dir, warehouse.location, options, every).awaitTermination()
    return sync_summary(spark, warehouse.location)
