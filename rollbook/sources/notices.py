"""Snapshot completion markers (notices).

Completeness cannot be inferred from the data: a table may be missing from a snapshot, and some rows
arrive after those of newer snapshots. The exporter therefore writes a notice after each snapshot, a
one-line JSON file that can be produced without Spark. Its ``follows`` field identifies the previous
snapshot, so that gaps can be detected.
"""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from rollbook.functions.times import from_micros
from rollbook.sources import filesystem

NOTICES_FOLDER = "snapshot_notices"
NOTICE_SCHEMA = "snapshot_at timestamp, follows timestamp"


def enable_notices(spark: SparkSession, data_dir: str) -> None:
    """Create the notices directory. From then on, snapshots without a notice are ignored."""
    filesystem.make_folder(spark, f"{data_dir}/{NOTICES_FOLDER}")


def notices_enabled(spark: SparkSession, data_dir: str) -> bool:
    """Return whether completion notices are enabled for a data directory."""
    return filesystem.exists(spark, f"{data_dir}/{NOTICES_FOLDER}")


def announce_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot_at: datetime,
    previous_snapshot_at: datetime | None,
) -> None:
    """Write the notice that marks a snapshot as complete. This is idempotent."""
    notice = {
        "snapshot_at": snapshot_at.isoformat(),
        "follows": previous_snapshot_at.isoformat() if previous_snapshot_at else None,
    }
    file_name = f"{snapshot_at.astimezone(UTC):%Y%m%dT%H%M%S.%f}.json"
    with suppress(FileExistsError):
        filesystem.create_text_atomically(
            spark, f"{data_dir}/{NOTICES_FOLDER}/{file_name}", json.dumps(notice)
        )


def list_announced_snapshots(spark: SparkSession, data_dir: str) -> list[datetime]:
    """Return the timestamps of the snapshots that have a notice, oldest first."""
    if not any(
        name.endswith(".json")
        for name in filesystem.list_names(spark, f"{data_dir}/{NOTICES_FOLDER}")
    ):
        return []
    notices_df = spark.read.json(
        f"{data_dir}/{NOTICES_FOLDER}/*.json", NOTICE_SCHEMA, mode="FAILFAST"
    )
    return sorted(
        from_micros(micros)
        for (micros,) in notices_df.select(unix_micros("snapshot_at")).collect()
    )


def stream_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data directory's notices as a stream. Works even if none have been written yet."""
    return spark.readStream.json(
        f"{data_dir}/{NOTICES_FOLDER}/*.json", NOTICE_SCHEMA, mode="FAILFAST"
    )
