"""Load orchestration: find pending snapshots, run the stages, record their outcomes and publish."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from rollbook.functions.times import from_micros
from rollbook.operators.constraints import VIOLATION_COLUMNS, quarantine_rows
from rollbook.plans.load.histories import bootstrap_latest_rows
from rollbook.schemas import Table
from rollbook.session import run_concurrently
from rollbook.sources.parquet import create_local_df
from rollbook.sources.scratch import ScratchSpace, workspace
from rollbook.sources.snapshots import Source
from rollbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_SUMMARY = Table(
    "load_summary",
    {
        "snapshot_at": "timestamp",
        "stage": "string",
        "status": "string",
        "extracted": "bigint",
        "loaded": "bigint",
        "skipped": "bigint",
        "rejected": "bigint",
    },
    key=("snapshot_at", "stage"),
)
FAILED_STAGES = Table(
    "failed_stages", {"snapshot_at": "timestamp", "stage": "string", "error": "string"}
)

# Exceptions raised when a table read or write fails.
_STAGE_ERRORS = (OSError, PySparkException, Py4JJavaError)


class StageOutcome(NamedTuple):
    """A stage's status and row counts for one snapshot. ``status`` is ``ok``, ``empty``, ``not_run`` or ``failed``."""

    status: str
    extracted: int = 0
    loaded: int = 0
    skipped: int = 0
    rejected: int = 0


@dataclass(frozen=True)
class LoadOptions:
    """Load configuration. The defaults are backward compatible with existing history tables.

    Attributes:
        zone: Time zone of stored course dates and access times.
        context_level: Include only roles assigned at this context level. ``COURSE_CONTEXT_LEVEL`` excludes
            roles in activities and categories whose id happens to match a course id.
        grade_copies: Number of times each grade is written per snapshot. Use 1 to avoid duplicates.
        on_error: Whether to ``skip`` an invalid grade or ``stop`` loading that snapshot's grades at that row.
        on_failure: What to do when a stage cannot read its source: ``stop`` the load so that it can be
            rerun later, or ``continue`` without that stage's rows for the snapshot.
    """

    zone: str = "UTC"
    context_level: int | None = None
    grade_copies: int = 2
    on_error: Literal["skip", "stop"] = "skip"
    on_failure: Literal["stop", "continue"] = "stop"

    def __post_init__(self) -> None:
        if self.grade_copies < 1:
            raise ValueError("grade_copies must be at least 1.")
        if self.on_failure not in ("stop", "continue"):
            raise ValueError("on_failure must be 'stop' or 'continue'.")
        if self.on_error not in ("skip", "stop"):
            raise ValueError("on_error must be 'skip' or 'stop'.")


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True, eq=False)
class Stage:
    """Definition of one load stage.

    Attributes:
        name: Stage name used in the load summary and the warehouse's progress metadata.
        reads: Source tables whose snapshots the stage applies.
        writes: Target warehouse table for valid rows.
        columns: Schema of the extracted rows, as a mapping of column name to type.
        check: Extracts rows from the given snapshots and flags constraint violations.
        store: Writes the valid rows to the warehouse.
        follows: Upstream stages whose valid rows are used for validation, if they are part of the load.
        needs_rows_of: Required upstream stage. If it is part of the load and has no rows for a snapshot,
            this stage skips that snapshot.
        consults: History tables whose latest rows are read during validation.
        skip_reason: Violation reason that counts a row as skipped rather than rejected.
    """

    name: str
    reads: tuple[Table, ...]
    writes: Table
    columns: dict[str, str]
    check: Callable[[Load, Source], DataFrame]
    store: Callable[[Load, DataFrame], None]
    follows: tuple[Stage, ...] = ()
    needs_rows_of: Stage | None = None
    consults: tuple[Table, ...] = ()
    skip_reason: str | None = None

    @property
    def refused(self) -> Table:
        """The quarantine table for the stage's skipped and rejected rows."""
        return Table(f"refused_{self.name}", self.columns | VIOLATION_COLUMNS)

    @property
    def recovered(self) -> Table:
        """The table of rows that were quarantined and later loaded on retry."""
        return Table(f"recovered_{self.name}", self.columns)


class Load:
    """A single run of a set of stages over a batch of snapshots.

    Each stage processes the snapshots after its watermark in one pass. Changes are not visible to
    readers until ``publish``, which also commits the watermarks. An interrupted run can therefore
    be restarted safely, and snapshots that have already been applied are ignored.

    Attributes:
        before: The warehouse state at the start of the run.
        checked: Each stage's extracted rows with their validation results. Available only while ``work`` is open.
    """

    def __init__(
        self,
        source: Source,
        snapshots: Sequence[datetime],
        stages: Sequence[Stage],
        warehouse: Warehouse,
        scratch: ScratchSpace,
        options: LoadOptions = DEFAULT_OPTIONS,
    ) -> None:
        self.source = source
        self.snapshots = snapshots
        self.stages = stages
        self.warehouse = warehouse
        self.before = warehouse.frozen()
        self.work = scratch
        self.options = options
        self.checked: dict[Stage, DataFrame] = {}
        self._outcomes: dict[Stage, dict[datetime, StageOutcome]] = {}
        self._failures: list[tuple[datetime, str, str]] = []

    def run(self) -> None:
        """Run the stages in dependency order. If a stage aborts the run, publish only the failure records.

        A stage needs only the validation results of its upstream stages. Independent stages are therefore
        validated concurrently, and their rows are written while downstream stages are validated.
        """
        try:
            self._run([stage for stage in self.stages if self._pending(stage)])
        except _STAGE_ERRORS:
            self._record_failures(self.before)
            self.before.publish()
            raise

    def accepted(self, stage: Stage) -> DataFrame | None:
        """Return a stage's valid rows from this run, or ``None`` if it has not run."""
        return (
            quarantine_rows(self.checked[stage])[0] if stage in self.checked else None
        )

    def is_ahead(self, stage: Stage) -> bool:
        """Return whether the stage is part of this run and its watermark is already past the run's last snapshot."""
        watermark = get_stage_watermark(self.before, stage)
        return (
            stage in self.stages
            and watermark is not None
            and watermark > self.snapshots[-1]
        )

    def publish(self) -> DataFrame:
        """Commit the run and return its summary, with one row per snapshot and stage."""
        rows = [
            (snapshot, stage.name, *outcome)
            for stage, outcomes in self._outcomes.items()
            for snapshot, outcome in outcomes.items()
        ]
        summary = create_local_df(self.source.spark, rows, LOAD_SUMMARY.ddl)
        if rows:
            summary = self.warehouse.append(LOAD_SUMMARY, summary.coalesce(1))
        self._record_failures(self.warehouse)
        if rows or not self.warehouse.version:
            self.warehouse.publish()
        return summary

    def _pending(self, stage: Stage) -> list[datetime]:
        watermark = get_stage_watermark(self.before, stage)
        return [
            snapshot
            for snapshot in self.snapshots
            if watermark is None or snapshot > watermark
        ]

    def _run(self, pending_stages: Sequence[Stage]) -> None:
        if ready := [
            stage
            for stage in pending_stages
            if not set(stage.follows) & set(pending_stages)
        ]:
            run_downstream = partial(
                self._run, [stage for stage in pending_stages if stage not in ready]
            )
            run_concurrently(
                self.source.spark,
                *(partial(self._attempt, self._check, stage) for stage in ready),
            )
            run_concurrently(
                self.source.spark,
                *(partial(self._attempt, self._store, stage) for stage in ready),
                run_downstream,
            )

    def _attempt(self, step: Callable[[Stage], None], stage: Stage) -> None:
        try:
            step(stage)
        except _STAGE_ERRORS as error:
            message = str(error).partition("\n\tat ")[0]
            self._failures.extend(
                [(snapshot, stage.name, message) for snapshot in self._pending(stage)]
            )
            # A failure after validation is always fatal: downstream stages assume the valid rows get written.
            if self.options.on_failure == "stop" or stage in self.checked:
                raise
            self._outcomes[stage] = dict.fromkeys(
                self._pending(stage), StageOutcome("failed")
            )

    def _record_failures(self, warehouse: Warehouse) -> None:
        if self._failures:
            warehouse.append(
                FAILED_STAGES,
                create_local_df(
                    warehouse.spark, self._failures, FAILED_STAGES.ddl
                ).coalesce(1),
            )

    def _empty_snapshots(self, stage: Stage | None) -> set[datetime]:
        """Return the snapshots for which one of this run's stages extracted no rows, in this run or an earlier one."""
        if stage not in self.stages:
            return set()
        outcomes = self._outcomes.get(stage, {})
        empty = {
            snapshot
            for snapshot, outcome in outcomes.items()
            if outcome.status == "empty"
        }
        if len(outcomes) < len(self.snapshots):
            previously_empty = self.before.read(LOAD_SUMMARY).filter(
                (col("stage") == stage.name) & (col("status") == "empty")
            )
            empty.update(
                from_micros(micros)
                for (micros,) in previously_empty.select(
                    unix_micros("snapshot_at")
                ).collect()
            )
        return empty

    def _check(self, stage: Stage) -> None:
        outcomes = dict.fromkeys(
            self._empty_snapshots(stage.needs_rows_of), StageOutcome("not_run")
        )
        if snapshots_to_validate := [
            snapshot for snapshot in self._pending(stage) if snapshot not in outcomes
        ]:
            self.checked[stage] = self.work.keep(
                stage.check(self, self.source.only(snapshots_to_validate))
            )
            outcomes |= _count_outcomes(self.checked[stage], stage.skip_reason)
        self._outcomes[stage] = {
            snapshot: outcomes.get(snapshot, StageOutcome("empty"))
            for snapshot in self._pending(stage)
        }

    def _store(self, stage: Stage) -> None:
        outcomes = self._outcomes[stage]
        write_tasks = []
        if any(outcome.loaded for outcome in outcomes.values()):
            write_tasks.append(partial(stage.store, self, self.accepted(stage)))
        if any(outcome.skipped or outcome.rejected for outcome in outcomes.values()):
            _, quarantined = quarantine_rows(self.checked[stage])
            write_tasks.append(
                partial(
                    self.warehouse.append, stage.refused, quarantined.hint("rebalance")
                )
            )
        run_concurrently(self.source.spark, *write_tasks)

        set_stage_watermark(self.warehouse, stage, max(outcomes))
        for snapshot, outcome in outcomes.items():
            logger.info("%s of %s: %s", stage.name, snapshot, outcome)


def _count_outcomes(
    validated: DataFrame, skip_reason: str | None
) -> dict[datetime, StageOutcome]:
    counts = validated.groupBy(unix_micros("snapshot_at")).agg(
        count("*"), count("reason"), count_if(col("reason") == lit(skip_reason))
    )
    return {
        from_micros(micros): StageOutcome(
            "ok", extracted, extracted - quarantined, skipped, quarantined - skipped
        )
        for micros, extracted, quarantined, skipped in counts.collect()
    }


def get_stage_watermark(warehouse: Warehouse, stage: Stage) -> datetime | None:
    """Return the latest snapshot that a stage has applied to the warehouse, if any."""
    watermark = warehouse.progress.get(f"{stage.name}.applied_until")
    return datetime.fromisoformat(watermark) if watermark else None


def get_min_watermark(warehouse: Warehouse, stages: Sequence[Stage]) -> datetime | None:
    """Return the lowest watermark across the stages, or ``None`` if any stage has no watermark."""
    watermarks = [get_stage_watermark(warehouse, stage) for stage in stages]
    return None if None in watermarks else min(watermarks)


def set_stage_watermark(warehouse: Warehouse, stage: Stage, snapshot: datetime) -> None:
    """Record that a stage has processed all snapshots up to and including ``snapshot``."""
    warehouse.progress[f"{stage.name}.applied_until"] = snapshot.isoformat()


def list_pending_snapshots(
    source: Source, warehouse: Warehouse, stages: Sequence[Stage]
) -> list[datetime]:
    """Return the snapshots that at least one of the stages has not yet applied, oldest first."""
    tables = dict.fromkeys(table for stage in stages for table in stage.reads)
    return source.since(get_min_watermark(warehouse, stages)).exports(tables)


def iter_snapshot_loads(
    source: Source,
    warehouse: Warehouse,
    stages: Sequence[Stage],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Iterator[DataFrame]:
    """Load pending snapshots one at a time, publishing each and yielding its summary."""
    pending = list_pending_snapshots(source, warehouse, stages)
    if pending:
        bootstrap_latest_rows(warehouse)
    # Always run at least once so that a new warehouse is published even if nothing is pending.
    for snapshots in [[snapshot] for snapshot in pending] or [[]]:
        with workspace(source.spark) as scratch:
            load = Load(source, snapshots, stages, warehouse, scratch, options)
            load.run()
        yield load.publish()


def load_snapshots(
    source: Source,
    warehouse: Warehouse,
    stages: Sequence[Stage],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load and publish each pending snapshot in order, and return the combined summary."""
    return reduce(
        DataFrame.union, iter_snapshot_loads(source, warehouse, stages, options)
    )


def run_single_stage(
    source: Source,
    warehouse: Warehouse,
    stage: Stage,
    scratch: ScratchSpace,
    options: LoadOptions,
) -> Load:
    """Run one stage over all of its pending snapshots in one pass. The caller must publish the run."""
    pending = list_pending_snapshots(source, warehouse, [stage])
    if pending:
        bootstrap_latest_rows(warehouse, stage.consults)
    load = Load(source, pending, [stage], warehouse, scratch, options)
    load.run()
    return load
