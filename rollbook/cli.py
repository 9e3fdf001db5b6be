"""Command-line interface: ``python -m rollbook JOB --option value ...``.

Each job is a subcommand whose options are generated from the job function's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from rollbook.plans.analytics import catalogue, grades, people, trends
from rollbook.plans.history import changes, enrolments, runs
from rollbook.plans.history import grades as grade_history
from rollbook.plans.load import courses, databases, deletes, lifecycle, retry, sync
from rollbook.plans.load.run import LoadOptions
from rollbook.plans.models import difficulty, dropout, forecast, recommend, segments
from rollbook.plans.quality import accounts, audit, reconcile, source
from rollbook.plans.reports import after_load, bulk, search
from rollbook.session import build_session
from rollbook.sources.jdbc import Database
from rollbook.sources.json import write_json
from rollbook.streaming import activity, histories
from rollbook.streaming.sync import sync_announced

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    lifecycle.create_warehouse,
    lifecycle.sync_summary,
    lifecycle.course_contents,
    lifecycle.failed_stages,
    lifecycle.refused_rows,
    lifecycle.unused_folders,
    lifecycle.sync_restart,
    sync.sync_all,
    sync.sync_clean_history,
    sync.sync_users,
    sync.sync_courses,
    sync.sync_enrolments,
    sync.sync_grades,
    sync.sync_grades_until_error,
    sync.merge_enrolments,
    sync.upsert_current_grades,
    sync.assign_history_ids,
    retry.retry_refused_rows,
    courses.course_dates_in_zone,
    deletes.delete_restricted,
    deletes.delete_enrolments_cascade,
    deletes.erase_deleted_users,
    databases.export_snapshot,
    databases.import_warehouse,
    databases.publish_to_database,
    databases.sync_into_database,
    databases.sync_databases,
    search.autocomplete_users,
    search.autocomplete_courses,
    search.all_courses,
    search.users_by_course,
    search.all_students_by_course,
    search.grades_by_user,
    search.all_grades_by_course,
    search.grade_series_for_user,
    search.grade_series_for_course,
    search.export_report_json,
    bulk.answer_autocomplete_requests,
    bulk.answer_report_requests,
    bulk.fruitless_searches,
    after_load.sync_then_roster,
    after_load.first_load_then_grades,
    source.profile_snapshots,
    source.quarantine_users_and_courses,
    source.primary_key_conflicts,
    source.skipped_enrolments,
    source.quarantine_grades,
    source.misattributed_enrolments,
    source.conflicting_source_rows,
    source.dangling_source_keys,
    audit.audit_warehouse_keys,
    audit.grades_without_enrolment,
    audit.incomplete_loads,
    reconcile.reconcile_users,
    reconcile.reconcile_grades,
    reconcile.stale_roster_entries,
    accounts.namesake_users,
    accounts.duplicate_account_clusters,
    enrolments.latest_enrolments,
    enrolments.roster_as_of,
    enrolments.enrolment_spells,
    enrolments.role_changes,
    enrolments.prune_enrolment_history,
    grade_history.latest_grades,
    grade_history.dedupe_grade_history,
    grade_history.grade_periods,
    grade_history.grades_with_enrolment_as_of,
    runs.recover_load_runs,
    changes.assignment_changes,
    changes.user_change_log,
    grades.course_gradebook,
    grades.course_grade_statistics,
    grades.grade_histogram,
    grades.top_students_per_course,
    grades.approx_grade_percentiles,
    trends.daily_course_enrolment,
    trends.cohort_retention,
    trends.daily_grade_trend,
    trends.approx_active_students,
    catalogue.category_rollup,
    catalogue.course_overlap,
    catalogue.course_communities,
    people.student_transcripts,
    people.inactive_students,
    people.teacher_workload,
    difficulty.course_difficulty,
    dropout.predict_dropout,
    forecast.predict_course_grade,
    recommend.recommend_courses,
    segments.student_segments,
    sync_announced,
    histories.stream_current_roster,
    histories.stream_grade_drops,
    activity.stream_course_totals,
    activity.stream_daily_course_activity,
    activity.stream_study_sessions,
)

# The job functions' defaults for these parameters are only example values.
ALWAYS_REQUIRED_PARAMS = ("term", "as_of")

PARAMETER_HELP = {
    "data_dir": "the folder with the source tables, or with the warehouse to start from",
    "warehouse_dir": "the warehouse; without it, a job that changes the warehouse makes a trial run",
    "out_dir": "where the job puts the folders that it writes; default: under spark.checkpoint.dir",
    "term": "the name to search for",
    "as_of": "a moment such as '2025-03-09 03:00:00', in UTC unless it has an offset",
    **dict.fromkeys(
        ("database", "source", "target"), "a JSON file with the connection settings"
    ),
}


def database_from_file(path: str) -> Database:
    """Read connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    Database: database_from_file,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Load and query a learning-platform warehouse."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        group = subparser.add_argument_group("running and output")
        group.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        group.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder instead of showing it",
        )
        group.add_argument(
            "--format",
            choices=("parquet", "json"),
            default="parquet",
            help="the format for --save",
        )
        group.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_types = get_args(hints[name]) or (hints[name],)
        if LoadOptions in param_types:
            _add_load_options(subparser)
        elif parse := next(
            (
                _PARSERS[param_type]
                for param_type in param_types
                if param_type in _PARSERS
            ),
            None,
        ):
            required = parameter.default is parameter.empty or (
                name in ALWAYS_REQUIRED_PARAMS and bool(parameter.default)
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=parse,
                required=required,
                default=argparse.SUPPRESS,
                help=PARAMETER_HELP.get(
                    name, None if required else f"default: {parameter.default}"
                ),
            )


def _add_load_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group(
        "load options", argument_default=argparse.SUPPRESS
    )
    group.add_argument("--zone", help="the time zone of stored dates; default: UTC")
    group.add_argument(
        "--context-level",
        type=int,
        help="count only roles given at this level; courses are 50",
    )
    group.add_argument(
        "--grade-copies", type=int, help="how often each grade is stored; default: 2"
    )
    group.add_argument(
        "--on-error",
        choices=("skip", "stop"),
        help="what a bad grade does; default: skip",
    )
    group.add_argument(
        "--on-failure",
        choices=("stop", "continue"),
        help="what a failed stage does; default: stop",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    args = vars(build_parser().parse_args(argv))
    job = args["job"]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: value for name, value in args.items() if name in parameters}
    if "options" in parameters:
        job_kwargs["options"] = LoadOptions(
            **{f.name: args[f.name] for f in fields(LoadOptions) if f.name in args}
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    result_df = job(build_session(args["master"]), **job_kwargs)
    if not args["save"]:
        result_df.show(args["show"], truncate=False)
    elif args["format"] == "json":
        write_json(result_df, args["save"])
    else:
        result_df.write.parquet(args["save"])
