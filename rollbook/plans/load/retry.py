"""Reprocess quarantined rows once their late-arriving users and courses have been loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rollbook.operators.constraints import (
    UNKNOWN_COURSE,
    UNKNOWN_USER,
    VIOLATION_COLUMNS,
    check_enrolment_keys,
    check_grade_keys,
    build_parent_keys,
    quarantine_rows,
)
from rollbook.plans.load.checks import grade_conversions
from rollbook.plans.load.run import DEFAULT_OPTIONS, LoadOptions, Stage
from rollbook.plans.load.stages import (
    LOAD_ENROLMENTS,
    LOAD_GRADES,
    append_enrolments,
    append_grades,
)
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse


def retry_refused_rows(
    spark: SparkSession, warehouse_dir: str, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Revalidate enrolments and grades quarantined for an unknown user or course, and load those that now pass.

    Enrolments are retried first so that grades can match recovered enrolments. Recovered rows keep their
    snapshot timestamp and move from the ``refused_*`` to the ``recovered_*`` tables, so the job is
    idempotent. Returns every retried row with its ``outcome``: ``recovered``, or the violation reason.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    user_keys = build_parent_keys(warehouse.users, "id")
    course_keys = build_parent_keys(warehouse.courses, "id")
    enrolments = _retry_stage(
        warehouse,
        LOAD_ENROLMENTS,
        check=lambda df: check_enrolment_keys(df, user_keys, course_keys),
        store=lambda df: append_enrolments(warehouse, df),
    )
    grades = _retry_stage(
        warehouse,
        LOAD_GRADES,
        check=lambda df: check_grade_keys(df, warehouse.recent_enrolments),
        store=lambda df: append_grades(warehouse, df, options.grade_copies),
    )
    if warehouse.has(LOAD_ENROLMENTS.refused) or warehouse.has(LOAD_GRADES.refused):
        warehouse.publish()
    retried = enrolments.unionByName(
        grades.withColumns(grade_conversions()), allowMissingColumns=True
    )
    outcome = coalesce("reason", lit("recovered")).alias("outcome")
    return retried.select(
        "stage",
        "snapshot_at",
        *USER_COURSE_KEY,
        "role_id",
        "last_access",
        "grade",
        outcome,
    )


def _retry_stage(
    warehouse: Warehouse,
    stage: Stage,
    check: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame], None],
) -> DataFrame:
    quarantined = warehouse.read(stage.refused)
    is_fk_violation = col("reason").isin(UNKNOWN_USER, UNKNOWN_COURSE)
    retried = materialize(
        check(quarantined.filter(is_fk_violation).drop(*VIOLATION_COLUMNS))
    )
    recovered, still_invalid = quarantine_rows(retried)
    if not recovered.isEmpty():
        store(recovered)
        warehouse.append(stage.recovered, recovered)
    if not retried.isEmpty():
        warehouse.replace(
            stage.refused,
            quarantined.filter(~is_fk_violation).unionByName(still_invalid),
        )
    return retried.withColumn("stage", lit(stage.name))
