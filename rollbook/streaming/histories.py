"""Streaming jobs over the warehouse history tables.

Each job processes the committed rows and returns its result. A rerun with the same ``out_dir``
processes only new files. The result does not depend on row order, on ``files_per_batch`` or on
where an earlier run stopped. Deletes from a history table are not propagated to the result; rebuild
it in a new ``out_dir`` to apply them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lit

from rollbook.functions.times import utc_date
from rollbook.operators.latest import (
    INSERTION_ORDER,
    get_daily_closing_grades,
    enrolment_state,
    last_per_key,
)
from rollbook.schemas import ENROLMENT_HISTORY, GRADE_HISTORY, USER_COURSE_KEY, Table
from rollbook.sources.scratch import ScratchSpace
from rollbook.sources.store import TableStore
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.live_table import (
    MAX_WRITES,
    PRESENT_COLUMN,
    LiveTable,
    filter_by_keys,
)

# A drop of at least this many points raises an alert.
GRADE_DROP_THRESHOLD = 10

CLOSING_GRADES = replace(GRADE_HISTORY, name="closing_grades")
LAST_GRADES = replace(GRADE_HISTORY, name="last_grades")


class GradeDrops(LiveTable):
    """Incrementally maintained grade drop alerts.

    Each new day is compared with the user's latest grade in the course, cached in ``LAST_GRADES``. The
    full history is looked up only for the few keys with a new row on or before the day of that grade.
    """

    def changes(
        self, store: TableStore, batch_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Append a micro-batch's closing grades, and re-evaluate alerts for their days and the following ones."""
        history_df = store.read(CLOSING_GRADES)
        appended_df = store.append(
            CLOSING_GRADES,
            get_daily_closing_grades(batch_df).sortWithinPartitions(*USER_COURSE_KEY),
        )
        new_df = appended_df.withColumn("is_new", lit(True))
        if not store.version:
            return _compare_consecutive_days(
                new_df.withColumn("day", utc_date("updated_at"))
            ).filter(PRESENT_COLUMN)

        last_grades_df = (
            store.read(LAST_GRADES) if store.has(LAST_GRADES) else history_df
        )
        _update_last_grades(store, last_grades_df, appended_df)
        previous_df = scratch.keep(
            last_per_key(
                filter_by_keys(last_grades_df, appended_df, USER_COURSE_KEY),
                USER_COURSE_KEY,
                INSERTION_ORDER,
            )
        )
        first_days_df = appended_df.groupBy(*USER_COURSE_KEY).agg(
            utc_date(F.min("updated_at")).alias("first_day")
        )
        late_keys_df = scratch.keep(
            previous_df.join(first_days_df, list(USER_COURSE_KEY)).filter(
                col("first_day") <= utc_date("updated_at")
            )
        )
        existing_df = previous_df.union(
            filter_by_keys(history_df, late_keys_df, USER_COURSE_KEY)
        ).withColumn("is_new", lit(False))
        return _compare_consecutive_days(
            get_daily_closing_grades(new_df.union(existing_df))
        )


def _update_last_grades(
    store: TableStore, last_grades_df: DataFrame, new_df: DataFrame
) -> None:
    """Append a small batch to ``LAST_GRADES``. Compact the table for a large batch, or after many small ones."""
    write_count = len(store.folders.get(LAST_GRADES.name, []))
    if 0 < write_count < MAX_WRITES and 2 * new_df.count() < last_grades_df.count():
        store.append(LAST_GRADES, new_df)
    else:
        store.replace(
            LAST_GRADES,
            last_per_key(
                last_grades_df.union(new_df), USER_COURSE_KEY, INSERTION_ORDER
            ).sortWithinPartitions(*USER_COURSE_KEY),
        )


def _compare_consecutive_days(closing_grades_df: DataFrame) -> DataFrame:
    """Compare consecutive closing grades where either ``is_new``, flagging alerts in ``PRESENT_COLUMN``."""
    day_window = Window.partitionBy(*USER_COURSE_KEY).orderBy("day")
    pairs_df = closing_grades_df.select(
        *USER_COURSE_KEY,
        col("day").alias("alert_day"),
        lag("day").over(day_window).alias("previous_day"),
        lag("grade").over(day_window).alias("old_grade"),
        col("grade").alias("new_grade"),
        (col("is_new") | lag("is_new").over(day_window)).alias("affected"),
    )
    is_grade_drop = col("old_grade") - col("new_grade") >= GRADE_DROP_THRESHOLD
    return pairs_df.filter(isnotnull("previous_day") & col("affected")).withColumn(
        PRESENT_COLUMN, is_grade_drop
    )


CURRENT_ROSTER = LiveTable(
    result=Table(
        "current_roster",
        {
            "course_id": "bigint",
            "user_id": "bigint",
            "last_access": "timestamp_ntz",
            "updated_at": "timestamp",
        },
        key=USER_COURSE_KEY,
    )
)
GRADE_DROPS = GradeDrops(
    result=Table(
        "grade_drops",
        {
            "user_id": "bigint",
            "course_id": "bigint",
            "alert_day": "date",
            "previous_day": "date",
            "old_grade": "decimal(5,2)",
            "new_grade": "decimal(5,2)",
        },
        key=(*USER_COURSE_KEY, "alert_day"),
    )
)


def stream_current_roster(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each course's roster. A newer teacher row removes a student; a late-arriving older row does not."""
    history_df = Warehouse(spark, warehouse_dir).stream(
        ENROLMENT_HISTORY, files_per_batch
    )
    return CURRENT_ROSTER.catch_up(
        enrolment_state(history_df).withColumnRenamed("is_student", PRESENT_COLUMN),
        out_dir,
    )


def stream_grade_drops(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise an alert when a day's closing grade is at least ten points below the previous one.

    A late-arriving row dated between the two days can move or retract the alert.
    """
    return GRADE_DROPS.catch_up(
        Warehouse(spark, warehouse_dir).stream(GRADE_HISTORY, files_per_batch), out_dir
    )
