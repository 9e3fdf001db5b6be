"""Streaming jobs that compute grading progress and visit activity from the source exports.

Each job processes the files available in ``data_dir`` and returns its result. A rerun with the same
``out_dir`` processes only new files. The result does not depend on row order, on ``files_per_batch``
or on where an earlier run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    date_trunc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from rollbook.functions.times import INT32_EPOCH_RANGE, utc_date
from rollbook.operators.extract import filter_course_items, project_rename
from rollbook.operators.sequences import assign_sessions
from rollbook.operators.skew import skew_join
from rollbook.schemas import (
    USER_COURSE_KEY,
    SRC_GRADE_ITEMS,
    SRC_GRADES,
    SRC_LAST_ACCESS,
    Table,
)
from rollbook.sources.parquet import stream_table
from rollbook.sources.scratch import ScratchSpace
from rollbook.sources.store import TableStore
from rollbook.streaming.live_table import DerivedTable, GroupedTable, filter_by_keys

# A visit more than this many seconds after the user's previous visit starts a new study session.
SESSION_GAP_SECONDS = 1800

VISITS = Table(
    "visits",
    {
        "user_id": "bigint",
        "course_id": "bigint",
        "seconds": "bigint",
        "visit_day": "date",
    },
    key=("visit_day", "user_id", "course_id", "seconds"),
)

# Rows with a non-null user_id are grades; rows with a non-null course_id are grade items.
GRADES_AND_ITEMS = Table(
    "grades_and_items",
    {
        "snapshot_at": "timestamp",
        "item_id": "bigint",
        "user_id": "bigint",
        "grade": "decimal(10,5)",
        "course_id": "bigint",
    },
    key=("snapshot_at", "course_id", "item_id", "user_id", "grade"),
)


def _compute_course_totals(facts: DataFrame) -> DataFrame:
    items_df = (
        facts.select("snapshot_at", "item_id", "course_id")
        .filter(isnotnull("course_id"))
        .distinct()
    )
    grades_df = facts.drop("course_id").filter(isnotnull("user_id"))
    return (
        skew_join(grades_df, items_df, ["snapshot_at", "item_id"])
        .distinct()
        .groupBy("snapshot_at", "course_id")
        .agg(
            count("grade").alias("graded"),
            count_if(isnull("grade")).alias("ungraded"),
            F.sum("grade").alias("grade_sum"),
        )
    )


def _compute_daily_activity(visits: DataFrame) -> DataFrame:
    return visits.groupBy("course_id", "visit_day").agg(
        count("*").alias("visits"), count_distinct("user_id").alias("active_users")
    )


def _compute_study_sessions(visits: DataFrame) -> DataFrame:
    return (
        assign_sessions(visits, "user_id", "seconds", SESSION_GAP_SECONDS)
        .groupBy("user_id", timestamp_seconds("session_start").alias("started_at"))
        .agg(
            timestamp_seconds(F.max("seconds")).alias("ended_at"),
            count("*").alias("visits"),
            count_distinct("course_id").alias("courses"),
        )
    )


class CourseTotals(DerivedTable):
    """Incremental course totals. A new grade or item affects only its own course and snapshot."""

    def affected(
        self, store: TableStore, new_facts_df: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the courses whose items the new facts reference, and all items and grades of those courses."""
        facts = store.read(self.facts)
        item_key = ["snapshot_at", "item_id"]
        items_df = facts.filter(isnotnull("course_id"))
        courses_df = scratch.keep(
            filter_by_keys(items_df, new_facts_df, item_key)
            .select(*self.result.key)
            .distinct()
        )
        return courses_df, filter_by_keys(
            facts,
            scratch.keep(filter_by_keys(items_df, courses_df, self.result.key)),
            item_key,
        )


class StudySessions(DerivedTable):
    """Incremental sessionization. A new visit affects only adjacent sessions.

    Time is bucketed into slots the length of the session gap. Two sessions of the same user never share
    a slot, and a visit can merge only with sessions in its own slot or the two adjacent slots.
    """

    def affected(
        self, store: TableStore, new_facts_df: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the sessions adjacent to new visits, and those sessions' visits together with the new ones."""
        (cutoff_seconds,) = new_facts_df.select(
            F.min("seconds") - SESSION_GAP_SECONDS
        ).first()
        # A session's end time never decreases, so this filter cannot keep an old write and drop newer ones.
        is_recent = col("ended_at") >= timestamp_seconds(
            lit(cutoff_seconds).cast("bigint")
        )
        sessions_df = GroupedTable(self.result).read(
            store,
            lambda df: filter_by_keys(df.filter(is_recent), new_facts_df, ["user_id"]),
        )
        visit_slot = _time_slot(col("seconds"))
        nearby_slots_df = new_facts_df.select(
            "user_id", explode(sequence(visit_slot - 1, visit_slot + 1)).alias("slot")
        ).distinct()
        affected_df = scratch.keep(
            _explode_time_slots(sessions_df)
            .join(nearby_slots_df, ["user_id", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )

        slots_df = (
            _explode_time_slots(affected_df)
            .select("user_id", "slot")
            .union(new_facts_df.select("user_id", visit_slot))
            .distinct()
        )
        slots_df = scratch.keep(
            slots_df.withColumn(
                "visit_day",
                utc_date(timestamp_seconds(col("slot") * SESSION_GAP_SECONDS)),
            )
        )
        return affected_df, filter_by_keys(
            store.read(self.facts).withColumn("slot", visit_slot),
            slots_df,
            slots_df.columns,
        )


def _time_slot(seconds: Column) -> Column:
    return floor(seconds / SESSION_GAP_SECONDS)


def _explode_time_slots(sessions_df: DataFrame) -> DataFrame:
    first_slot, last_slot = (
        _time_slot(unix_seconds(col_name)) for col_name in ("started_at", "ended_at")
    )
    return sessions_df.withColumn("slot", explode(sequence(first_slot, last_slot)))


COURSE_TOTALS = CourseTotals(
    result=Table(
        "course_totals",
        {
            "snapshot_at": "timestamp",
            "course_id": "bigint",
            "graded": "bigint",
            "ungraded": "bigint",
            "grade_sum": "decimal(20,5)",
        },
        key=("snapshot_at", "course_id"),
    ),
    facts=GRADES_AND_ITEMS,
    derive=_compute_course_totals,
)
DAILY_COURSE_ACTIVITY = DerivedTable(
    result=Table(
        "daily_course_activity",
        {
            "course_id": "bigint",
            "visit_day": "date",
            "visits": "bigint",
            "active_users": "bigint",
        },
        key=("course_id", "visit_day"),
    ),
    facts=VISITS,
    derive=_compute_daily_activity,
    repeats_facts=True,
)
STUDY_SESSIONS = StudySessions(
    result=Table(
        "study_sessions",
        {
            "user_id": "bigint",
            "started_at": "timestamp",
            "ended_at": "timestamp",
            "visits": "bigint",
            "courses": "bigint",
        },
        key=("user_id", "started_at"),
    ),
    facts=VISITS,
    derive=_compute_study_sessions,
    repeats_facts=True,
)


def deduplicate_visits(last_access_df: DataFrame) -> DataFrame:
    """Drop null or out-of-range visits, and emit the rest only in their first micro-batch of each month.

    The state store holds only visits seen in the current and previous processing-time months, so state
    stays bounded. The watermark also uses processing time, so no row is dropped as late.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, which stays the same when a batch is replayed.
    """
    visits = project_rename(
        last_access_df, user_id="userid", course_id="courseid", seconds="timeaccess"
    ).dropna()
    is_new = F.min("batch_at") == F.max("batch_at")
    return (
        visits.filter(col("seconds").between(1, INT32_EPOCH_RANGE[1]))
        .withColumn("batch_at", current_timestamp())
        .withColumn("month", date_trunc("month", "batch_at"))
        .withWatermark("month", "32 days")
        .groupBy("month", *USER_COURSE_KEY, "seconds")
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .select(
            *USER_COURSE_KEY,
            "seconds",
            utc_date(timestamp_seconds("seconds")).alias("visit_day"),
        )
    )


def stream_course_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each course's graded and ungraded totals per snapshot. A grade may arrive before its item."""
    grades_df, items_df = (
        stream_table(spark, data_dir, table, files_per_batch)
        for table in (SRC_GRADES, SRC_GRADE_ITEMS)
    )
    grades_df = project_rename(
        grades_df, item_id="itemid", user_id="userid", grade="finalgrade"
    )
    course_items_df = project_rename(
        filter_course_items(items_df), item_id="id", course_id="courseid"
    )
    return COURSE_TOTALS.catch_up(
        grades_df.unionByName(course_items_df, allowMissingColumns=True), out_dir
    )


def stream_daily_course_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count each course's visits and active users per UTC day, deduplicating visits across snapshots."""
    visits = deduplicate_visits(
        stream_table(spark, data_dir, SRC_LAST_ACCESS, files_per_batch)
    )
    return DAILY_COURSE_ACTIVITY.catch_up(visits, out_dir)


def stream_study_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each user's visits across all courses. A late-arriving visit can merge two sessions."""
    visits = deduplicate_visits(
        stream_table(spark, data_dir, SRC_LAST_ACCESS, files_per_batch)
    )
    return STUDY_SESSIONS.catch_up(visits, out_dir)
