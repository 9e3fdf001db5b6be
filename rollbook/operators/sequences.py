"""Per-key temporal operators: validity periods, consecutive runs, sessionization and as-of joins.

Window partitions stay bounded even for hot keys. Either rows are pre-aggregated to one per day or
time bucket, so the date range limits their number, or hot keys are split into ordered slices whose
results are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from rollbook.operators.skew import (
    HOT_KEY_THRESHOLD,
    SALT_COLUMN,
    skew_join,
    range_split_hot_keys,
)


def build_validity_periods(
    history: DataFrame,
    keys: Sequence[str],
    value_col: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Collapse each key's rows, ordered by ``updated_at`` and ``id``, into periods of constant ``value_col``.

    Returns the keys, ``period_no``, the value, ``valid_from``, ``valid_to`` (the start of the next
    period, or null) and ``stored_rows``.
    """
    sliced_df = range_split_hot_keys(
        history, keys, ["updated_at", "id"], hot_key_threshold
    )
    slice_window = Window.partitionBy(*keys, SALT_COLUMN)
    ordered_window = slice_window.orderBy("updated_at", "id")
    period_starts = sliced_df.withColumns(
        {
            "_position": row_number().over(ordered_window),
            "_end": count("*").over(
                ordered_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "_same": col(value_col).eqNullSafe(lag(value_col).over(ordered_window)),
        }
    ).filter((col("_position") == 1) | ~col("_same"))
    next_position = coalesce(lead("_position").over(ordered_window), col("_end") + 1)
    periods = period_starts.select(
        *keys,
        SALT_COLUMN,
        row_number().over(ordered_window).alias("period_no"),
        value_col,
        col("updated_at").alias("valid_from"),
        lead("updated_at").over(ordered_window).alias("valid_to"),
        (next_position - col("_position")).alias("stored_rows"),
    )
    unsliced_periods = periods.filter(isnull(SALT_COLUMN)).drop(SALT_COLUMN)
    return unsliced_periods.unionByName(
        _merge_adjacent_periods(periods.filter(isnotnull(SALT_COLUMN)), keys, value_col)
    )


def _merge_adjacent_periods(
    periods: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Renumber periods across slices and merge those that were split by a slice boundary."""
    slices = periods.groupBy(*keys, SALT_COLUMN).agg(
        F.max("period_no").alias("_periods"),
        min_by(value_col, "period_no").alias("_first"),
        max_by(value_col, "period_no").alias("_last"),
        F.min("valid_from").alias("_from"),
    )
    window = Window.partitionBy(*keys).orderBy(SALT_COLUMN)
    continues_period = lag(SALT_COLUMN).over(window).isNotNull() & col(
        "_first"
    ).eqNullSafe(lag("_last").over(window))
    slices = slices.withColumn(
        "_new", col("_periods") - continues_period.cast("int")
    ).select(
        *keys,
        SALT_COLUMN,
        (F.sum("_new").over(window) - col("_periods")).cast("int").alias("_shift"),
        lead("_from").over(window).alias("_next_from"),
    )
    return (
        periods.join(slices, [*keys, SALT_COLUMN])
        .groupBy(
            *keys, (col("period_no") + col("_shift")).alias("period_no"), value_col
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "_next_from"), SALT_COLUMN).alias("valid_to"),
            F.sum("stored_rows").alias("stored_rows"),
        )
    )


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    output_col: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add the struct ``output_col``, holding the history record in effect at each row's ``updated_at``.

    This is the key's latest history record, by ``updated_at`` and ``id``, at or before the row's
    timestamp, or null if there is none. Both sides are unioned into one timeline per key and the
    history records are forward-filled, so a sort replaces joining each row to its key's full history.
    """
    timeline_cols = [*keys, "updated_at", "id"]
    record = struct(*(column for column in history.columns if column not in keys))
    timeline = df.withColumn("_asks", lit(True)).unionByName(
        history.select(
            *timeline_cols, lit(False).alias("_asks"), record.alias(output_col)
        ),
        allowMissingColumns=True,
    )
    order_by = ["updated_at", "_asks", "id"]
    timeline = range_split_hot_keys(timeline, keys, order_by, hot_key_threshold)

    last_record = max_by(output_col, when(~col("_asks"), struct("updated_at", "id")))
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SALT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slice_records = (
        timeline.filter(isnotnull(SALT_COLUMN))
        .groupBy(*keys, SALT_COLUMN)
        .agg(last_record.alias("_last"))
        .select(
            *keys,
            SALT_COLUMN,
            last("_last", ignorenulls=True).over(prior_slices_window).alias("_earlier"),
        )
    )
    fill_window = (
        Window.partitionBy(*keys, SALT_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            output_col, last(output_col, ignorenulls=True).over(fill_window)
        )
        .filter("_asks")
        .join(prior_slice_records, [*keys, SALT_COLUMN], "left")
        .select(*df.columns, coalesce(output_col, "_earlier").alias(output_col))
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return each key's maximal runs of consecutive integers in ``sequence_col``, as ``first_no`` and ``last_no``.

    A key's distinct values are collected into one array, so the column must have low cardinality
    (day numbers, for example).
    """
    numbers_by_key = df.groupBy(*keys).agg(
        sort_array(collect_set(sequence_col)).alias("_numbers")
    )
    run_starts = array_except(
        "_numbers", transform("_numbers", lambda value: value + 1)
    )
    run_ends = array_except("_numbers", transform("_numbers", lambda value: value - 1))
    return numbers_by_key.select(
        *keys, inline(arrays_zip(run_starts, run_ends)).alias("first_no", "last_no")
    )


def assign_sessions(df: DataFrame, key: str, seconds_col: str, gap: int) -> DataFrame:
    """Add ``session_start``, starting a new session for a key after more than ``gap`` seconds of inactivity.

    Rows in the same ``gap``-second time bucket always share a session, so only the buckets are sorted.
    """
    bucketed_df = df.withColumn("_slot", floor(col(seconds_col) / gap))
    buckets = bucketed_df.groupBy(key, "_slot").agg(
        F.min(seconds_col).alias("_first"), F.max(seconds_col).alias("_last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    continues_session = col("_first") - lag("_last").over(window) <= gap
    sessions = buckets.withColumn(
        "_opens", when(continues_session, None).otherwise(col("_first"))
    ).select(key, "_slot", F.max("_opens").over(window).alias("session_start"))
    return skew_join(bucketed_df, sessions, [key, "_slot"]).drop("_slot")
