"""Calendar of the dates on which a history table was loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    date_from_unix_date,
    explode,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
)

from rollbook.functions import as_column
from rollbook.functions.times import utc_date
from rollbook.sources.parquet import create_local_df


@dataclass(frozen=True)
class LoadDays:
    """The distinct UTC load dates of a history table, numbered from 1 as ``day_no``.

    Dates without a load are not numbered, so consecutive numbers are consecutive load days. The list
    grows by at most one entry per day regardless of table size, so it is safe to collect and broadcast.
    """

    unix_dates: tuple[int, ...]

    @classmethod
    def of(cls, history_df: DataFrame) -> LoadDays:
        """Collect the distinct load dates, reading only ``updated_at``."""
        date_rows = (
            history_df.select(unix_date(utc_date("updated_at"))).distinct().collect()
        )
        return cls(tuple(sorted(day for (day,) in date_rows)))

    def __len__(self) -> int:
        return len(self.unix_dates)

    def number(self, df: DataFrame, date_col: Column | str) -> DataFrame:
        """Add the ``day_no`` corresponding to ``date_col``."""
        calendar_df = create_local_df(
            df.sparkSession, enumerate(self.unix_dates, 1), "day_no int, _date int"
        )
        return (
            df.withColumn("_date", unix_date(date_col))
            .join(broadcast(calendar_df), "_date")
            .drop("_date")
        )

    def date(self, day_no: Column | str) -> Column:
        """Return the date corresponding to ``day_no``."""
        dates = lit(list(self.unix_dates)).cast("array<int>")
        return date_from_unix_date(get(dates, as_column(day_no) - 1))

    def fill(self, df: DataFrame, key: str, first_no: Column) -> DataFrame:
        """Return one row per key and load day, starting at the aggregate ``first_no`` and filling gaps with 0.

        ``df`` contains the key, ``day_no`` and additive measures. The measures are summed per key
        and day, and days after the last load day are dropped.
        """
        measures = [name for name in df.columns if name not in (key, "day_no")]
        sums = struct(*(F.sum(name).alias(name) for name in measures))
        totals_df = df.groupBy(key, "day_no").agg(sums.alias("_day"))
        series_df = totals_df.groupBy(key).agg(
            first_no.alias("_first_no"),
            map_from_entries(collect_list(struct("day_no", "_day"))).alias("_days"),
        )
        dense_df = series_df.withColumn(
            "day_no", explode(sequence("_first_no", lit(len(self))))
        )
        day_sums = try_element_at("_days", "day_no")
        return dense_df.select(
            key,
            "day_no",
            *(coalesce(day_sums[name], lit(0)).alias(name) for name in measures),
        )
