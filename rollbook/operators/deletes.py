"""Referential actions for deletes: restrict and cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from rollbook.operators.skew import skew_join
from rollbook.schemas import USER_COURSE_KEY


def anti_join(df: DataFrame, excluded_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df`` with no match in ``excluded_df`` on ``join_key``."""
    return skew_join(
        df, excluded_df.select(join_key).distinct(), join_key, "left_anti"
    ).select(*df.columns)


def with_reference_count(
    ids_df: DataFrame, child_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``ids_df``, counting the rows of ``child_df`` that match on ``join_key``."""
    counts_df = child_df.groupBy(join_key).agg(count("*").alias(output_col))
    return ids_df.join(counts_df, join_key, "left").fillna(0, subset=output_col)


def restrict_deletes(
    ids_df: DataFrame, history_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Determine which of the distinct ``id`` values can be deleted, blocking those referenced by ``foreign_key``.

    Returns each id with its ``history_rows`` count and an ``outcome`` of ``deleted`` or ``blocked``.
    """
    counts_df = with_reference_count(
        ids_df, history_df.select(col(foreign_key).alias("id")), "id", "history_rows"
    )
    return counts_df.withColumn(
        "outcome", when(col("history_rows") > 0, "blocked").otherwise("deleted")
    )


def delete_cascade(grades: DataFrame, deleted_enrolments: DataFrame) -> DataFrame:
    """Return the grades that remain after cascading the enrolment deletes.

    Grades reference enrolments through separate foreign keys on user and course. Deleting an enrolment
    therefore deletes all grades for its user and all grades for its course, including those of other users.
    """
    for column in USER_COURSE_KEY:
        grades = anti_join(grades, deleted_enrolments, column)
    return grades
