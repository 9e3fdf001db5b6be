"""Column expressions for grades and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnotnull, try_divide, when

from rollbook.functions import as_column


def grade_to_decimal(grade: Column | str) -> Column:
    """Cast a source grade to two decimal places, rounding half away from zero; null beyond ±999.99."""
    return as_column(grade).try_cast("decimal(5,2)")


def grade_to_double(grade: Column | str) -> Column:
    """Cast a grade to double, for charts and models."""
    return as_column(grade).try_cast("double")


def is_percentage(grade: Column | str) -> Column:
    """Check whether a grade is between 0 and 100. A few courses grade in points, and some grades are invalid."""
    return as_column(grade).between(0, 100)


def safe_mean(total: Column, count: Column) -> Column:
    """Divide an exact sum by a count; null if the count is zero. ``avg`` would limit decimals to six places."""
    return try_divide(total.cast("double"), count)


def greatest_strict(left: Column | str, right: Column | str) -> Column:
    """Return the greater of two values, or null if either is null."""
    return when(isnotnull(left) & isnotnull(right), greatest(left, right))
