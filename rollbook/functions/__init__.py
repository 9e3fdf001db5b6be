"""Column expressions for names, timestamps and grades, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
