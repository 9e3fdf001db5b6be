"""Fold assignment for cross-fitting: each row is scored by a model trained on the other folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64


def assign_fold(keys: tuple[str, ...], num_folds: int) -> Column:
    """Return a zero-based fold index. It is a hash of the key columns, so it is deterministic across runs."""
    if num_folds < 2:
        raise ValueError("Cross-fitting needs at least two folds.")
    return pmod(xxhash64(*keys), lit(num_folds)).cast("int")
