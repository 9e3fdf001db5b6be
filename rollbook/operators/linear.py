"""Iterative solver for linear systems with vectors represented as DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.sources.scratch import ScratchSpace

MAX_ITERATIONS = 1000


def conjugate_gradient(
    scratch: ScratchSpace,
    key: str,
    system: DataFrame,
    multiply: Callable[[DataFrame], DataFrame],
    ridge: float,
    tolerance: float,
) -> DataFrame:
    """Solve ``(A + ridge) x = b`` for a symmetric, positive semi-definite ``A``.

    Vectors are DataFrames with ``key`` and ``value`` columns. ``system`` is ``b`` with an extra
    ``scale`` column, a positive estimate of the matrix diagonal used as the preconditioner. ``multiply``
    applies ``A`` to a vector. The absolute error of each entry in the result is at most ``tolerance``.

    Each iteration materialises one table, and the sums needed for the next update are computed during that write.

    Raises:
        ArithmeticError: If the solver does not converge within ``MAX_ITERATIONS`` iterations.
    """
    x, residual, direction, product, scale = map(
        col, ("x", "residual", "direction", "product", "scale")
    )
    state_df = scratch.keep(
        system.select(
            key,
            "scale",
            lit(0.0).alias("x"),
            col("value").alias("residual"),
            (col("value") / scale).alias("direction"),
        )
    )
    for _ in range(MAX_ITERATIONS):
        product_df = state_df.join(
            multiply(state_df.select(key, direction.alias("value"))), key
        )
        state_df, sums = scratch.keep_and_measure(
            product_df.withColumn("product", col("value") + ridge * direction).drop(
                "value"
            ),
            curvature=F.sum(direction * product),
            rr=F.sum(residual * residual),
            rp=F.sum(residual * product),
            pp=F.sum(product * product),
            scaled_rr=F.sum(residual * residual / scale),
            scaled_rp=F.sum(residual * product / scale),
            scaled_pp=F.sum(product * product / scale),
        )
        if not sums["curvature"]:
            return state_df.select(key, x.alias("value"))
        step_size = sums["scaled_rr"] / sums["curvature"]

        # Derive the squared norm of the next residual from these sums to avoid another pass over the data.
        next_rr = sums["rr"] - 2 * step_size * sums["rp"] + step_size**2 * sums["pp"]
        if math.sqrt(abs(next_rr)) <= ridge * tolerance:
            return state_df.select(key, (x + step_size * direction).alias("value"))
        next_scaled_rr = (
            sums["scaled_rr"]
            - 2 * step_size * sums["scaled_rp"]
            + step_size**2 * sums["scaled_pp"]
        )
        next_residual = residual - step_size * product
        state_df = state_df.select(
            key,
            "scale",
            (x + step_size * direction).alias("x"),
            next_residual.alias("residual"),
            (
                next_residual / scale + next_scaled_rr / sums["scaled_rr"] * direction
            ).alias("direction"),
        )
    raise ArithmeticError(
        f"No solution to within {tolerance} after {MAX_ITERATIONS} steps."
    )
