"""Course grade prediction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
)

from rollbook.functions.values import grade_to_double, is_percentage
from rollbook.operators.latest import current_grades, current_students
from rollbook.operators.skew import skew_join
from rollbook.plans.models.folds import assign_fold
from rollbook.schemas import USER_COURSE_KEY
from rollbook.sources.parquet import write_result
from rollbook.sources.scratch import materialize, workspace
from rollbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Pseudo-count that shrinks each user or course effect towards zero, as if it had this many extra average grades.
SHRINKAGE = 1.0
# Fallback prediction when there is no training data.
GRADE_SCALE_MIDPOINT = 50.0


def predict_course_grade(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str | None = None,
    folds: int = 5,
    sweeps: int = 2,
) -> DataFrame:
    """Predict each current student's grade, alongside the current ``grade`` if it is between 0 and 100.

    A prediction is the mean grade plus a course effect and a user effect, fitted alternately for
    ``sweeps`` iterations. Each user-course pair is predicted from the other folds' grades to avoid
    target leakage. The models for all folds are fitted in the same passes over the data.
    Evaluation metrics are logged and written.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with workspace(spark) as scratch:
        grades = scratch.keep(
            current_grades(warehouse.recent_grades)
            .filter(is_percentage("grade"))
            .drop("graded_at")
        )
        other_folds = array_remove(
            lit(list(range(folds))), assign_fold(USER_COURSE_KEY, folds)
        )
        training = grades.withColumn("fold", explode(other_folds))
        means_by_fold = dict(
            training.groupBy("fold").agg(avg(grade_to_double("grade"))).collect()
        )
        fold_mean = get(
            lit(
                [means_by_fold.get(fold, GRADE_SCALE_MIDPOINT) for fold in range(folds)]
            ),
            "fold",
        )
        training = training.withColumn(
            "deviation", grade_to_double("grade") - fold_mean
        )

        effects: dict[str, DataFrame] = {}
        for key, other_key in [
            ("course_id", "user_id"),
            ("user_id", "course_id"),
        ] * sweeps:
            with_other_effects = _with_effects(
                training,
                {other_key: effects[other_key]} if other_key in effects else {},
            )
            effect = F.sum(col("deviation") - col("effects")) / (count("*") + SHRINKAGE)
            effects[key] = scratch.keep(
                with_other_effects.groupBy("fold", key).agg(effect.alias("effect"))
            )

        students = current_students(warehouse.recent_enrolments).join(
            grades, list(USER_COURSE_KEY), "left"
        )
        scored = _with_effects(
            students.withColumn("fold", assign_fold(USER_COURSE_KEY, folds)), effects
        )
        prediction = least(greatest(fold_mean + col("effects"), lit(0.0)), lit(100.0))
        predictions = materialize(
            scored.select(
                *USER_COURSE_KEY, "grade", prediction.alias("predicted_grade")
            )
        )

    metrics = write_result(
        evaluate_predictions(predictions), out_dir, "grade_prediction_quality"
    )
    logger.info("Held-out grade predictions: %s", metrics.first().asDict())
    return predictions


def _with_effects(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Add an ``effects`` column with the sum of each row's fitted effects for its fold. Unseen keys contribute 0."""
    df = df.withColumn("effects", lit(0.0))
    for key, fitted_effects in effects.items():
        joined = skew_join(df, fitted_effects, ["fold", key], "left")
        df = joined.withColumn(
            "effects", col("effects") + coalesce("effect", lit(0.0))
        ).drop("effect")
    return df


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: ``graded`` (count), ``rmse`` and ``stddev_grade`` as a baseline."""
    error = col("predicted_grade") - grade_to_double("grade")
    return predictions.select(
        count("grade").alias("graded"),
        sqrt(avg(error * error)).alias("rmse"),
        stddev_pop("grade").alias("stddev_grade"),
    )
