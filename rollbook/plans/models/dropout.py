"""Student dropout prediction."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    get,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    unix_seconds,
    when,
)

from rollbook.functions.times import (
    epoch_to_datetime,
    start_of_day,
    utc_date,
    from_utc_ntz,
)
from rollbook.functions.values import grade_to_double, is_percentage
from rollbook.operators.dimensions import filter_students
from rollbook.operators.latest import current_grades
from rollbook.operators.skew import skew_join
from rollbook.plans.models.folds import assign_fold
from rollbook.schemas import USER_COURSE_KEY
from rollbook.session import run_concurrently
from rollbook.sources.parquet import create_local_df, write_result
from rollbook.sources.scratch import materialize
from rollbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Per-enrolment features from the first day of history. The model also uses their per-user means.
BASE_FEATURES = ("never_visited", "log_idle_days", "ungraded", "grade")
FEATURES = (*BASE_FEATURES, *(f"user_{name}" for name in BASE_FEATURES))


def predict_dropout(
    spark: SparkSession, warehouse_dir: str, out_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Predict the ``risk`` that each student enrolled on the first day of history has ``dropped`` by the last.

    Scores come from a logistic regression on first-day access times and grades, trained only on
    users in other folds. Evaluation metrics for these out-of-fold scores are logged and written.
    """
    examples = materialize(
        _build_examples(Warehouse(spark, warehouse_dir)).withColumn(
            "fold", assign_fold(("user_id",), folds)
        )
    )
    log_odds = run_concurrently(
        spark,
        *(partial(_fit, examples.filter(col("fold") != fold)) for fold in range(folds)),
    )
    risk = 1 / (1 + exp(-get(array(*log_odds), "fold")))
    scores = examples.select(*USER_COURSE_KEY, "dropped", risk.alias("risk"))
    write_result(evaluate_risk_scores(scores), out_dir, "dropout_quality")
    return scores


def _filter_by_day(history: DataFrame, day: date | None) -> DataFrame:
    updated_at = col("updated_at")
    return history.filter(
        (updated_at >= start_of_day(lit(day)))
        & (updated_at < start_of_day(date_add(lit(day), 1)))
    )


def _build_examples(warehouse: Warehouse) -> DataFrame:
    history = warehouse.enrolment_history
    first_day, last_day = history.select(
        utc_date(F.min("updated_at")), utc_date(F.max("updated_at"))
    ).first()
    students = (
        filter_students(_filter_by_day(history, first_day))
        .groupBy(*USER_COURSE_KEY)
        .agg(
            F.max("updated_at").alias("updated_at"),
            F.max("last_access").alias("last_access"),
        )
    )
    grades = current_grades(_filter_by_day(warehouse.grade_history, first_day)).filter(
        is_percentage("grade")
    )
    retained = (
        _filter_by_day(history, last_day)
        .select(*USER_COURSE_KEY, lit(True).alias("stayed"))
        .distinct()
    )

    # The source platform uses epoch 0 as a sentinel for "never accessed".
    last_access = when(
        col("last_access") > epoch_to_datetime(lit(0)), from_utc_ntz("last_access")
    )
    idle_days = greatest(
        (unix_seconds("updated_at") - unix_seconds(last_access)) / 86_400, lit(0.0)
    )
    enrolment_features = (
        students.join(grades, list(USER_COURSE_KEY), "left")
        .join(retained, list(USER_COURSE_KEY), "left")
        .select(
            *USER_COURSE_KEY,
            isnull("stayed").alias("dropped"),
            last_access.isNull().cast("double").alias("never_visited"),
            log1p(idle_days).alias("log_idle_days"),
            isnull("grade").cast("double").alias("ungraded"),
            coalesce(grade_to_double("grade") - 50, lit(0.0)).alias("grade"),
        )
    )
    user_features = enrolment_features.groupBy("user_id").agg(
        *(avg(name).alias(f"user_{name}") for name in BASE_FEATURES)
    )
    return skew_join(enrolment_features, user_features, "user_id")


def _fit(training: DataFrame) -> Column:
    """Fit a logistic regression and return the dropout log-odds as a column expression over ``FEATURES``."""
    dropped_count, retained_count = training.select(
        count_if("dropped"), count_if(~col("dropped"))
    ).first()
    if not (dropped_count and retained_count):
        return log(lit((dropped_count + 1) / (retained_count + 1)))
    labelled = training.withColumn("label", col("dropped").cast("double"))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(assembled)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, lit(model.intercept))


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: ``students`` (count), ``share_dropped``, ``mean_risk`` and ``auc``."""
    labelled = scores.select("risk", col("dropped").cast("double").alias("label"))
    student_count, share_dropped, mean_risk = labelled.select(
        count("*"), avg("label"), avg("risk")
    ).first()
    exact_evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = (
        exact_evaluator.evaluate(labelled)
        if student_count and 0 < share_dropped < 1
        else None
    )
    metrics = (student_count, share_dropped, mean_risk, auc)
    logger.info(
        "Held-out dropout risks: %s students, share dropped %s, mean risk %s, AUC %s",
        *metrics,
    )
    schema = "students bigint, share_dropped double, mean_risk double, auc double"
    return create_local_df(scores.sparkSession, [metrics], schema)
