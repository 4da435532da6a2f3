"""Predict semester outcomes and student dropout.

Each job fits a model on a training set, saves it, scores with the reloaded model and evaluates it
on a holdout set.
"""

import logging
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, sqrt

from marklake.functions.conditions import is_not_deleted
from marklake.models.linear import LinearModel, fit_least_squares, fit_logistic
from marklake.operators.keyed import first_per_key
from marklake.schemas import ATTENDANCE_COLUMNS
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table

log = logging.getLogger(__name__)

# Features available before the final exam.
COURSEWORK = (
    "quiz1_marks",
    "quiz2_marks",
    "quiz3_marks",
    "midterm_marks",
    "previous_gpa",
    *ATTENDANCE_COLUMNS,
)

# Use few features, because dropouts are rare and individual marks would mostly add noise.
DROPOUT_FEATURES = ("grade_10", "previous_gpa", "attendance")

# Hold out one in every N students. Splitting by id keeps the split stable as the data grows.
HOLDOUT_MODULUS = 5


class Prediction(NamedTuple):
    """Scored rows and evaluation metrics for the holdout set."""

    rows: DataFrame
    quality: dict[str, float | None]


def predict_at_risk(features: DataFrame, model_table: Table) -> Prediction:
    """Predict each student's at-risk probability for the latest semester from coursework alone."""
    train, holdout = _hold_out_latest_semester(features, "label_at_risk")
    model = _save_and_reload(
        fit_logistic(train, COURSEWORK, "label_at_risk"), model_table
    )
    scored = (
        holdout.withColumn("risk_probability", model.probability())
        .withColumn("predicted_at_risk", (col("risk_probability") >= 0.5).cast("int"))
        .drop(*COURSEWORK)
    )
    metrics = _evaluate_classifier(scored, "label_at_risk", "risk_probability")
    log.info("at-risk classifier on the latest semester: %s", metrics)
    return Prediction(scored, metrics)


def forecast_finals(silver: DataFrame, model_table: Table) -> Prediction:
    """Predict each student's final exam mark for the latest semester."""
    train, holdout = _hold_out_latest_semester(silver, "final_marks")
    model = _save_and_reload(
        fit_least_squares(train, COURSEWORK, "final_marks"), model_table
    )
    scored = holdout.withColumn("predicted_final", model.value()).drop(*COURSEWORK)
    error = col("predicted_final") - col("final_marks")
    metrics_df = scored.agg(
        count("*").alias("rows"),
        sqrt(avg(error * error)).alias("root_mean_squared_error"),
        avg(F.abs(error)).alias("mean_absolute_error"),
    )
    metrics = metrics_df.first().asDict()
    log.info("final mark forecast on the latest semester: %s", metrics)
    return Prediction(scored, metrics)


def predict_dropout(
    silver: DataFrame, students: DataFrame, model_table: Table
) -> Prediction:
    """Predict each student's dropout probability from their first graded semester."""
    status = col("status")
    has_label = (col("role") == "student") & status.isin(
        "active", "graduated", "inactive"
    )
    labels = students.filter(is_not_deleted() & has_label).select(
        "student_id",
        (col("student_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        (status == "inactive").cast("int").alias("dropped_out"),
    )
    first_semesters = (
        first_per_key(silver, ["student_id"], "semester")
        .withColumn("attendance", least("attendance_ratio", lit(1.0)))
        .select("student_id", *DROPOUT_FEATURES)
    )
    examples = checkpoint(labels.join(first_semesters, "student_id"))
    fitted = fit_logistic(
        examples.filter(~col("held_out")), DROPOUT_FEATURES, "dropped_out"
    )
    model = _save_and_reload(fitted, model_table)
    scored = examples.withColumn("dropout_probability", model.probability()).drop(
        *DROPOUT_FEATURES
    )
    metrics = _evaluate_classifier(
        scored.filter("held_out"), "dropped_out", "dropout_probability"
    )
    log.info("dropout model on the held-out students: %s", metrics)
    return Prediction(scored, metrics)


def _hold_out_latest_semester(
    records: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(records.select("student_id", "semester", target, *COURSEWORK))
    is_latest = col("semester") == examples.agg(F.max("semester")).first()[0]
    return examples.filter(~is_latest), examples.filter(is_latest)


def _save_and_reload(model: LinearModel, table: Table) -> LinearModel:
    model.save(table)
    return LinearModel.load(table)


def _evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    error = col(probability_col) - col(label_col)
    metrics_df = scored.agg(
        count("*").alias("rows"),
        count_if(col(label_col) == 1).alias("positives"),
        avg(error * error).alias("mean_squared_error"),
    )
    metrics = metrics_df.first().asDict()
    has_both_classes = 0 < metrics["positives"] < metrics["rows"]
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    )
    return {
        **metrics,
        "area_under_roc": evaluator.evaluate(scored) if has_both_classes else None,
    }
