"""Evaluate scores and features against the target, and export averaged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import array_mean, probability
from riskframe.operators.encoding import NULL_CATEGORY_LABEL
from riskframe.operators.metrics import (
    approx_auc,
    feature_aucs,
    loss_and_accuracy,
    roc_auc,
)
from riskframe.plans.features.matrix import load_matrix
from riskframe.sources.predictions import read_predictions, write_predictions
from riskframe.sources.schemas import TARGET
from riskframe.sources.tables import read_table
from riskframe.storage import ScratchFolder, create_small_dataframe

EXTERNAL_SCORE_COLUMNS = ("ext_score_1", "ext_score_2", "ext_score_3")


def roc_auc_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact AUC of each external score, per occupation and across all applicants."""
    scopes_expr = f"stack(2, 'group', coalesce(occupation, '{NULL_CATEGORY_LABEL}'), 'pooled', 'all') AS (scope, group_name)"
    scores_df = _scores(spark, folder, "occupation").selectExpr("*", scopes_expr)
    auc_df = roc_auc(scores_df, TARGET, "score", ["score_name", "scope", "group_name"])
    return _add_missing_score_rows(auc_df).fillna(
        {"scope": "pooled", "group_name": "all", "positives": 0, "negatives": 0}
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the AUC of each external score to within 0.002, using sketches to avoid a sort."""
    auc_df = approx_auc(
        _load_score_probabilities(spark, folder), TARGET, "score", ["score_name"]
    )
    return (
        _add_missing_score_rows(auc_df)
        .fillna(0, ["positives", "negatives"])
        .withColumnRenamed("auc", "approx_auc")
    )


def logloss_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log loss and accuracy of each external score, treated as the probability of payment difficulties."""
    metrics_df = loss_and_accuracy(
        _load_score_probabilities(spark, folder), TARGET, "score", ["score_name"]
    )
    return _add_missing_score_rows(metrics_df).fillna(0, ["row_count"])


def feature_auc_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's univariate AUC to identify strong features, uninformative ones and target leakage."""
    return feature_aucs(load_matrix(spark, folder).vectors(), TARGET)


def prediction_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mean of each test applicant's valid external scores as a prediction file, and read it back."""
    mean_score = array_mean(
        F.array(*(probability(F.col(column)) for column in EXTERNAL_SCORE_COLUMNS))
    )
    path = ScratchFolder(spark, "export") / "predictions"
    write_predictions(
        read_table(spark, folder, "application_test").withColumn(
            "probability", mean_score
        ),
        path,
    )
    return read_predictions(spark, path)


def _scores(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    train_df = read_table(spark, folder, "application_train")
    return train_df.unpivot(
        [TARGET, *extra_columns], list(EXTERNAL_SCORE_COLUMNS), "score_name", "score"
    )


def _load_score_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder).withColumn("score", probability(F.col("score")))


def _add_missing_score_rows(metrics_df: DataFrame) -> DataFrame:
    """Add a row of null metrics for each score that is missing for all applicants."""
    score_names_df = create_small_dataframe(
        metrics_df.sparkSession, zip(EXTERNAL_SCORE_COLUMNS), "score_name string"
    )
    return score_names_df.join(metrics_df, "score_name", "left")
