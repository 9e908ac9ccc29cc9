"""Early stopping reports for logged cross-validation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import nan_to_null, probability
from riskframe.operators.stopping import mean_curves, find_early_stopping_points
from riskframe.plans.presets import (
    GRID_EARLY_STOPPING_PATIENCE,
    EARLY_STOPPING_PATIENCE,
)
from riskframe.sources.tables import read_table


def early_stopping_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stopping round and the best round for each fold of each run."""
    curves_df = read_table(spark, folder, "validation_curves").filter(
        nan_to_null(F.col("auc")).isNotNull()
    )
    return find_early_stopping_points(
        curves_df.distinct(), ["run_id", "fold"], [EARLY_STOPPING_PATIENCE]
    ).drop("patience")


def cv_mean_curve_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best AUC and round count of each run's mean curve, as a search would, for both patience values."""
    curves_df = read_table(spark, folder, "validation_curves").filter(
        probability(F.col("auc")).isNotNull()
    )
    mean_curves_df = mean_curves(curves_df.distinct(), ["run_id"])
    return find_early_stopping_points(
        mean_curves_df,
        ["run_id", "fold_count"],
        [GRID_EARLY_STOPPING_PATIENCE, EARLY_STOPPING_PATIENCE],
    ).select(
        "run_id",
        "patience",
        "fold_count",
        F.col("best_round").alias("n_estimators"),
        F.col("best_auc").alias("auc_score"),
        "stop_round",
        "stopped_early",
    )
