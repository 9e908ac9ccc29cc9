"""Split-based feature importance reports for logged cross-validation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.importance import importance_chart, ranked_features
from riskframe.sources.tables import read_table


def mean_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's mean importance across folds and its rank within each run."""
    return ranked_features(read_table(spark, folder, "fold_importances"), ["run_id"])


def top_feature_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's importance chart data: ranked per-fold rows for its top 40 features."""
    chart_df = importance_chart(
        read_table(spark, folder, "fold_importances"), ["run_id"]
    )
    return chart_df.select(
        "run_id", "fold", "feature", "importance", "feature_rank", "row_rank"
    )
