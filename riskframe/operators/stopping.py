"""Simulate early stopping on logged validation curves (``round_no``, ``auc``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import with_running_aggregate

MEAN_DECIMALS = 9
_SLICE_BITS = 14


def find_early_stopping_points(
    curves: DataFrame, group_cols: Sequence[str], patience_values: Sequence[int]
) -> DataFrame:
    """Return ``best_round``, ``best_auc``, ``stop_round`` and ``stopped_early`` per curve and ``patience``.

    The best round so far is the earliest with the highest AUC. Training stops at the first round at least
    ``patience`` rounds after it, so rounds missing from the log count towards the patience and rounds after
    the stop are ignored. A curve must have at most one row per round.
    """
    running_best = with_running_aggregate(
        curves,
        "max",
        F.struct("auc", (-F.col("round_no").cast("bigint")).alias("earliness")),
        group=group_cols,
        order=["round_no"],
        slice_by=F.shiftright("round_no", _SLICE_BITS),
    ).select(
        *group_cols,
        "round_no",
        (-F.col("running.earliness")).cast("int").alias("best_round"),
        F.col("running.auc").alias("best_auc"),
        F.explode(F.lit(list(patience_values))).alias("patience"),
    )
    patience_exhausted = F.col("round_no").cast("bigint") - F.col(
        "best_round"
    ) >= F.col("patience")

    def value_at_stop(column: str) -> Column:
        # These columns are non-decreasing along a curve, so min selects the first row and max the last.
        return F.coalesce(
            F.min(F.when(patience_exhausted, F.col(column))), F.max(column)
        )

    return running_best.groupBy(*group_cols, "patience").agg(
        value_at_stop("best_round").alias("best_round"),
        value_at_stop("best_auc").alias("best_auc"),
        value_at_stop("round_no").alias("stop_round"),
        F.bool_or(patience_exhausted).alias("stopped_early"),
    )


def mean_curves(curves: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each run's mean ``auc`` across folds and its ``fold_count``, for rounds present in every fold.

    A fold must have at most one row per round. Means are rounded so that ties do not depend on summation order.
    """
    fold_counts = curves.groupBy(*group_cols).agg(
        F.count_distinct("fold").cast("int").alias("fold_count")
    )
    means = curves.groupBy(*group_cols, "round_no").agg(
        F.count("*").alias("reports"), F.round(F.avg("auc"), MEAN_DECIMALS).alias("auc")
    )
    return (
        means.join(fold_counts, list(group_cols))
        .filter(F.col("reports") == F.col("fold_count"))
        .drop("reports")
    )
