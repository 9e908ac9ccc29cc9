"""Binary classification metrics, computed per group. Label 1 is positive and 0 is negative.

Rows with a null label, or a null or NaN score, are excluded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import FLOAT_MAX, clamp, magnitude_cell
from riskframe.operators.features import explode_vectors, get_feature_names
from riskframe.operators.ordering import with_range_slice
from riskframe.storage import create_small_dataframe

PROBABILITY_CLIP = 1e-7


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group. The AUC is null with only one class.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. Pairs are never materialized: rows are counted per score, the counts are aggregated
    within slices of the score range, and the slices are then merged. Slice boundaries are sampled from the
    data, unless ``slice_by`` provides an order-preserving bucketing of the score that keeps slices small.
    """
    score_counts_df = (
        _filter_valid_rows(df, label, score)
        .groupBy(*by, score)
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
        .withColumn("wins", F.col("positives") / 2 * F.col("negatives"))
    )
    sliced_df = (
        with_range_slice(score_counts_df, [*by, score])
        if slice_by is None
        else score_counts_df.withColumn("_slice", slice_by)
    )
    partials_df = _merge_auc_partials(sliced_df, [*by, "_slice"], score)
    return _merge_auc_partials(partials_df, by, "_slice").select(
        *by, "positives", "negatives", _auc().alias("auc")
    )


def approx_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_error: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error``, in one pass that shuffles only a quantile sketch per class.

    Each class is summarised by evenly spaced quantiles of its scores. Their CDF differs from the true CDF by at
    most half a quantile step plus the sketch's rank error, and the AUC error is at most the sum of that bound
    over both classes. The bound is on ranks, so clustered or tied scores do not weaken it.
    """
    if not 0 < max_error < 1:
        raise ValueError(f"max_error must lie between 0 and 1, not {max_error}")
    num_quantiles = math.ceil(2 / max_error)
    levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    quantiles_df = (
        _filter_valid_rows(df, label, score)
        .groupBy(*by, label)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(score, levels, 4 * num_quantiles).alias("quantiles"),
        )
    )
    is_positive = F.col(label) == 1
    is_negative = F.col(label) == 0
    # Each quantile represents 1/num_quantiles of its class, so these counts are scaled up by ``num_quantiles``.
    score_counts_df = (
        quantiles_df.select(*by, label, "rows", F.explode("quantiles").alias(score))
        .groupBy(*by, score)
        .agg(
            F.sum(F.when(is_positive, F.col("rows")).otherwise(0)).alias("positives"),
            F.sum(F.when(is_negative, F.col("rows")).otherwise(0)).alias("negatives"),
        )
        .withColumn("wins", F.col("positives") / 2 * F.col("negatives"))
    )
    return _merge_auc_partials(score_counts_df, by, score).select(
        *by,
        F.expr(f"positives div {num_quantiles} AS positives"),
        F.expr(f"negatives div {num_quantiles} AS negatives"),
        _auc().alias("auc"),
    )


def feature_aucs(vectors_df: DataFrame, label: str) -> DataFrame:
    """Compute the exact univariate AUC of each feature in a packed table, ignoring its missing values.

    Values are compared as 32-bit floats, so that floating-point error in a mean does not break ties.
    """
    exploded_df = explode_vectors(vectors_df, label).withColumn(
        "value", F.col("value").cast("float")
    )
    bucket = magnitude_cell(clamp(F.col("value").cast("double"), -FLOAT_MAX, FLOAT_MAX))
    auc_df = roc_auc(exploded_df, label, "value", ["position"], slice_by=bucket)
    names_df = create_small_dataframe(
        vectors_df.sparkSession,
        enumerate(get_feature_names(vectors_df)),
        "position int, feature string",
    )
    return (
        names_df.join(auc_df, "position", "left")
        .fillna(0, ["positives", "negatives"])
        .drop("position")
    )


def loss_and_accuracy(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, mean cross-entropy (``log_loss``) and ``accuracy`` per group from probabilities.

    Probabilities are clipped so that the loss is always finite. A probability above 0.5 predicts class 1.
    """
    clipped = clamp(F.col(score), PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    is_positive = F.col(label) == 1
    return (
        _filter_valid_rows(df, label, score)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(-F.log(F.when(is_positive, clipped).otherwise(1 - clipped))).alias(
                "log_loss"
            ),
            F.avg(((F.col(score) > 0.5) == is_positive).cast("int")).alias("accuracy"),
        )
    )


def _filter_valid_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.filter(
        F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score)
    )


def _merge_auc_partials(
    partials_df: DataFrame, group: Sequence[str], order: str
) -> DataFrame:
    """Merge the counts of consecutive score ranges. Positives in a range outrank all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum("negatives").over(preceding_window), F.lit(0)
    ).cast("double")
    return (
        partials_df.withColumn(
            "wins", F.col("wins") + F.col("positives") * negatives_below
        )
        .groupBy(*group)
        .agg(
            *(
                F.coalesce(F.sum(c), F.lit(0)).alias(c)
                for c in ("positives", "negatives", "wins")
            )
        )
    )


def _auc() -> Column:
    return F.try_divide("wins", F.col("positives").cast("double") * F.col("negatives"))
