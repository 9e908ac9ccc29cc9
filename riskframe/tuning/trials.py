"""Pivot and rank logged trials (``trial_id``, ``params``, ``n_estimators``, ``loss``) from multiple searches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite, nan_to_null
from riskframe.operators.ordering import with_rank


def pivot_trial_params(trials_df: DataFrame, param_names: Iterable[str]) -> DataFrame:
    """Add one column per parameter with the value of its last entry in ``params``, or null if that is not finite."""
    reversed_df = trials_df.withColumns(
        {"_names": F.reverse("params.param"), "_amounts": F.reverse("params.amount")}
    )
    indices = {
        name: F.array_position("_names", name).cast("int") - 1 for name in param_names
    }
    pivoted_df = reversed_df.withColumns(
        {name: F.get("_amounts", index) for name, index in indices.items()}
    )
    return pivoted_df.withColumns({name: finite(F.col(name)) for name in indices}).drop(
        "_names", "_amounts"
    )


def rank_trials(trials_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return finished trials with ``auc_score`` and ``trial_rank``, breaking ties by lowest ``trial_id``."""
    finished_df = trials_df.filter(_is_finished()).withColumn(
        "auc_score", 1 - F.col("loss")
    )
    return with_rank(finished_df, group_cols, ["loss", "trial_id"], "trial_rank")


def select_best_trials(trials_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each search's trial counts and best trial. The best-trial columns are null if no trial finished."""
    best_trial = F.min(
        F.when(_is_finished(), F.struct("loss", "trial_id", "n_estimators"))
    )
    return trials_df.groupBy(*group_cols).agg(
        F.count("*").alias("trial_count"),
        F.count_if(_is_finished()).alias("finished_count"),
        best_trial.trial_id.alias("best_trial_id"),
        (1 - best_trial.loss).alias("auc_score"),
        best_trial.n_estimators.alias("n_estimators"),
    )


def _is_finished() -> Column:
    return nan_to_null(F.col("loss")).isNotNull()
