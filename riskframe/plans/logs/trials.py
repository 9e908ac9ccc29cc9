"""Parameters and results of logged hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.presets import PARAM_GRID, SEED, TPE_SPACE, TUNED_PARAMETERS
from riskframe.sources.tables import read_table
from riskframe.tuning.space import coerce_parameters, sample_space, with_grid_point
from riskframe.tuning.trials import select_best_trials, rank_trials, pivot_trial_params

CANDIDATES_PER_SEARCH = 1000


def parameter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each queued grid position into its hyperparameter values."""
    queued_df = read_table(spark, folder, "tuning_trials").filter(
        "grid_position IS NOT NULL"
    )
    return with_grid_point(
        queued_df.select("trial_id", "grid_position"), "grid_position", PARAM_GRID
    )


def parameter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 1,000 reproducible random candidates for each TPE search."""
    searches_df = (
        read_table(spark, folder, "tuning_trials")
        .filter("search_kind = 'tpe'")
        .select("search_id")
    )
    return sample_space(searches_df.distinct(), TPE_SPACE, CANDIDATES_PER_SEARCH, SEED)


def trial_parameter_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce each trial's proposed values to the hyperparameters the tree trainer would receive."""
    proposals_df = read_table(spark, folder, "tuning_trials").filter(
        "params IS NOT NULL"
    )
    return coerce_parameters(pivot_trial_params(proposals_df, TUNED_PARAMETERS)).select(
        "trial_id", *TUNED_PARAMETERS
    )


def trials_wide_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the completed trials of each search, with one column per parameter."""
    trials_df = pivot_trial_params(
        read_table(spark, folder, "tuning_trials"), TUNED_PARAMETERS
    )
    columns = ["trial_id", "search_id", *TUNED_PARAMETERS, "n_estimators", "loss"]
    return rank_trials(trials_df.select(*columns), ["search_id"]).drop("loss")


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best trial of each search."""
    return select_best_trials(read_table(spark, folder, "tuning_trials"), ["search_id"])
