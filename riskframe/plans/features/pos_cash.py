"""Features from the monthly balances of previous point-of-sale (POS) and cash loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.encoding import fit_string_vocabulary
from riskframe.operators.features import FeatureTable
from riskframe.operators.partial_rollup import PartialRollup
from riskframe.operators.rollup import (
    Statistic,
    rollup_with_categories,
    row_count,
    build_statistics,
)
from riskframe.sources.rollup_table import RollupTable
from riskframe.sources.schemas import APPLICANT_KEY
from riskframe.sources.tables import read_table

# Aggregations over each applicant's monthly balances.
BALANCE_STATISTICS = {
    "months_balance": ("max", "min", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
POS_ROLLUP = (*build_statistics(BALANCE_STATISTICS, "pos"), row_count("pos"))


def build_pos_cash_features(
    balances_df: DataFrame, null_category: bool = True, categories: bool = True
) -> FeatureTable:
    """Aggregate history span, days past due and status shares across all loans of each applicant."""
    vocabulary = fit_string_vocabulary(balances_df, categories)
    return rollup_with_categories(
        balances_df,
        APPLICANT_KEY,
        POS_ROLLUP,
        vocabulary,
        "pos",
        null_category=null_category,
    )


def stored_pos_cash_features(spark: SparkSession, path: str) -> RollupTable:
    """Return the rollup table of numeric features, which also tracks each applicant's first and last batch ID."""
    batch_stats = [
        Statistic("first_delivery", "min", "delivery"),
        Statistic("last_delivery", "max", "delivery"),
    ]
    return RollupTable(
        spark, path, PartialRollup([APPLICANT_KEY], [*POS_ROLLUP, *batch_stats])
    )


def merge_pos_cash_delivery(balances_df: DataFrame, batch_id: int, path: str) -> bool:
    """Merge a batch of balances into the stored features. Return False if the batch was already merged."""
    table = stored_pos_cash_features(balances_df.sparkSession, path)
    return table.merge(
        table.rollup.pieces(balances_df.withColumn("delivery", F.lit(batch_id))),
        batch_id,
    )


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return POS and cash loan features in long format, one row per applicant and feature."""
    return build_pos_cash_features(read_table(spark, folder, "pos_cash_balance")).long()
