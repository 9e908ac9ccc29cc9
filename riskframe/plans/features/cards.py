"""Features derived from the monthly balances of previous credit cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import CleaningRule, apply_cleaning_rules
from riskframe.operators.encoding import fit_string_vocabulary
from riskframe.operators.features import FeatureTable, numeric_columns
from riskframe.operators.rollup import (
    rollup_with_categories,
    row_count,
    build_statistics,
)
from riskframe.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY
from riskframe.sources.tables import read_table

# Negative drawing amounts are invalid.
NEGATIVE_DRAWING_RULES = (
    CleaningRule("amt_drawings_atm_current", "below", 0),
    CleaningRule("amt_drawings_current", "below", 0),
)

# Aggregates computed for every credit card column.
CARD_STATISTICS = ("min", "max", "mean", "sum", "var")


def build_card_features(
    balances: DataFrame, null_category: bool = True, categories: bool = True
) -> FeatureTable:
    """Build five per-applicant statistics for each numeric column and indicator. Columns are selected by data type."""
    numeric_cols = numeric_columns(balances, exclude=[APPLICANT_KEY, PREVIOUS_LOAN_KEY])
    cleaned = apply_cleaning_rules(balances, NEGATIVE_DRAWING_RULES)
    vocabulary = fit_string_vocabulary(balances, categories)
    statistics = [
        *build_statistics(dict.fromkeys(numeric_cols, CARD_STATISTICS), "cc"),
        row_count("cc"),
    ]
    return rollup_with_categories(
        cleaned,
        APPLICANT_KEY,
        statistics,
        vocabulary,
        "cc",
        CARD_STATISTICS,
        null_category,
    )


def credit_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return credit card features in long format, with one row per applicant and feature."""
    return build_card_features(read_table(spark, folder, "credit_card_balance")).long()
