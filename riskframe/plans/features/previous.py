"""Features from an applicant's previous applications to this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import ratio, replace_infinity
from riskframe.operators.cleaning import CleaningRule, apply_cleaning_rules
from riskframe.operators.encoding import (
    indicator_array,
    one_hot_array,
    fit_string_vocabulary,
)
from riskframe.operators.features import CATEGORY, FeatureTable
from riskframe.operators.rollup import rollup_with_categories, build_statistics
from riskframe.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY
from riskframe.sources.tables import read_table

# The sentinel value for a missing date, and the columns that use it.
MISSING_DATE_SENTINEL = 365243
DATE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)
MISSING_DATE_RULES = tuple(
    CleaningRule(column, "equals", MISSING_DATE_SENTINEL) for column in DATE_COLUMNS
)

# Application-to-credit ratio used when a nonzero amount was requested but the credit amount is zero.
ZERO_CREDIT_FALLBACK_RATIO = 100

# Aggregations over each applicant's previous applications.
PREVIOUS_AGGREGATIONS = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
    "days_last_due_1st_version": ("min", "max", "mean"),
    "days_last_due": ("min", "max", "mean"),
}


def clean_previous_applications(previous_df: DataFrame) -> DataFrame:
    """Replace sentinel dates with null and add the application-to-credit ratio ``app_credit_perc``."""
    app_credit_ratio = ratio(F.col("amt_application"), F.col("amt_credit"))
    return apply_cleaning_rules(previous_df, MISSING_DATE_RULES).withColumn(
        "app_credit_perc",
        replace_infinity(app_credit_ratio, ZERO_CREDIT_FALLBACK_RATIO),
    )


def build_previous_features(
    previous_df: DataFrame, null_category: bool = True, categories: bool = True
) -> FeatureTable:
    """Aggregate each applicant's previous applications into numeric statistics and category shares."""
    cleaned_df = clean_previous_applications(previous_df)
    statistics = build_statistics(PREVIOUS_AGGREGATIONS, "prev")
    vocabulary = fit_string_vocabulary(previous_df, categories)
    return rollup_with_categories(
        cleaned_df,
        APPLICANT_KEY,
        statistics,
        vocabulary,
        "prev",
        null_category=null_category,
    )


def previous_application_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each previous application's cleaned dates and application-to-credit ratio."""
    cleaned_df = clean_previous_applications(
        read_table(spark, folder, "previous_application")
    )
    return cleaned_df.select(
        PREVIOUS_LOAN_KEY, APPLICANT_KEY, *DATE_COLUMNS, "app_credit_perc"
    )


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return 36 statistics per applicant on the amounts, terms and dates of previous applications."""
    return build_previous_features(
        read_table(spark, folder, "previous_application"), categories=False
    ).frame


def previous_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each applicant's previous applications in each category of every string column."""
    features = build_previous_features(
        read_table(spark, folder, "previous_application")
    )
    return features.only(CATEGORY).long(value_as="share")


def one_hot_null_category(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the string columns of each previous application, with a null indicator per column."""
    previous_df = read_table(spark, folder, "previous_application")
    encoded = one_hot_array(
        previous_df, fit_string_vocabulary(previous_df), null_category=True
    )
    indicators = indicator_array(encoded).alias(
        "indicators", metadata={"names": encoded.names}
    )
    return encoded.frame.select(PREVIOUS_LOAN_KEY, indicators)
