"""Column profiles of the input tables: missing values, ranges, categories and values affected by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import audit_rules
from riskframe.operators.combine import union_tables
from riskframe.operators.encoding import category_counts
from riskframe.operators.profiling import missing_profile, value_ranges
from riskframe.plans.features.applications import (
    SENTINEL_VALUE_RULES,
    NEW_APPLICATION_RULES,
    SOURCE_COLUMN,
    INTEGER_CATEGORICAL_COLUMNS,
)
from riskframe.plans.features.bureau import OUTLIER_RULES
from riskframe.plans.features.cards import NEGATIVE_DRAWING_RULES
from riskframe.plans.features.previous import MISSING_DATE_RULES
from riskframe.sources.schemas import APPLICATION_TABLES
from riskframe.sources.tables import read_tables

CLEANING_RULES = {
    "application": SENTINEL_VALUE_RULES,
    "application_test": NEW_APPLICATION_RULES,
    "bureau": OUTLIER_RULES,
    "previous_application": MISSING_DATE_RULES,
    "credit_card_balance": NEGATIVE_DRAWING_RULES,
}


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan table's columns that contain null or NaN values, ranked by most missing values."""
    return missing_profile(read_tables(spark, folder))


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw min and max of every numeric column, to spot sentinel values and downcasting candidates."""
    tables = read_tables(spark, folder)
    return union_tables(
        {name: value_ranges(table) for name, table in tables.items()}, "table_name"
    )


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each categorical column's ordered values with counts. Its cardinality is its encoded width."""
    integer_categoricals = dict.fromkeys(
        APPLICATION_TABLES, INTEGER_CATEGORICAL_COLUMNS
    )
    return category_counts(read_tables(spark, folder), integer_categoricals)


def cleaning_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values each cleaning rule would change, using the same rules as the feature jobs."""
    tables = read_tables(
        spark, folder, ["application_train", *CLEANING_RULES.keys() - {"application"}]
    )
    tables["application"] = union_tables(
        {name: tables[name] for name in APPLICATION_TABLES}, SOURCE_COLUMN
    )
    return union_tables(
        {
            name: audit_rules(tables[name], rules)
            for name, rules in CLEANING_RULES.items()
        },
        "table_name",
    )
