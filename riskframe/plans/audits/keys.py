"""Referential integrity and coverage checks for the join keys linking history tables to applicants and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.combine import join_rollups, union_tables
from riskframe.operators.features import FeatureTable
from riskframe.operators.profiling import key_audit
from riskframe.operators.rollup import Statistic, rollup, row_count
from riskframe.plans.features.applications import SOURCE_COLUMN, union_applications
from riskframe.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY, HISTORY_TABLES
from riskframe.sources.tables import read_tables

_HISTORY_TABLES = {
    "prev": "previous_application",
    "pos": "pos_cash_balance",
    "instal": "installments_payments",
    "cc": "credit_card_balance",
}


def input_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report key skew, orphan rows, parents without child rows and duplicate rows for each history table."""
    tables = read_tables(spark, folder)
    applications = union_applications(tables)
    audits = {}
    for name in HISTORY_TABLES:
        parent_df, key = (
            (tables["bureau"], BUREAU_LOAN_KEY)
            if name == "bureau_balance"
            else (applications, APPLICANT_KEY)
        )
        audits[name] = key_audit(tables[name], parent_df, key).select(
            F.lit(key).alias("key_column"), "*"
        )
    return union_tables(audits, "table_name")


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each applicant's rows per history table (null if none), to identify thin-file applicants."""
    tables = read_tables(spark, folder)
    month_counts = rollup(
        tables["bureau_balance"], BUREAU_LOAN_KEY, [row_count("month")]
    )
    loans = join_rollups(
        FeatureTable(tables["bureau"]), [month_counts], BUREAU_LOAN_KEY
    ).frame
    counts = [
        rollup(
            loans,
            APPLICANT_KEY,
            [row_count("bureau"), Statistic("months", "sum", "month_count")],
        ),
        *(
            rollup(tables[name], APPLICANT_KEY, [row_count(prefix)])
            for prefix, name in _HISTORY_TABLES.items()
        ),
    ]
    count_columns = [row_count(prefix).name for prefix in ("bureau", *_HISTORY_TABLES)]
    return join_rollups(
        FeatureTable(union_applications(tables)), counts, APPLICANT_KEY
    ).frame.select(
        SOURCE_COLUMN,
        APPLICANT_KEY,
        *count_columns,
        F.nullifzero("months").alias("bureau_month_count"),
        sum(F.col(column).isNotNull().cast("int") for column in count_columns).alias(
            "history_sources"
        ),
    )
