"""Credit bureau features for loans at other lenders: monthly reports are aggregated by loan, then by applicant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.operators.cleaning import CleaningRule, apply_cleaning_rules
from riskframe.operators.combine import join_rollups
from riskframe.operators.encoding import (
    Vocabulary,
    indicator_sums,
    fit_string_vocabulary,
)
from riskframe.operators.features import CATEGORY, NUMERIC, FeatureTable, feature_array
from riskframe.operators.rollup import (
    Statistic,
    indicator_statistics,
    is_high_cardinality,
    rollup,
    rollup_with_categories,
    share_statistics,
    build_statistics,
)
from riskframe.session import run_concurrently
from riskframe.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY
from riskframe.sources.tables import read_table, read_tables

BUREAU_TABLES = ("bureau", "bureau_balance")

# Outlier thresholds for dates and amounts.
OUTLIER_RULES = (
    CleaningRule("days_credit_enddate", "below", -20_000),
    CleaningRule("days_enddate_fact", "below", -4_000),
    CleaningRule("amt_credit_max_overdue", "above", 10_000_000),
    CleaningRule("amt_credit_sum", "above", 10_000_000),
    CleaningRule("amt_credit_sum_debt", "below", 0, replacement=0),
    CleaningRule("amt_credit_sum_debt", "above", 50_000_000),
    CleaningRule("amt_annuity", "above", 10_000_000),
)

# Loan-level aggregates of monthly reports.
MONTH_STATISTICS = {"months_balance": ("min", "max", "size")}

# Applicant-level aggregates of loans.
LOAN_STATISTICS = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
}

# Applicant-level aggregates of the loan-level monthly statistics.
LOAN_MONTH_STATISTICS = {
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}

# SQL filter for each loan segment, keyed by feature prefix.
SEGMENTS = {
    "buro": None,
    "active": "credit_active = 'Active'",
    "closed": "credit_active = 'Closed'",
}


def build_loan_months(
    bureau_balance: DataFrame, status_vocabulary: Vocabulary, null_category: bool = True
) -> FeatureTable:
    """Aggregate monthly reports by loan into the month range, report count and share of each status."""
    statistics = build_statistics(MONTH_STATISTICS)
    return rollup_with_categories(
        bureau_balance,
        BUREAU_LOAN_KEY,
        statistics,
        status_vocabulary,
        null_category=null_category,
    )


def build_bureau_features(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    null_category: bool = True,
    categories: bool = True,
) -> FeatureTable:
    """Build per-applicant statistics for all, active and closed loans, plus category and status shares.

    Status shares are means of per-loan shares, so loans are weighted equally regardless of duration. A loan
    without reports has null monthly statistics, which the applicant-level aggregates ignore.
    """

    def aggregate_loans() -> FeatureTable:
        loans = apply_cleaning_rules(bureau, OUTLIER_RULES)
        statistics = _statistics_by_segment(LOAN_STATISTICS)
        vocabulary = fit_string_vocabulary(bureau, categories)
        return rollup_with_categories(
            loans,
            APPLICANT_KEY,
            statistics,
            vocabulary,
            "buro",
            null_category=null_category,
        )

    def aggregate_monthly_reports() -> FeatureTable:
        # Aggregate separately so that only these three loan columns are shuffled for the join with the reports.
        loan_keys = FeatureTable(
            bureau.select(BUREAU_LOAN_KEY, APPLICANT_KEY, "credit_active")
        )
        return _rollup_reports_by_applicant(
            loan_keys,
            bureau_balance,
            fit_string_vocabulary(bureau_balance, categories),
            null_category,
        )

    rollups = run_concurrently(
        bureau.sparkSession,
        {"loans": aggregate_loans, "months": aggregate_monthly_reports},
    )
    return join_rollups(rollups["loans"], [rollups["months"]], APPLICANT_KEY)


def bureau_outlier_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return bureau loans with outlier dates and amounts set to null and negative debt set to 0."""
    cleaned = apply_cleaning_rules(read_table(spark, folder, "bureau"), OUTLIER_RULES)
    return cleaned.select(
        BUREAU_LOAN_KEY,
        APPLICANT_KEY,
        *dict.fromkeys(rule.column for rule in OUTLIER_RULES),
    )


def bureau_loan_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bureau loan's month range, report count and status shares, or nulls if it has no reports."""
    bureau, reports = read_tables(spark, folder, BUREAU_TABLES).values()
    loans = join_rollups(
        FeatureTable(bureau),
        [build_loan_months(reports, fit_string_vocabulary(reports))],
        BUREAU_LOAN_KEY,
    )
    return loans.frame.select(
        BUREAU_LOAN_KEY,
        APPLICANT_KEY,
        *(feature.column for feature in loans.of_kind(NUMERIC)),
        F.when(
            F.col("months_balance_size") > 0, feature_array(loans.of_kind(CATEGORY))
        ).alias("status_shares"),
    )


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return 27 statistics per applicant for each bureau loan segment: all, active and closed."""
    return build_bureau_features(
        **read_tables(spark, folder, BUREAU_TABLES), categories=False
    ).frame


def bureau_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each applicant's share of bureau loans per category and of months per status, in long format."""
    features = build_bureau_features(**read_tables(spark, folder, BUREAU_TABLES))
    return features.only(CATEGORY).long(value_as="share")


def _statistics_by_segment(spec: Mapping[str, Sequence[str]]) -> list[Statistic]:
    return [
        statistic
        for prefix, where in SEGMENTS.items()
        for statistic in build_statistics(spec, prefix, where)
    ]


def _rollup_reports_by_applicant(
    loan_keys: FeatureTable,
    reports: DataFrame,
    status_vocabulary: Vocabulary,
    null_category: bool,
) -> FeatureTable:
    """Aggregate monthly reports by loan, then by applicant.

    Low-cardinality statuses pass through both rollups as one-hot columns. High-cardinality statuses are
    summed separately, normalized by each loan's report count.
    """
    one_hot_vocabulary = (
        Vocabulary({}) if is_high_cardinality(status_vocabulary) else status_vocabulary
    )
    loans = join_rollups(
        loan_keys,
        [build_loan_months(reports, one_hot_vocabulary, null_category)],
        BUREAU_LOAN_KEY,
    )
    statistics = _statistics_by_segment(LOAN_MONTH_STATISTICS) + share_statistics(
        loans.of_kind(CATEGORY), "buro"
    )
    applicant_rollup = rollup(loans.frame, APPLICANT_KEY, statistics)
    if one_hot_vocabulary is status_vocabulary:
        return applicant_rollup
    counts = reports.groupBy(
        BUREAU_LOAN_KEY, *map(quoted, status_vocabulary.values)
    ).agg(F.count("*").alias("_months"))
    counts = counts.join(
        loans.frame.select(BUREAU_LOAN_KEY, APPLICANT_KEY, "months_balance_size"),
        BUREAU_LOAN_KEY,
    )
    sums = indicator_sums(
        counts,
        APPLICANT_KEY,
        status_vocabulary,
        null_category,
        F.expr("_months / months_balance_size"),
    )
    names = [f"buro_{name}_mean" for name in status_vocabulary.names(null_category)]
    return join_rollups(
        applicant_rollup,
        [indicator_statistics(sums, APPLICANT_KEY, names, ["mean"])],
        APPLICANT_KEY,
    )
