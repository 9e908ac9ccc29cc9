"""Features derived from installment payments on previous loans: late, early and partial payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    difference,
    positive_part,
    ratio,
    replace_infinity,
)
from riskframe.operators.cleaning import replace_nan_with_null
from riskframe.operators.features import FeatureTable
from riskframe.operators.rollup import rollup, row_count, build_statistics
from riskframe.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY
from riskframe.sources.tables import read_table

# Replaces the infinite payment ratio that results from paying an installment with zero amount due.
ZERO_DUE_PAYMENT_RATIO = 30_000

# Applicant-level aggregates of payments.
PAYMENT_STATISTICS = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}
PAYMENT_ROLLUP = (*build_statistics(PAYMENT_STATISTICS, "instal"), row_count("instal"))


def with_payment_metrics(payments: DataFrame) -> DataFrame:
    """Add the payment ratio, shortfall, days past due (``dpd``) and days before due (``dbd``).

    A payment with a missing date is treated as neither late nor early.
    """
    amount_due = F.col("amt_instalment")
    amount_paid = F.col("amt_payment")
    days_late = difference(F.col("days_entry_payment"), F.col("days_instalment"))
    return replace_nan_with_null(payments).withColumns(
        {
            "payment_perc": replace_infinity(
                ratio(amount_paid, amount_due), ZERO_DUE_PAYMENT_RATIO
            ),
            "payment_diff": difference(amount_due, amount_paid),
            "dpd": positive_part(days_late),
            "dbd": positive_part(0 - days_late),
        }
    )


def build_installment_features(payments: DataFrame) -> FeatureTable:
    """Build per-applicant payment statistics. Multiple payments towards one installment count separately."""
    return rollup(with_payment_metrics(payments), APPLICANT_KEY, PAYMENT_ROLLUP)


def payment_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment ratio, shortfall, days past due and days before due for each payment."""
    payment_metrics = with_payment_metrics(
        read_table(spark, folder, "installments_payments")
    )
    return payment_metrics.select(
        APPLICANT_KEY,
        PREVIOUS_LOAN_KEY,
        "instalment_no",
        "payment_perc",
        "payment_diff",
        "dpd",
        "dbd",
    )


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return 26 statistics per applicant covering payment timing, shortfalls and amounts."""
    return build_installment_features(
        read_table(spark, folder, "installments_payments")
    ).frame
