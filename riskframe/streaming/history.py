"""Incrementally update history rollups from streaming inputs.

Running aggregates are kept in the output table rather than in Spark's state store: they never expire, there is
a row for every applicant ever seen, and each micro-batch needs to write only the applicants it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.partial_rollup import PartialRollup
from riskframe.operators.rollup import Statistic, rollup, build_statistics
from riskframe.plans.features.bureau import MONTH_STATISTICS
from riskframe.plans.features.installments import PAYMENT_ROLLUP, with_payment_metrics
from riskframe.sources.rollup_table import RollupTable
from riskframe.sources.schemas import APPLICANT_KEY, BUREAU_LOAN_KEY
from riskframe.streaming.arrivals import Arrivals, stream_id

ON_TIME = "on time"

_LOAN_AGGREGATIONS = (
    *build_statistics(MONTH_STATISTICS),
    Statistic("on_time_share", "mean", "is_on_time"),
)
_APPLICANT_AGGREGATIONS = (
    Statistic("reported_loans", "size"),
    *build_statistics(
        {
            "months_balance_min": ["min"],
            "months_balance_max": ["max"],
            "months_balance_size": ["sum", "mean"],
        },
        "buro",
    ),
    Statistic("on_time_share", "mean", "on_time_share"),
)


def open_installment_features_table(spark: SparkSession, path: str) -> RollupTable:
    return RollupTable(spark, path, PartialRollup([APPLICANT_KEY], PAYMENT_ROLLUP))


def open_bureau_months_table(spark: SparkSession, path: str) -> RollupTable:
    loan_rollup = PartialRollup([APPLICANT_KEY, BUREAU_LOAN_KEY], _LOAN_AGGREGATIONS)
    return RollupTable(
        spark,
        path,
        loan_rollup,
        lambda loans_df: rollup(loans_df, APPLICANT_KEY, _APPLICANT_AGGREGATIONS).frame,
    )


def start_installment_features_stream(
    spark: SparkSession, payments: Arrivals, output_path: str
) -> StreamingQuery:
    """Start a stream that upserts applicant features into ``output_path`` for each micro-batch of payments."""
    table = open_installment_features_table(spark, output_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge_batch(
            table.rollup.pieces(with_payment_metrics(batch_df)),
            stream_id(spark, output_path),
            batch_id,
        )

    return payments.start_batches(spark, upsert_batch, output_path)


def start_bureau_months_stream(
    spark: SparkSession, reports: Arrivals, bureau_df: DataFrame, output_path: str
) -> StreamingQuery:
    """Start a stream that upserts the two-level (loan, applicant) rollup for each micro-batch of monthly reports.

    ``bureau_df`` maps loans to applicants; reports for unmatched loans are dropped.
    """
    table = open_bureau_months_table(spark, output_path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn(
            "is_on_time", F.col("month_status").eqNullSafe(ON_TIME).cast("int")
        )
        # Pre-aggregate so that both sides of the join have one row per loan.
        loan_partials_df = PartialRollup([BUREAU_LOAN_KEY], _LOAN_AGGREGATIONS).pieces(
            flagged_df
        )
        partials_df = loan_partials_df.join(
            bureau_df.select(BUREAU_LOAN_KEY, APPLICANT_KEY), BUREAU_LOAN_KEY
        )
        table.merge_batch(partials_df, stream_id(spark, output_path), batch_id)

    return reports.start_batches(spark, upsert_batch, output_path)
