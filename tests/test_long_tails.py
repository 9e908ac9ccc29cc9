"""Tests for high-cardinality categorical columns."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.operators import rollup
from riskframe.operators.encoding import WIDTH_SETTING
from riskframe.operators.features import get_feature_names
from riskframe.plans.features import applications, bureau, cards, matrix, previous
from riskframe.sources.schemas import LOAN_TABLES
from riskframe.sources.tables import read_table
from tests.compare import assert_same_table

NUM_DISTINCT_VALUES = 10_050


@pytest.fixture(scope="module")
def long_tailed(tiny_data, tmp_path_factory):
    """Copy the tiny dataset, replicating `previous_application` rows with a unique synthetic sales channel per row."""
    output_dir = tmp_path_factory.mktemp("long-tailed")
    for name in LOAN_TABLES:
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        if name == "previous_application":
            table = table.take(
                np.arange(NUM_DISTINCT_VALUES) % len(table)
            ).drop_columns("sales_channel")
            table = table.append_column(
                "sales_channel",
                pa.array(f"shop {i}" for i in range(NUM_DISTINCT_VALUES)),
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_every_category_appears_in_shares_catalog_and_feature_vectors(
    spark, long_tailed
):
    previous_pdf = pq.read_table(
        f"{long_tailed}/previous_application.parquet"
    ).to_pandas()
    group_sizes = previous_pdf.groupby("sk_id_curr").size()
    key_channel_pairs = zip(previous_pdf.sk_id_curr, previous_pdf.sales_channel)
    expected = {
        (key, f"prev_sales_channel_{channel}_mean"): 1 / group_sizes[key]
        for key, channel in key_channel_pairs
    }
    is_channel_feature = F.col("feature").startswith("prev_sales_channel_shop")
    shares_df = previous.previous_category_shares(spark, long_tailed).where(
        is_channel_feature & (F.col("share") != 0)
    )
    assert {
        (key, feature): share for key, feature, share in shares_df.collect()
    } == expected
    assert (
        matrix.feature_catalog(spark, long_tailed).where(is_channel_feature).count()
        == len(expected)
        == NUM_DISTINCT_VALUES
    )

    vectors_df = matrix.training_matrix(spark, long_tailed)
    feature_indices = {
        name: index for index, name in enumerate(get_feature_names(vectors_df))
    }
    vectors_pdf = vectors_df.toPandas()
    vectors_by_key = dict(zip(vectors_pdf.sk_id_curr, vectors_pdf.features))
    assert set(vectors_by_key) & set(group_sizes.index)
    assert all(
        vectors_by_key[key][feature_indices[name]] == share
        for (key, name), share in expected.items()
        if key in vectors_by_key
    )


def test_numeric_jobs_do_not_fit_category_vocabularies(
    spark, long_tailed, session_setting
):
    session_setting(WIDTH_SETTING, 0)
    for job in (
        applications.application_features,
        previous.previous_application_features,
        bureau.bureau_features,
    ):
        assert job(spark, long_tailed).count() > 0
    assert matrix.feature_matrix(spark, long_tailed).columns


def test_separate_count_aggregation_matches_per_indicator_sums(
    spark, rough_data, monkeypatch
):
    def compute_outputs():
        wide_df = (
            cards.build_card_features(
                read_table(spark, rough_data, "credit_card_balance")
            )
            .wide()
            .frame
        )
        vectors_df = matrix.load_matrix(spark, rough_data).vectors()
        return [
            df.toArrow()
            for df in (
                wide_df,
                vectors_df,
                bureau.bureau_loan_months(spark, rough_data),
            )
        ]

    baseline_outputs = compute_outputs()
    monkeypatch.setattr(rollup, "MAX_SUMMED_INDICATORS", 0)
    for actual, expected in zip(compute_outputs(), baseline_outputs):
        assert_same_table(actual, expected)
