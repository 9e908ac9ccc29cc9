"""Test reports against small datasets with hand-computed expected results."""

import math

import numpy as np
from riskframe.operators.metrics import feature_aucs
from riskframe.plans.audits import keys
from riskframe.plans.features.pos_cash import (
    merge_pos_cash_delivery,
    stored_pos_cash_features,
)
from riskframe.sources.csv_lines import infer_column_types
from riskframe.storage import create_small_dataframe
from riskframe.tuning.trials import select_best_trials, rank_trials, pivot_trial_params
from tests.vectors import make_feature_vector_df

IMPORTANCE_SCHEMA = "fold int, feature string, importance bigint"


def test_pivot_keeps_last_value_of_duplicate_param(spark):
    param_lists = [
        [("a", 1), ("b", 2), ("a", 3)],
        [("a", 1), ("a", None), ("b", math.inf)],
        [("c", 1)],
        [],
        None,
    ]
    trials_df = create_small_dataframe(
        spark,
        enumerate(param_lists),
        "trial_id int, params array<struct<param: string, amount: double>>",
    )
    pivoted_rows = sorted(
        pivot_trial_params(trials_df, ["a", "b"]).drop("params").collect()
    )
    assert pivoted_rows == [
        (0, 3, 2),
        *((trial_id, None, None) for trial_id in range(1, 5)),
    ]


def test_ranking_excludes_missing_loss_and_breaks_ties_by_trial_id(spark):
    rows = [
        (1, 1, math.nan, 5),
        (1, 3, 0.25, 7),
        (1, 2, 0.25, 6),
        (1, 4, None, None),
        (2, 5, math.nan, 9),
    ]
    trials_df = create_small_dataframe(
        spark, rows, "search int, trial_id int, loss double, n_estimators int"
    )
    assert sorted(
        rank_trials(trials_df, ["search"]).select("trial_id", "trial_rank").collect()
    ) == [(2, 1), (3, 2)]
    assert sorted(select_best_trials(trials_df, ["search"]).collect()) == [
        (1, 4, 2, 2, 0.75, 6),
        (2, 1, 0, None, None, None),
    ]


def test_single_value_widens_inferred_column_type(spark):
    lines = [
        "WHOLE,DECIMAL,TEXT,EMPTY",
        "1,1,1,",
        "NA,1.5,Infinity,",
        "one,cell,too,many,here",
    ]
    rows = [("a", *line) for line in enumerate(lines, 1)]
    column_types_df = infer_column_types(
        create_small_dataframe(
            spark, rows, "file_name string, line_no bigint, line_text string"
        )
    )
    actual = (
        column_types_df.orderBy("column_no")
        .select("inferred_type", "value_count", "missing_count")
        .collect()
    )
    assert actual == [
        ("bigint", 1, 1),
        ("double", 2, 0),
        ("string", 2, 0),
        ("double", 0, 2),
    ]


def test_feature_auc_ignores_missing_values(spark):
    values = np.array([[1, 9, np.nan], [2, np.nan, np.nan], [2, 1, np.nan], [3, 2, 5]])
    aucs_df = feature_aucs(
        make_feature_vector_df(spark, values, np.array([0, 0, 1, 1])), "y"
    )
    assert sorted(aucs_df.collect()) == [
        ("f0", 2, 2, 0.875),
        ("f1", 2, 1, 0),
        ("f2", 1, 0, None),
    ]


def test_history_coverage_counts_records_per_source(spark, monkeypatch):
    def make_id_df(*ids):
        return create_small_dataframe(spark, zip(ids), "sk_id_curr bigint")

    tables = {
        "application_train": make_id_df(1, 2, 3),
        "bureau": create_small_dataframe(
            spark, [(10, 1), (11, 1), (12, 2)], "sk_id_bureau bigint, sk_id_curr bigint"
        ),
        "bureau_balance": make_id_df(10, 10, 11, 99).toDF("sk_id_bureau"),
        "previous_application": make_id_df(1, 9),
        "pos_cash_balance": make_id_df(),
        "installments_payments": make_id_df(1, 1),
        "credit_card_balance": make_id_df(None),
    }
    monkeypatch.setattr(keys, "read_tables", lambda *_: tables)
    count_columns = [
        "bureau_count",
        "bureau_month_count",
        "prev_count",
        "instal_count",
        "history_sources",
    ]
    coverage = (
        keys.history_coverage(spark, "")
        .orderBy("sk_id_curr")
        .select(count_columns)
        .collect()
    )
    assert coverage == [
        (2, 3, 1, 2, 3),
        (1, None, None, None, 1),
        (None, None, None, None, 0),
    ]


def test_pos_cash_merge_weights_mean_by_row_count_and_tracks_delivery_range(
    spark, tmp_path
):
    deliveries = {5: [(1, -1, 9, 0), (2, -1, 1, 0)], 2: [(1, -2, 0, 0), (1, -3, 0, 0)]}
    schema = (
        "sk_id_curr bigint, months_balance bigint, sk_dpd bigint, sk_dpd_def bigint"
    )
    merge_results = [
        merge_pos_cash_delivery(
            create_small_dataframe(spark, deliveries[n], schema), n, str(tmp_path)
        )
        for n in (5, 2, 5)
    ]
    features_df = (
        stored_pos_cash_features(spark, str(tmp_path)).read().orderBy("sk_id_curr")
    )
    assert merge_results == [True, True, False]
    assert features_df.select(
        "pos_sk_dpd_mean", "first_delivery", "last_delivery"
    ).collect() == [(3, 2, 5), (1, 5, 5)]
