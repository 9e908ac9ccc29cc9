import math

import numpy as np
import pytest

from riskframe.operators.metrics import approx_auc, loss_and_accuracy, roc_auc
from riskframe.plans.modelling.evaluation import approx_roc_auc, roc_auc_by_group
from riskframe.storage import create_small_dataframe
from tests.compare import compute_pairwise_auc


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.08).astype(int)
    signal = labels + rng.normal(size=len(labels))
    return {
        "spread": (labels, signal),
        "tied": (labels, signal.round()),
        "crowded": (labels, 0.5 + signal * 1e-12),
        "few": ([0, 0, 1, 1, 0, 1, 0], [0.1, 0.5, 0.5, math.inf, -0.0, 0.0, 0.7]),
        "one class": ([1, 1], [0.2, 0.3]),
    }


@pytest.fixture(scope="module")
def scores(spark, groups):
    rows = [
        (name, int(y), float(score))
        for name, labels_and_scores in groups.items()
        for y, score in zip(*labels_and_scores)
    ]
    rows += [("few", None, 0.3), ("few", 1, None), ("few", 0, math.nan)]
    return create_small_dataframe(
        spark, rows, "g string, y int, score double"
    ).repartition(6)


@pytest.mark.parametrize(("measure", "error"), [(roc_auc, 1e-12), (approx_auc, 0.002)])
def test_auc_matches_pairwise_reference(
    groups, scores, many_partitions, measure, error
):
    results = measure(scores, "y", "score", ["g"]).collect()
    assert len(results) == len(groups)
    for row in results:
        labels, group_scores = groups[row.g]
        assert (row.positives, row.negatives) == (
            sum(labels),
            len(labels) - sum(labels),
        )
        assert row.auc == pytest.approx(
            compute_pairwise_auc(labels, group_scores), abs=error
        )


@pytest.mark.parametrize("measure", [roc_auc, approx_auc])
def test_auc_is_null_for_empty_input(scores, measure):
    assert measure(scores.filter("y = 5"), "y", "score").collect() == [(0, 0, None)]


def test_log_loss_is_finite_and_probability_at_threshold_predicts_negative(spark):
    df = create_small_dataframe(
        spark, [(1, 0.8), (0, 0.6), (0, 0.5), (1, 0.0)], "y int, p double"
    )
    expected_loss = (
        -(math.log(0.8) + math.log(0.4) + math.log(0.5) + math.log(1e-7)) / 4
    )
    assert tuple(loss_and_accuracy(df, "y", "p").first()) == pytest.approx(
        (4, expected_loss, 0.5)
    )


def test_approx_auc_is_close_to_exact_auc_for_external_scores(spark, large_data):
    exact_aucs = {
        row.score_name: row.auc
        for row in roc_auc_by_group(spark, large_data)
        .filter("scope = 'pooled'")
        .collect()
    }
    approx_aucs = {
        row.score_name: row.approx_auc
        for row in approx_roc_auc(spark, large_data).collect()
    }
    assert approx_aucs == pytest.approx(exact_aucs, abs=0.002)
