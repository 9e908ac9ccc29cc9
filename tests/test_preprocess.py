import numpy as np
import pytest
from riskframe.operators import ordering, quantiles
from riskframe.operators.quantiles import approx_medians, bin_edges, exact_medians
from riskframe.plans.definitions import sql_definition
from tests.vectors import make_feature_vector_df


@pytest.fixture(scope="module")
def values():
    rng, num_rows = np.random.default_rng(0), 20_000
    return np.column_stack(
        [
            rng.normal(size=num_rows),
            1e9 + rng.random(num_rows),
            np.where(rng.random(num_rows) < 0.9, np.nan, rng.lognormal(0, 8, num_rows)),
            rng.integers(0, 3, num_rows),
            np.repeat([-1e300, 1e308], num_rows // 2),
            np.full(num_rows, 0.1),
        ]
    )


def assert_approx_median(column, count, median, relative_error):
    finite_values = column[np.isfinite(column)]
    assert count == len(finite_values)
    non_median_values = finite_values[
        ~np.isclose(finite_values, median, rtol=1e-14, atol=0)
    ]
    assert (
        max((non_median_values < median).sum(), (non_median_values > median).sum())
        <= (0.5 + relative_error) * count
    )


@pytest.mark.parametrize("window_rows", [200_000, 50])
def test_exact_medians(spark, values, monkeypatch, many_partitions, window_rows):
    for module in (ordering, quantiles):
        monkeypatch.setattr(module, "MAX_WINDOW_ROWS", window_rows)
    assert (
        exact_medians(make_feature_vector_df(spark, values))
        == np.nanmedian(values, axis=0).tolist()
    )


@pytest.mark.parametrize("error", [0.001, 0.05])
def test_approx_medians_are_within_rank_error(spark, values, error):
    results = sorted(
        approx_medians(make_feature_vector_df(spark, values), error).collect()
    )
    for column, row in zip(values.T, results, strict=True):
        assert_approx_median(column, row.value_count, row.approx_median, error)


def test_bins_are_equal_frequency_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    rare_flag = np.arange(8000) == 0
    values = np.column_stack(
        [
            rng.lognormal(0, 3, 8000),
            2e6 + rng.integers(0, 900, 8000),
            rare_flag,
            np.ones(8000),
        ]
    )
    df = make_feature_vector_df(spark, values)
    edges = bin_edges(df, 16)
    assert edges == bin_edges(df.repartition(3), 16)
    assert edges[2:] == [[0.5], []]
    for column, column_edges in zip(values.T, edges[:2]):
        assert np.bincount(np.searchsorted(column_edges, column)) == pytest.approx(
            [500] * 16, abs=30
        )


def test_bins_split_clustered_values_despite_outlier(spark):
    high_cardinality = np.append(1000 + np.arange(3999) / 4096, 1e9)
    low_cardinality = np.append(1000 + np.arange(3999) % 3 / 8, 1e9)
    edges = bin_edges(
        make_feature_vector_df(
            spark,
            np.column_stack([high_cardinality, low_cardinality, np.full(4000, np.nan)]),
        ),
        16,
    )
    assert (
        np.bincount(np.searchsorted(edges[0], high_cardinality)).tolist() == [250] * 16
    )
    assert np.bincount(np.searchsorted(edges[1], low_cardinality)).tolist() == [
        1333,
        1333,
        1333,
        1,
    ]
    assert edges[2] == []
