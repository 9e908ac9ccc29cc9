"""Test helpers for building feature vector DataFrames from NumPy arrays and generating synthetic training data."""

import numpy as np
import pyarrow as pa

from riskframe.operators.features import FeatureTable


def make_feature_vector_df(spark, values: np.ndarray, labels: np.ndarray | None = None):
    """Return a DataFrame with ``id``, the label ``y`` and a vector of the features f0, f1, ..."""
    feature_columns = {f"f{index}": column for index, column in enumerate(values.T)}
    labels = np.zeros(len(values)) if labels is None else labels
    arrow_table = pa.table(
        {"id": np.arange(len(values)), "y": labels.astype(np.int32), **feature_columns}
    )
    return FeatureTable.of(
        spark.createDataFrame(arrow_table), feature_columns
    ).vectors()


def make_synthetic_dataset(
    num_rows: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate a feature matrix and binary labels with a known signal.

    The log-odds increase with f0, the f1 * f2 interaction, and f3 being missing.
    f4 is noise, f5 is constant and f6 is all NaN.
    """
    rng = np.random.default_rng(seed)
    values = np.column_stack(
        [
            rng.integers(-10, 11, (num_rows, 5)) / 5,
            np.ones(num_rows),
            np.full(num_rows, np.nan),
        ]
    )
    is_missing = rng.random(num_rows) < 0.25
    log_odds = 1.2 * values[:, 0] + values[:, 1] * values[:, 2] + 2 * is_missing - 1.5
    values[is_missing, 3] = np.nan
    return values, (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)


def predict_probabilities(model, df) -> np.ndarray:
    return np.array(
        [
            row.probability
            for row in sorted(model.transform(df).select("id", "probability").collect())
        ]
    )
