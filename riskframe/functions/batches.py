"""Helpers for the NumPy code that processes Arrow batches on executors."""

from __future__ import annotations

import gc
import sys

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix, with NaN for null elements."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def freeze_gc_after_imports() -> None:
    """Exclude newly imported modules from the worker's post-task GC, which can take longer than a short task."""
    # Counting frozen objects would traverse all of them, so scan the few unfrozen ones instead.
    latest_module = next(reversed(sys.modules.values()))
    if any(obj is latest_module for obj in gc.get_objects()):
        gc.freeze()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 80)))
