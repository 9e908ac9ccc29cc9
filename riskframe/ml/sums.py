"""Aggregate per-task partial sums of arrays, such as histograms or weights."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

FAN_IN = 32
MAX_COLLECTED_BYTES = 256 * 2**20

PARTIAL_SCHEMA = StructType(
    [
        StructField("part", IntegerType()),
        StructField("source", IntegerType()),
        StructField("dtype", StringType()),
        StructField("values", BinaryType()),
    ]
)

# ``SparseMatrix`` fields as plain tuples, which can be sent between tasks without serialising the class.
ArrayChunks = list[tuple[np.ndarray, np.ndarray, int]]


class SparseMatrix(NamedTuple):
    """A matrix with ``width`` columns. ``values`` holds the columns at indices ``places``; all others are zero."""

    values: np.ndarray
    places: np.ndarray
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> SparseMatrix:
        """Convert a dense matrix. If most columns are non-zero, keep them all, since dense addition is faster."""
        col_indices = np.flatnonzero(matrix.any(axis=0))
        if 2 * len(col_indices) > matrix.shape[1]:
            return cls(matrix, np.arange(matrix.shape[1]), matrix.shape[1])
        return cls(matrix.take(col_indices, axis=1), col_indices, matrix.shape[1])

    def added_to(self, total: np.ndarray | None) -> np.ndarray:
        """Add this matrix to ``total`` in place and return the result. None is treated as a zero matrix."""
        total = (
            np.zeros((len(self.values), self.width), np.int64)
            if total is None
            else total
        )
        if len(self.places) == self.width:
            return np.add(total, self.values, out=total)
        col_indices = self.places.astype(np.intp, copy=False)
        for row, values in zip(total, self.values):
            np.add.at(row, col_indices, values.astype(np.int64, copy=False))
        return total

    def pieces(self) -> ArrayChunks:
        """Split into two chunks that sum to this matrix in half the bytes: the low 32 bits and the rare overflow."""
        low_bits = self.values.astype(np.int32)
        col_indices = self.places.astype(np.min_scalar_type(self.width))
        overflow_cols = np.flatnonzero((self.values != low_bits).any(axis=0))
        return [
            (low_bits, col_indices, self.width),
            (
                self.values[:, overflow_cols] - low_bits[:, overflow_cols],
                col_indices[overflow_cols],
                self.width,
            ),
        ]


def sum_chunks_by_key(
    keyed_chunks: Iterable[tuple[Hashable, ArrayChunks]],
) -> dict[Hashable, np.ndarray]:
    """Sum the chunks for each key into a dense matrix."""
    totals: dict[Hashable, np.ndarray] = {}
    for key, chunks in keyed_chunks:
        for chunk in chunks:
            totals[key] = SparseMatrix(*chunk).added_to(totals.get(key))
    return totals


def encode_partial_sums(
    source_id: int, arrays: Mapping[int, np.ndarray]
) -> pa.RecordBatch:
    """Encode one task's integer arrays as ``PARTIAL_SCHEMA`` rows, downcasting to int32 where the values fit."""
    values = arrays.values()
    downcast = [
        (
            a.astype(np.int32)
            if -(2**31) <= a.min(initial=0) <= a.max(initial=0) < 2**31
            else a
        )
        for a in values
    ]
    return pa.record_batch(
        {
            "part": pa.array(list(arrays), pa.int32()),
            "source": pa.array([source_id] * len(downcast), pa.int32()),
            "dtype": pa.array([array.dtype.str for array in downcast], pa.string()),
            "values": pa.array([array.tobytes() for array in downcast], pa.binary()),
        }
    )


def tree_reduce_sums(partials: DataFrame, n_sources: int) -> DataFrame:
    """Reduce partial sums from ``n_sources`` tasks to one row per ``part``, ``FAN_IN`` at a time on the executors.

    The arrays hold integers, so the totals do not depend on the order or grouping of the additions.
    """

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield encode_partial_sums(key[1].as_py(), sum_by_part(batches))

    while n_sources > 1:
        n_sources = math.ceil(n_sources / FAN_IN)
        groups = partials.withColumn("source", F.col("source") % n_sources).groupBy(
            "part", "source"
        )
        partials = groups.applyInArrow(sum_group, PARTIAL_SCHEMA)
    return partials


def sum_by_part(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum the arrays in ``PARTIAL_SCHEMA`` batches, grouped by ``part``."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, dtype, values in zip(
            batch["part"].to_pylist(), batch["dtype"].to_pylist(), batch["values"]
        ):
            array = np.frombuffer(values.as_buffer(), dtype)
            if part in totals:
                totals[part] += array
            else:
                totals[part] = array.astype(np.int64)
    return totals
