"""Compute medians and quantile bins for all features of a feature-vector DataFrame at once.

Spark's built-in ``median`` buffers all distinct values of a column in one task. This module avoids that by
aggregating values into a bounded histogram grid, or downsampling them, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.batches import to_matrix
from riskframe.functions.names import constant_array
from riskframe.functions.numeric import FLOAT_MAX, clamp, magnitude_cell
from riskframe.operators.features import (
    VECTOR_COLUMN,
    explode_vectors,
    get_feature_names,
)
from riskframe.operators.ordering import MAX_WINDOW_ROWS, with_running_aggregate
from riskframe.storage import materialize, scratch_scope, create_small_dataframe

_UNIFORM_GRID_CELLS = 1024
_CELLS_PER_SUMMARY = 2**23


def exact_medians(vectors: DataFrame) -> list[float | None]:
    """Return each feature's exact median (the midpoint for an even count), or None if it has no values."""
    medians = _weighted_medians(_non_null_values(vectors).withColumn("rows", F.lit(1)))
    return [
        medians.get(position, (0, None))[1]
        for position in range(len(get_feature_names(vectors)))
    ]


def approx_medians(vectors: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return ``feature, value_count, approx_median`` for every feature that has values, in a single scan.

    Each task sorts a bounded buffer of rows at a time and replaces each short run of values with its weighted
    middle value. No rank shifts by more than ``rank_error`` of the buffer size, so the rank of the result is
    within ``rank_error`` of the true median. This is several times faster than ``percentile_approx``.
    """
    if not 0 <= rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")
    feature_names = get_feature_names(vectors)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(to_matrix(batch[VECTOR_COLUMN]).T)
            if sum(chunk.size for chunk in buffer) >= _CELLS_PER_SUMMARY:
                yield _summarize_sorted_columns(np.hstack(buffer), rank_error)
                buffer = []
        if buffer and feature_names:
            yield _summarize_sorted_columns(np.hstack(buffer), rank_error)

    summary = vectors.select(VECTOR_COLUMN).mapInArrow(
        summarize_partition, "position bigint, value double, rows bigint"
    )
    medians = _weighted_medians(materialize(summary, "summary"))
    rows = [
        (feature_names[position], *result)
        for position, result in sorted(medians.items())
    ]
    return create_small_dataframe(
        vectors.sparkSession,
        rows,
        "feature string, value_count bigint, approx_median double",
    )


@scratch_scope()
def bin_edges(vectors: DataFrame, max_bins: int) -> list[list[float]]:
    """Return the ascending edges of at most ``max_bins`` roughly equal-frequency bins for each feature.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Otherwise each bin holds at most
    twice the target row count, excluding its most frequent value. Edges are midpoints between adjacent values.

    All rows are counted on a grid that combines logarithmic and uniform cells, so the edges do not depend on
    row order or partitioning. Only cells too coarse for the two guarantees above are recounted by value.
    Values are first rounded to float32 to remove floating-point noise from sums.
    """
    rounded = clamp(F.col("value"), -FLOAT_MAX, FLOAT_MAX).cast("float").cast("double")
    values = _non_null_values(vectors).withColumn("value", rounded)
    num_features = len(get_feature_names(vectors))
    ranges = values.groupBy("position").agg(F.array(F.min("value"), F.max("value")))
    bounds = constant_array(
        map(dict(ranges.collect()).get, range(num_features)), "array<double>"
    )[F.col("position")]
    uniform_cell = F.width_bucket("value", bounds[0], bounds[1], _UNIFORM_GRID_CELLS)
    values = values.withColumn(
        "cell", magnitude_cell(F.col("value")) + F.zeroifnull(uniform_cell)
    )
    cell_aggs = (
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cells = _with_cell_ranks(values.groupBy("position", "cell").agg(*cell_aggs))
    has_few_cells = F.count("*").over(Window.partitionBy("position")) <= max_bins
    is_coarse = (F.col("low") < F.col("high")) & (
        has_few_cells | (F.col("rows") * max_bins > F.col("total"))
    )
    cells = materialize(cells.withColumn("is_coarse", is_coarse), "cells")
    refined_cells = (
        cells.filter("NOT is_coarse")
        .drop("is_coarse")
        .unionByName(_split_cells_by_value(values, cells.filter("is_coarse")))
    )

    cell_counts = F.broadcast(
        refined_cells.groupBy("position").count()
    )  # Safe to broadcast: one row per feature
    quantile_bin = F.floor(
        (F.col("running") - F.col("rows") / 2) * max_bins / F.col("total")
    )
    bins = (
        refined_cells.join(cell_counts, "position")
        .groupBy(
            "position",
            F.when(F.col("count") <= max_bins, F.col("running")).otherwise(
                quantile_bin
            ),
        )
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("position")
        .agg(F.sort_array(F.collect_list("low")), F.sort_array(F.collect_list("high")))
    )
    edges = {
        position: np.add(lows[1:], highs[:-1]) / 2
        for position, lows, highs in bins.collect()
    }
    return [
        edges[position].tolist() if position in edges else []
        for position in range(num_features)
    ]


def _split_cells_by_value(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Split ranked cells into one row per distinct value.

    There is at most one such cell per bin, and the grid bounds the number of distinct values in each.
    """
    offsets = F.broadcast(
        cells.selectExpr("position", "cell", "running - rows AS before", "total")
    )
    counts = (
        values.join(offsets, ["position", "cell"])
        .groupBy(*offsets.columns, "value")
        .agg(F.count("*").alias("rows"))
    )
    running_count = F.col("before") + F.sum("rows").over(
        Window.partitionBy("position", "cell").orderBy("value")
    )
    split_cells = counts.withColumns(
        {"low": F.col("value"), "high": F.col("value"), "running": running_count}
    )
    return materialize(split_cells.drop("before", "value"), "values")


def _non_null_values(vectors: DataFrame) -> DataFrame:
    return explode_vectors(vectors).filter(F.col("value").isNotNull())


def _summarize_sorted_columns(columns: np.ndarray, rank_error: float) -> pa.RecordBatch:
    """Sort each column and sample it at evenly spaced ranks, weighting each sample by the rows it represents."""
    summaries = []
    for position, column in enumerate(columns):
        sorted_values = np.sort(column[~np.isnan(column)])
        run_starts = np.arange(
            0, len(sorted_values), 2 * int(rank_error * len(sorted_values)) + 1
        )
        run_lengths = np.diff(run_starts, append=len(sorted_values))
        values, first_indices = np.unique(
            sorted_values[run_starts + run_lengths // 2], return_index=True
        )
        summaries.append(
            (
                np.full(len(values), position),
                values,
                np.add.reduceat(run_lengths, first_indices),
            )
        )
    return pa.record_batch(
        [np.concatenate(arrays) for arrays in zip(*summaries)],
        ["position", "value", "rows"],
    )


def _weighted_medians(values: DataFrame) -> dict[int, tuple[int, float]]:
    """Return the count and exact median per ``position``, weighting each ``value`` by ``rows``.

    The first pass finds the one or two grid cells that contain the middle values. The second ranks only the
    values in those cells, and only for features whose cells hold more than one distinct value.
    """
    bounds = {row.position: row for row in _find_median_cells(values).collect()}
    medians = {
        position: row.low for position, row in bounds.items() if row.low == row.high
    }
    if unresolved := {
        position: row.asDict()
        for position, row in bounds.items()
        if position not in medians
    }:
        medians |= _medians_within_bounds(values, unresolved)
    return {
        position: (row.total, medians[position]) for position, row in bounds.items()
    }


def _medians_within_bounds(
    values: DataFrame, bounds_by_position: dict[int, dict]
) -> dict[int, float]:
    """Compute the medians of features whose middle values are known to lie between ``low`` and ``high``."""
    bounds_array = constant_array(
        map(bounds_by_position.get, range(max(bounds_by_position) + 1)),
        "struct<low: double, high: double>",
    )
    bounds = F.get(bounds_array, "position")
    # Clamping to the bounds preserves the middle ranks and lets out-of-range values aggregate into two rows.
    clamped = F.least(F.greatest("value", bounds.low), bounds.high).alias("value")
    counts = (
        values.filter(bounds.isNotNull())
        .groupBy("position", clamped)
        .agg(F.sum("rows").alias("rows"))
    )
    is_small = (
        max(entry["rows"] for entry in bounds_by_position.values()) <= MAX_WINDOW_ROWS
    )
    ranked = with_running_aggregate(
        counts, "sum", F.col("rows"), ["position"], ["value"], is_small=is_small
    )
    midpoint = F.min("value") / 2 + F.max("value") / 2
    return dict(
        ranked.filter(_contains_median()).groupBy("position").agg(midpoint).collect()
    )


def _find_median_cells(values: DataFrame) -> DataFrame:
    """Return each feature's min, max and count of values in the grid cells that contain the middle ranks."""
    cells = values.groupBy(
        "position", magnitude_cell(F.col("value")).alias("cell")
    ).agg(
        F.sum("rows").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return (
        _with_cell_ranks(cells)
        .filter(_contains_median())
        .groupBy("position", "total")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("rows").alias("rows"),
        )
    )


def _with_cell_ranks(cells: DataFrame) -> DataFrame:
    """Add cumulative row counts. ``is_small`` is safe because the grid bounds the cells per feature."""
    return with_running_aggregate(
        cells, "sum", F.col("rows"), ["position"], ["cell"], is_small=True
    )


def _contains_median() -> Column:
    """Return a predicate for rows with at least half of the values at or below them and half at or above."""
    return F.expr("2 * running >= total AND 2 * (running - rows) <= total")
