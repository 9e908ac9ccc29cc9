"""Ranks and running aggregates within groups of any size.

A window function processes each group in a single task. To avoid that bottleneck, large groups are split into
consecutive slices: the window runs within each slice, and a small table of per-slice totals provides the offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.storage import materialize

MAX_WINDOW_ROWS = 200_000

# Maps each name to (aggregate function, function that combines two partial aggregates).
_RUNNING_AGGREGATES = {"sum": (F.sum, operator.add), "max": (F.max, F.greatest)}


def has_small_groups(df: DataFrame, group: Sequence[str]) -> bool:
    """Return whether every group is small enough for a single task. Triggers a Spark job to count the rows."""
    return df.groupBy(*group).count().filter(F.col("count") > MAX_WINDOW_ROWS).isEmpty()


def with_running_aggregate(
    df: DataFrame,
    how: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str | Column],
    slice_by: Column | None = None,
    is_small: bool = False,
) -> DataFrame:
    """Add the cumulative (``running``) and whole-group (``total``) "sum" or "max" of a non-null ``value``.

    ``slice_by`` buckets the sort order, for example a line number divided by 10,000. It must be non-decreasing
    in ``order`` and must keep slices small. When it is given, the result is a single lazy plan. Otherwise the
    groups are counted first, and range-partitioned on sampled boundaries if any is too large for one task.
    ``is_small`` skips that count for groups that are known to be bounded.
    """
    if slice_by is not None:
        return _running_across_slices(
            df.withColumn("_slice", slice_by), how, value, group, order
        )
    if is_small or has_small_groups(df, group):
        return _running_within_groups(df, how, value, group, order)
    # Sampled range boundaries can differ between executions of a plan, so materialize the slices to keep them stable.
    return _running_across_slices(
        materialize(with_range_slice(df, [*group, *order]), "slices"),
        how,
        value,
        group,
        order,
    )


def with_rank(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    output_column: str,
    is_small: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must break all ties."""
    return _running_count_to_rank(
        with_running_aggregate(df, "sum", F.lit(1), group, order, is_small=is_small),
        output_column,
    )


def top_k(
    df: DataFrame,
    k: int,
    group: Sequence[str],
    order: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank.

    For ``k`` up to its window group limit threshold, Spark applies the limit before the shuffle, so a task receives
    at most ``k`` rows per group from each input partition. Above the threshold, large groups are ranked in slices.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return _running_count_to_rank(
            with_running_aggregate(df, "sum", F.lit(1), group, order).filter(
                F.col("running") <= k
            ),
            output_column,
        )
    ranked_df = df.withColumn(
        output_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked_df.filter(F.col(output_column) <= k)


def with_range_slice(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order`` into slices of roughly equal size, and add the partition ID as ``_slice``."""
    return df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())


def _running_count_to_rank(df: DataFrame, output_column: str) -> DataFrame:
    return (
        df.drop("total")
        .withColumn("running", F.col("running").cast("int"))
        .withColumnRenamed("running", output_column)
    )


def _running_within_groups(
    df: DataFrame, how: str, value: Column, group: Sequence[str], order: Sequence
) -> DataFrame:
    aggregate, _ = _RUNNING_AGGREGATES[how]
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            "running": aggregate(value).over(running_window),
            "total": aggregate(value).over(group_window),
        }
    )


def _running_across_slices(
    df: DataFrame, how: str, value: Column, group: Sequence[str], order: Sequence
) -> DataFrame:
    aggregate, combine = _RUNNING_AGGREGATES[how]
    # A single struct join key makes the join null-safe and lets it reuse the window's partitioning.
    keyed_df = df.withColumn("_place", F.struct(*group, "_slice"))
    group_window = Window.partitionBy(*(F.col("_place")[column] for column in group))
    preceding_window = group_window.orderBy("_place._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        keyed_df.groupBy("_place")
        .agg(aggregate(value).alias("part"))
        .select(
            "_place",
            aggregate("part").over(preceding_window).alias("_before"),
            aggregate("part").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("slices"),
        )
        .filter(F.col("slices") > 1)
        .drop("slices")
    )
    return (
        _running_within_groups(keyed_df, how, value, ["_place"], order)
        .join(offsets_df, "_place", "left")
        .withColumns(
            {
                "running": F.coalesce(
                    combine(F.col("_before"), F.col("running")), "running"
                ),
                "total": F.coalesce("_total", "total"),
            }
        )
        .drop("_place", "_slice", "_before", "_total")
    )
