"""Union tables by column name and join them by key, never by position."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.features import (
    VECTOR_COLUMN,
    FeatureTable,
    get_feature_names,
    with_vector,
)

MAX_BROADCAST_ROWS = 200_000


def union_tables(tables: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source in ``source_col``. Missing columns are null."""
    tagged_dfs = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def join_rollups(
    parent: FeatureTable, rollups: Iterable[FeatureTable], key: str
) -> FeatureTable:
    """Left-join roll-ups that have one row per key, preserving exactly the parent's rows.

    Each roll-up is already partitioned by the join key after aggregation, so only the parent is shuffled, and only
    once regardless of the number of roll-ups. Roll-ups grow with the data and are never broadcast.
    """
    df, features = parent.frame, parent.features
    for rollup in rollups:
        df = df.join(rollup.frame.hint("merge"), key, "left")
        features += rollup.features
    return FeatureTable(df, features)


def join_packed_rollups(
    parent: DataFrame, rollups: Sequence[DataFrame], key: str
) -> DataFrame:
    """Like ``join_rollups``, but for packed tables: concatenate the feature arrays, using nulls for unmatched keys.

    A join copies an array in bulk but columns one at a time, so this is much faster for hundreds of features.
    """
    joined, vector_cols = parent, [VECTOR_COLUMN]
    for rollup in rollups:
        vector_cols.append(f"_{VECTOR_COLUMN}_{len(vector_cols)}")
        joined = joined.join(
            rollup.select(key, F.col(VECTOR_COLUMN).alias(vector_cols[-1])).hint(
                "merge"
            ),
            key,
            "left",
        )
    feature_names = [get_feature_names(df) for df in (parent, *rollups)]
    vectors = (
        F.expr(f"coalesce({c}, array_repeat(double(NULL), {len(names)}))")
        for c, names in zip(vector_cols, feature_names)
    )
    return with_vector(
        joined, F.concat(*vectors), chain(*feature_names), drop=vector_cols
    )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has few rows. Runs a count unless ``row_count`` is given.

    A larger DataFrame gets a sort-merge join hint, so adaptive query execution can split skewed keys. Without a hint,
    Spark would decide from the compressed size and build a hash table many times larger in driver memory.
    """
    is_small = (df.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
    return F.broadcast(df) if is_small else df.hint("merge")


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``.

    A small key set is broadcast, so ``df`` is not shuffled. If the files behind ``df`` are sorted by the key, only
    the matching key range is read.
    """
    row_count, min_key, max_key = keys_df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    in_range_df = df.filter(F.col(key).between(min_key, max_key))
    if row_count <= MAX_BROADCAST_ROWS:
        # Plain integer keys need a hash table of only a few MB, whereas struct keys allocate whole memory pages.
        distinct_keys = F.broadcast(
            keys_df.select(F.col(key).alias("_wanted")).distinct()
        )
        return in_range_df.join(
            distinct_keys, F.col(key) == F.col("_wanted"), "left_semi"
        )
    # Spark splits a skewed key only if both join sides come directly from a shuffle. Wrapping the key in a struct
    # forces a separate shuffle of the distinct keys.
    distinct_keys = (
        keys_df.select(key)
        .distinct()
        .select(F.struct(key).alias("_wanted"))
        .hint("merge")
    )
    return in_range_df.join(
        distinct_keys, F.struct(key) == F.col("_wanted"), "left_semi"
    )
