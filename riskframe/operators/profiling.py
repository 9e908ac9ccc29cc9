"""Profile a table's columns and keys. Each profile takes a single pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from riskframe.functions.names import quoted, sql_literal
from riskframe.functions.numeric import percent
from riskframe.operators.combine import union_tables
from riskframe.operators.features import (
    feature_name_at,
    numeric_columns,
    explode_vectors,
)


def column_profile(
    df: DataFrame, metrics: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column, with its ``column_name`` and the requested metrics. NaN is treated as null.

    The supported metrics are ``column_type``, ``row_count``, ``value_count``, ``null_count``, ``min_value`` and
    ``max_value`` (numeric columns, as doubles), and ``text_length`` (string columns, total code points).
    """
    structs = []
    for column in df.columns if columns is None else columns:
        metric_exprs = _metric_expressions(df.schema[column])
        fields = ", ".join(f"{metric_exprs[metric]} AS {metric}" for metric in metrics)
        structs.append(f"struct({sql_literal(column)} AS column_name, {fields})")
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def value_ranges(df: DataFrame) -> DataFrame:
    """Return the type, minimum, maximum and non-null count of every numeric column."""
    return column_profile(
        df,
        ["column_type", "min_value", "max_value", "value_count"],
        numeric_columns(df),
    )


def missing_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rank each table's columns that have missing values by descending null count, breaking ties by name."""
    null_counts = {
        name: column_profile(df, ["null_count", "row_count"])
        for name, df in tables.items()
    }
    return _rank_by_missing(
        union_tables(null_counts, "table_name"), ["table_name"], "column_name"
    )


def missing_features(packed_df: DataFrame) -> DataFrame:
    """Rank the features of a packed table by null count, as ``missing_profile`` does for columns."""
    counts_df = (
        explode_vectors(packed_df)
        .groupBy("position")
        .agg(
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count("*").alias("row_count"),
        )
    )
    return _rank_by_missing(
        counts_df.withColumn("feature", feature_name_at(packed_df)), [], "feature"
    )


def key_audit(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return a one-row audit of a foreign key: skew, orphan rows, parents without children and duplicate rows."""
    # Group by all columns first to spread a hot key across tasks.
    distinct_df = (
        child_df.groupBy(*map(quoted, child_df.columns))
        .agg(F.count("*").alias("_copies"))
        .selectExpr(key, "_copies AS copies", "false AS is_parent")
    )
    key_stats_df = (
        distinct_df.unionByName(
            parent_df.selectExpr(key, "0 AS copies", "true AS is_parent")
        )
        .groupBy(key)
        .agg(
            F.sum("copies").alias("key_rows"),
            F.count_if(~F.col("is_parent")).alias("distinct_rows"),
            F.bool_or("is_parent").alias("is_parent"),
        )
    )
    return key_stats_df.selectExpr(
        "coalesce(sum(key_rows), 0) AS row_count",
        "count_if(key_rows > 0) AS key_count",
        "coalesce(max(key_rows), 0) AS largest_key_rows",
        "coalesce(sum(key_rows) FILTER (WHERE NOT is_parent), 0) AS orphan_rows",
        "count_if(key_rows = 0) AS childless_parents",
        "coalesce(sum(key_rows - distinct_rows), 0) AS repeated_rows",
    )


def _rank_by_missing(
    counts_df: DataFrame, by: Sequence[str], name_column: str
) -> DataFrame:
    """Rank columns by null count. ``counts_df`` has one row per column, so the window does not grow with the data."""
    return counts_df.filter(F.col("null_count") > 0).select(
        *by,
        name_column,
        F.col("null_count").alias("missing_values"),
        percent(F.col("null_count"), F.col("row_count")).alias("missing_percent"),
        F.row_number()
        .over(Window.partitionBy(*by).orderBy(F.desc("null_count"), name_column))
        .alias("missing_rank"),
    )


def _metric_expressions(field: StructField) -> dict[str, str]:
    value = quoted(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = f"nanvl({value}, NULL)"
    is_numeric = isinstance(field.dataType, NumericType)
    is_string = isinstance(field.dataType, StringType)
    return {
        "column_type": sql_literal(field.dataType.simpleString()),
        "row_count": "count(1)",
        "value_count": f"count({value})",
        "null_count": f"count(1) - count({value})",
        "min_value": f"double(min({value}))" if is_numeric else "double(NULL)",
        "max_value": f"double(max({value}))" if is_numeric else "double(NULL)",
        "text_length": (
            f"coalesce(sum(length({value})), 0)" if is_string else "bigint(NULL)"
        ),
    }
