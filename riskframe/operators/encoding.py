"""Categorical encoding: one-hot indicators and integer label codes.

Strings are matched exactly and sorted by code point. Integer columns can be declared categorical and sort numerically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.names import column_names, constant_array, quoted, sql_literal
from riskframe.operators.combine import broadcast_if_small, union_tables
from riskframe.operators.features import CATEGORY, Feature, FeatureTable, feature_array
from riskframe.operators.ordering import with_rank, with_running_aggregate
from riskframe.storage import materialize, create_small_dataframe

NULL_CATEGORY_LABEL = "nan"
UNKNOWN_CODE = -1
MAX_INLINE_CODES = 256
WIDTH_SETTING = "spark.riskframe.maxVectorWidth"
DEFAULT_MAX_WIDTH = 2_000_000

_CODES_SCHEMA = "column_name string, category string, code int"
_ALL_ROWS_MARKER = "_every_row"


@dataclass(frozen=True)
class Vocabulary:
    """The sorted distinct values of each categorical column, which determine the width of the encoded data."""

    values: Mapping[str, Sequence[str | int]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> Vocabulary:
        """Collect the distinct values of ``columns`` (by default, all string columns) in one pass.

        Each value takes one position in an encoded row. If the total exceeds the session's ``WIDTH_SETTING``,
        this raises ``ValueError`` instead of truncating the vocabulary. ``sparse_one_hot``, ``category_counts``
        and ``fit_codes`` do not build dense rows and have no cardinality limit.
        """
        columns = categorical_columns(df) if columns is None else columns
        max_width = int(df.sparkSession.conf.get(WIDTH_SETTING, str(DEFAULT_MAX_WIDTH)))
        rows = (
            _unpivot_categories(df, columns).distinct().limit(max_width + 1).collect()
            if columns
            else []
        )
        if len(rows) > max_width:
            raise ValueError(
                f"{list(columns)} hold over {max_width} values; drop any ids, or raise {WIDTH_SETTING}"
            )
        values = {column: [] for column in columns}
        for column, category, int_value in rows:
            values[column].append(category if int_value is None else int_value)
        return cls(
            {column: sorted(categories) for column, categories in values.items()}
        )

    @property
    def size(self) -> int:
        return sum(map(len, self.values.values()))

    def places(self, null_category: bool) -> dict[str, list[str]]:
        """Return each column's categories as strings, in order. The null category is last and also matches "nan"."""
        nulls = [NULL_CATEGORY_LABEL] * null_category
        return {
            column: [str(v) for v in values if v not in nulls] + nulls
            for column, values in self.values.items()
        }

    def names(self, null_category: bool) -> list[str]:
        return [
            f"{column}_{value}"
            for column, values in self.places(null_category).items()
            for value in values
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (
                position,
                column,
                any(isinstance(value, int) for value in values),
                list(map(str, values)),
            )
            for position, (column, values) in enumerate(self.values.items())
        ]
        schema = "position int, column_name string, whole_numbers boolean, categories array<string>"
        create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        return cls(
            {
                column: list(map(int, categories)) if is_integer else categories
                for _, column, is_integer, categories in sorted(
                    spark.read.parquet(path).collect()
                )
            }
        )


def fit_string_vocabulary(df: DataFrame, enabled: bool = True) -> Vocabulary:
    """Fit a vocabulary on all string columns. If not ``enabled``, return an empty one without scanning the data."""
    return Vocabulary.fit(df, None if enabled else ())


def categorical_columns(
    df: DataFrame, declared_columns: Sequence[str] = ()
) -> list[str]:
    """Return all string columns plus the integer columns in ``declared_columns``, in schema order."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" or name in declared_columns
    ]


def one_hot(
    df: DataFrame,
    vocabulary: Vocabulary,
    null_category: bool = False,
    keep: Sequence[str] = (),
) -> FeatureTable:
    """Replace each categorical column with 0/1 columns named ``COLUMN_VALUE``, which become the result's features.

    Unknown values encode as all zeros. So do nulls, unless ``null_category`` adds a final ``COLUMN_nan``
    indicator, which also matches the string "nan". Columns in ``keep`` are retained alongside their indicators.
    """
    conditions = []
    for column, values in vocabulary.values.items():
        conditions += [
            (f"{column}_{value}", f"{quoted(column)} <=> {sql_literal(value)}")
            for value in values
            if not (null_category and value == NULL_CATEGORY_LABEL)
        ]
        if null_category:
            is_missing = (
                f"coalesce(string({quoted(column)}) = '{NULL_CATEGORY_LABEL}', true)"
            )
            conditions.append((f"{column}_{NULL_CATEGORY_LABEL}", is_missing))
    passthrough_columns = [
        column
        for column in df.columns
        if column not in vocabulary.values or column in keep
    ]
    columns = column_names((name for name, _ in conditions), passthrough_columns)
    indicators = [
        f"int({predicate}) AS {quoted(column)}"
        for (_, predicate), column in zip(conditions, columns)
    ]
    return FeatureTable(
        df.selectExpr(*map(quoted, passthrough_columns), *indicators),
        tuple(
            Feature(name, column, CATEGORY)
            for (name, _), column in zip(conditions, columns)
        ),
    )


def one_hot_array(
    df: DataFrame,
    vocabulary: Vocabulary,
    null_category: bool = False,
    keep: Sequence[str] = (),
) -> FeatureTable:
    """Encode like ``one_hot``, but into a single array column, using one index-based expression per input column."""
    arrays = []
    for column, values in vocabulary.places(null_category).items():
        text = F.col(quoted(column)).cast("string")
        index = _category_index(
            values,
            F.coalesce(text, F.lit(NULL_CATEGORY_LABEL)) if null_category else text,
        )
        zeros = F.array_repeat(F.lit(0), len(values))
        # Slice [zeros, 1, zeros] so the 1 lands at the category's index. For an unknown value it is outside the slice.
        arrays.append(
            F.slice(
                F.concat(zeros, F.array(F.lit(1)), zeros),
                len(values) + 1 - index,
                len(values),
            )
        )
    passthrough_columns = [
        column
        for column in df.columns
        if column not in vocabulary.values or column in keep
    ]
    return FeatureTable.of_arrays(
        df, passthrough_columns, [(F.concat(*arrays), vocabulary.names(null_category))]
    )


def indicator_array(encoded: FeatureTable) -> Column:
    """Return the indicators of an encoded table as a single array of 0s and 1s."""
    return feature_array(encoded.of_kind(CATEGORY), "int")


def indicator_sums(
    df: DataFrame, key: str, vocabulary: Vocabulary, null_category: bool, weight: Column
) -> DataFrame:
    """Sum ``weight`` for each non-null key, over all rows (``total``) and per indicator (the ``sums`` array).

    The aggregation is sparse: only observed categories are counted and shuffled, so the cost per row does not
    depend on cardinality. Zeros are filled in at the end, once per key.
    """
    input_df = df.filter(F.col(key).isNotNull()).withColumn(_ALL_ROWS_MARKER, F.lit(""))
    input_df = input_df.withColumns(
        {column: F.col(quoted(column)).cast("string") for column in vocabulary.values}
    )
    categories = vocabulary.places(null_category) | {_ALL_ROWS_MARKER: [""]}
    unpivoted_df = _unpivot_categories(
        input_df.fillna(NULL_CATEGORY_LABEL) if null_category else input_df,
        list(categories),
        F.col(key),
        weight.alias("weight"),
    )
    pairs = [
        (column, value) for column, values in categories.items() for value in values
    ]
    schema = "place int, column_name string, category string"
    index_df = create_small_dataframe(
        df.sparkSession, [(index, *pair) for index, pair in enumerate(pairs)], schema
    )
    padding_sql = "array_repeat(0 * entry.weight, entry.place - coalesce(get(entries, number - 1).place, -1) - 1)"
    dense_sql = f"flatten(transform(entries, (entry, number) -> array_append({padding_sql}, entry.weight)))"
    return (
        unpivoted_df.groupBy(key, "column_name", "category")
        .agg(F.sum("weight").alias("weight"))
        .join(broadcast_if_small(index_df, len(pairs)), ["column_name", "category"])
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("place", "weight"))).alias("entries"))
        .selectExpr(
            key,
            "element_at(entries, -1).weight AS total",
            f"slice({dense_sql}, 1, {len(pairs) - 1}) AS sums",
        )
    )


def sparse_one_hot(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row per nonzero indicator: its name (``feature``), 0-based ``indicator_no`` and ``indicator_count``.

    Categories are indexed in a DataFrame and joined back, so there is no cardinality limit.
    """
    unpivoted_df = _unpivot_categories(df, columns, *map(F.col, keys))
    categories_df = materialize(unpivoted_df.drop(*keys).distinct(), "categories")
    column_order = F.array_position(
        constant_array(columns, "string"), F.col("column_name")
    )
    index_df = with_running_aggregate(
        categories_df, "sum", F.lit(1), [], [column_order, "number", "category"]
    )
    return unpivoted_df.join(index_df, ["column_name", "category"]).selectExpr(
        *keys,
        "concat(column_name, '_', category) AS feature",
        "int(running - 1) AS indicator_no",
        "int(total) AS indicator_count",
    )


def category_counts(
    tables: Mapping[str, DataFrame], declared_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the 0-based index and row count of each value in every categorical column, at any cardinality."""
    unpivoted_dfs = {
        name: _unpivot_categories(df, columns)
        for name, df in tables.items()
        if (columns := categorical_columns(df, declared_columns.get(name, ())))
    }
    group_keys = ["table_name", "column_name"]
    counts_df = (
        union_tables(unpivoted_dfs, "table_name")
        .groupBy(*group_keys, "category", "number")
        .count()
    )
    counts_df = materialize(
        counts_df.withColumnRenamed("count", "row_count"), "categories"
    )
    ranked_df = with_rank(counts_df, group_keys, ["number", "category"], "place")
    return ranked_df.select(
        *group_keys, "category", (F.col("place") - 1).alias("category_no"), "row_count"
    )


def fit_codes(df: DataFrame, columns: Sequence[str], row_order: Column) -> DataFrame:
    """Assign 0-based codes to each column's values by first appearance, returning ``column_name, category, code``."""
    first_seen_df = (
        _unpivot_categories(df, columns, row_order.alias("seen_at"))
        .groupBy("column_name", "category")
        .agg(F.min("seen_at").alias("seen_at"))
    )
    head_rows = (
        first_seen_df.orderBy("seen_at", "category")
        .limit(MAX_INLINE_CODES + 1)
        .collect()
    )
    if len(head_rows) <= MAX_INLINE_CODES:
        codes = [
            (column, row.category, code)
            for column in columns
            for code, row in enumerate(
                row for row in head_rows if row.column_name == column
            )
        ]
        return create_small_dataframe(df.sparkSession, codes, _CODES_SCHEMA)
    ranked_df = with_rank(
        materialize(first_seen_df, "first-seen"),
        ["column_name"],
        ["seen_at", "category"],
        "place",
    )
    return materialize(
        ranked_df.select("column_name", "category", (F.col("place") - 1).alias("code")),
        "codes",
    )


def apply_codes(
    df: DataFrame, columns: Sequence[str], codes_df: DataFrame
) -> DataFrame:
    """Replace values with their codes, using -1 for null and unknown values.

    Small code tables are inlined as literals. Larger ones are joined, so there is no cardinality limit.
    """
    head_rows = codes_df.limit(MAX_INLINE_CODES + 1).collect()
    if len(head_rows) <= MAX_INLINE_CODES:
        head_rows.sort(key=lambda row: row.code)
        categories = {
            column: [row.category for row in head_rows if row.column_name == column]
            for column in columns
        }
        return df.withColumns(
            {
                column: _category_index(categories[column], F.col(column))
                for column in columns
            }
        )
    for column in columns:
        lookup_df = codes_df.filter(F.col("column_name") == column).selectExpr(
            "category AS _value", "code AS _code"
        )
        df = (
            df.join(lookup_df, F.col(column).cast("string") == F.col("_value"), "left")
            .withColumn(column, F.coalesce("_code", F.lit(UNKNOWN_CODE)))
            .drop("_value", "_code")
        )
    return df


def _category_index(categories: Sequence[str], value: Column) -> Column:
    position = F.array_position(
        constant_array(categories, "string"), value.cast("string")
    )
    return F.coalesce(position - 1, F.lit(UNKNOWN_CODE)).cast("int")


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], *keep: Column
) -> DataFrame:
    """Unpivot to one row per non-null value: ``column_name``, ``category`` (string) and ``number`` (integers only)."""
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        f"{sql_literal(column)}, string({quoted(column)}), "
        f"bigint({'NULL' if dtypes[column] == 'string' else quoted(column)})"
        for column in columns
    )
    stack_expr = F.expr(f"stack({len(columns)}, {stack_args})").alias(
        "column_name", "category", "number"
    )
    return df.select(stack_expr, *keep).filter(F.col("category").isNotNull())
