"""Feature data in three formats: wide (one column per feature), packed (one array) and long (one row per feature)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.functions.names import column_names, constant_array, quoted
from riskframe.functions.numeric import finite

NUMERIC = "numeric"
CATEGORY = "category"
VECTOR_COLUMN = "features"


@dataclass(frozen=True)
class Feature:
    """A model input. ``name`` is the exact name; ``column`` differs only when names would be ambiguous in Spark.

    Features that can number in the thousands are not expanded into separate columns until requested. They are
    stored in the shared column named by ``array``, in the order in which they are listed.
    """

    name: str
    column: str
    kind: str = NUMERIC
    origin: str = ""
    array: str | None = None


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame and the metadata of the features it contains."""

    frame: DataFrame
    features: tuple[Feature, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, columns: Iterable[str]) -> FeatureTable:
        """Create a table that uses existing columns as numeric features."""
        return cls(df, tuple(Feature(column, column) for column in columns))

    @classmethod
    def of_arrays(
        cls, df: DataFrame, keep: Sequence[str], arrays: Iterable[tuple[Column, list]]
    ) -> FeatureTable:
        """Create a table from the ``keep`` columns and categorical features given as (array, element names) pairs."""
        columns, features = [], []
        for values, names in arrays:
            if aliases := column_names(names, keep):
                columns.append(values.alias(f"_{aliases[0]}"))
                features += [
                    Feature(name, column, CATEGORY, array=f"_{aliases[0]}")
                    for name, column in zip(names, aliases)
                ]
        return cls(df.select(*map(quoted, keep), *columns), tuple(features))

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def other_columns(self) -> list[str]:
        """The non-feature columns, such as keys and labels."""
        feature_columns = set(_holders(self.features))
        return [
            column for column in self.frame.columns if column not in feature_columns
        ]

    def of_kind(self, kind: str) -> tuple[Feature, ...]:
        return tuple(feature for feature in self.features if feature.kind == kind)

    def only(self, kind: str) -> FeatureTable:
        """Keep only the features of the given kind, so that Spark can prune the rest from the plan."""
        selected_features = self.of_kind(kind)
        columns = [*self.other_columns, *_holders(selected_features)]
        return FeatureTable(
            self.frame.selectExpr(*map(quoted, columns)), selected_features
        )

    def from_origin(self, origin: str) -> FeatureTable:
        return replace(
            self,
            features=tuple(
                replace(feature, origin=origin) for feature in self.features
            ),
        )

    def wide(self) -> FeatureTable:
        """Convert to wide format, with one column per feature."""
        if not any(feature.array for feature in self.features):
            return self
        columns = [
            (
                f"{quoted(array_column)}[{index}] AS {quoted(feature.column)}"
                if array_column
                else quoted(feature.column)
            )
            for array_column, group in groupby(
                self.features, lambda feature: feature.array
            )
            for index, feature in enumerate(group)
        ]
        wide_df = self.frame.selectExpr(*map(quoted, self.other_columns), *columns)
        return FeatureTable(
            wide_df, tuple(replace(feature, array=None) for feature in self.features)
        )

    def packed(self) -> DataFrame:
        """Pack the features into a single array of doubles, keeping all other columns."""
        return with_vector(
            self.frame,
            feature_array(self.features),
            self.names,
            drop=_holders(self.features),
        )

    def vectors(self) -> DataFrame:
        """Return the packed features as model input, with NaN and infinities replaced by null."""
        return prepare_model_input(self.packed(), self.names)

    def long(
        self, name_as: str = "feature", value_as: str = "feature_value"
    ) -> DataFrame:
        """Convert to long format, with one row per input row and feature, including null values."""
        return melt(self.packed(), name_as, value_as)


def feature_array(features: Sequence[Feature], element_type: str = "double") -> Column:
    """Combine the feature values into one array, whether they are stored in scalar or array columns."""
    array_exprs = []
    for array_column, group in groupby(features, lambda feature: feature.array):
        values = [f"{element_type}({quoted(feature.column)})" for feature in group]
        if array_column:
            nulls = f"array_repeat({element_type}(NULL), {len(values)})"
            array_exprs.append(
                f"coalesce(CAST({quoted(array_column)} AS ARRAY<{element_type}>), {nulls})"
            )
        else:
            array_exprs.append(f"array({', '.join(values)})")
    concat_sql = (
        f"concat({', '.join(array_exprs)})"
        if len(array_exprs) > 1
        else "".join(array_exprs) or "array()"
    )
    return F.expr(f"CAST({concat_sql} AS ARRAY<{element_type}>)")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order. Selecting by type picks up new columns automatically."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def split_by_label(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows for training and unlabelled rows for scoring."""
    return df.filter(F.col(label).isNotNull()), df.filter(F.col(label).isNull())


def with_vector(
    df: DataFrame, values: Column, names: Iterable[str], drop: Iterable[str] = ()
) -> DataFrame:
    """Add or replace the vector column. Feature names are stored in its metadata, which Parquet preserves."""
    names, dropped_columns = list(names), {VECTOR_COLUMN, *drop}
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several features share the names {duplicates}")
    passthrough_columns = (
        quoted(column) for column in df.columns if column not in dropped_columns
    )
    return df.select(
        *passthrough_columns, values.alias(VECTOR_COLUMN, metadata={"names": names})
    )


def get_feature_names(vectors_df: DataFrame) -> list[str]:
    """Return the feature names of a packed table, in vector order."""
    return vectors_df.schema[VECTOR_COLUMN].metadata["names"]


def select_features(
    vectors_df: DataFrame,
    names: Iterable[str],
    transform: Callable[..., Column] | None = None,
    **constants: Mapping,
) -> Column:
    """Select features by name into an array, so that a fitted stage does not depend on their input order.

    If given, ``transform`` is applied to each value. It receives the value, followed by that feature's entry in
    each of the ``constants``, which map feature names to numbers.
    """
    requested = list(names)
    available = get_feature_names(vectors_df)
    if requested == available and not transform:
        return F.col(VECTOR_COLUMN)
    positions = {name: position for position, name in enumerate(available)}
    if missing := [name for name in requested if name not in positions]:
        raise ValueError(f"the vectors lack the features {missing}")
    entries = constant_array(
        (
            {"position": positions[name]}
            | {field: lookup[name] for field, lookup in constants.items()}
            for name in requested
        ),
        f"struct<position: int{''.join(f', {field}: double' for field in constants)}>",
    )

    def get_element(vector: Column, entry: Column) -> Column:
        value = vector[entry["position"]]
        return (
            transform(value, *(entry[field] for field in constants))
            if transform
            else value
        )

    # array_repeat evaluates the vector once and does not copy it. If the lambda referenced the column directly,
    # Spark could inline its whole expression and re-evaluate it for every element.
    return F.zip_with(
        F.array_repeat(VECTOR_COLUMN, len(requested)), entries, get_element
    )


def prepare_model_input(packed_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named features in the given order, replacing NaN and infinities with null."""
    return with_vector(packed_df, select_features(packed_df, names, finite), names)


def feature_name_at(vectors_df: DataFrame, position: str = "position") -> Column:
    """Look up the feature name for the 0-based vector index in the ``position`` column."""
    return constant_array(get_feature_names(vectors_df), "string")[F.col(position)]


def explode_vectors(vectors_df: DataFrame, *keep: str) -> DataFrame:
    """Explode the vectors into one row per element, with ``position`` and ``value`` columns."""
    # With a non-outer explode, Spark adds a filter on the array size, which would evaluate every vector twice.
    exploded_df = vectors_df.select(
        *keep, F.posexplode_outer(VECTOR_COLUMN).alias("position", "value")
    )
    return exploded_df.filter(F.col("position").isNotNull())


def melt(vectors_df: DataFrame, name_as: str, value_as: str) -> DataFrame:
    """Unpivot the vectors into one row per element, with the feature name, its value and all other columns."""
    id_columns = [column for column in vectors_df.columns if column != VECTOR_COLUMN]
    exploded_df = explode_vectors(vectors_df, *id_columns)
    return exploded_df.select(
        *id_columns,
        feature_name_at(vectors_df).alias(name_as),
        F.col("value").alias(value_as),
    )


def _holders(features: Iterable[Feature]) -> list[str]:
    return list(dict.fromkeys(feature.array or feature.column for feature in features))
