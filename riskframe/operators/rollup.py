"""Roll a child table up to one row per parent key, in a single aggregation.

Statistics ignore nulls. ``var`` is the sample variance, a ``sum`` of only nulls is 0, ``size`` counts rows,
``nunique`` is an exact distinct count, and empty or undefined results are null. Every statistic is partially
aggregated before the shuffle, so skewed keys add no cost beyond processing their rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import column_names, feature_name, quoted
from riskframe.operators.combine import join_rollups
from riskframe.operators.encoding import Vocabulary, indicator_sums, one_hot
from riskframe.operators.features import CATEGORY, NUMERIC, Feature, FeatureTable

# Up to this many categories, one sum per indicator in the main aggregation is cheaper than a separate aggregation.
MAX_SUMMED_INDICATORS = 200

_AGGREGATE_SQL = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "sum": "coalesce(sum({}), 0)",
    # Floating-point error can give constant values a variance just above 0; force an exact 0 to preserve ties.
    "var": "var_samp({0}) * int(min({0}) < max({0}))",
    "size": "count({})",
    "nunique": "count(DISTINCT {})",
}
# All statistics of an indicator can be derived from its count of ones, so it adds only that sum to the shuffle.
_INDICATOR_AGGREGATE_SQL = {
    "min": "int({ones} = {rows})",
    "max": "int({ones} > 0)",
    "mean": "{ones} / {rows}",
    "sum": "{ones}",
    "var": "try_divide(double({ones}) * ({rows} - {ones}), double({rows}) * ({rows} - 1))",
}
_UNDEFINED_WITH_INFINITIES = ("mean", "sum", "var")


@dataclass(frozen=True)
class Statistic:
    """One rollup output: the aggregate ``how`` of ``column`` over rows matching the SQL predicate ``where``."""

    name: str
    how: str
    column: str | None = None
    where: str | None = None
    kind: str = NUMERIC

    def __post_init__(self) -> None:
        if self.how not in _AGGREGATE_SQL:
            raise ValueError(
                f"statistic must be one of {list(_AGGREGATE_SQL)}, not {self.how!r}"
            )


def build_statistics(
    spec: Mapping[str, Sequence[str]], prefix: str = "", where: str | None = None
) -> list[Statistic]:
    """Build statistics named ``prefix_column_how`` from a ``{column: [how, ...]}`` specification.

    ``where`` restricts them to a segment of the rows. A key with no rows in the segment gets null for every
    statistic, including sums, as if the segment had been aggregated separately and left-joined.
    """
    return [
        Statistic(feature_name(prefix, column, how), how, column, where)
        for column, hows in spec.items()
        for how in hows
    ]


def feature_statistics(
    features: Iterable[Feature], hows: Sequence[str], prefix: str = ""
) -> list[Statistic]:
    """Build one statistic for each combination of feature and aggregate in ``hows``."""
    return [
        Statistic(
            feature_name(prefix, feature.name, how),
            how,
            feature.column,
            kind=feature.kind,
        )
        for feature in features
        for how in hows
    ]


def share_statistics(
    indicators: Iterable[Feature], prefix: str = ""
) -> list[Statistic]:
    """Build a mean statistic for each indicator, which gives the share of a key's rows in that category."""
    return feature_statistics(indicators, ["mean"], prefix)


def row_count(prefix: str) -> Statistic:
    return Statistic(feature_name(prefix, "count"), "size")


def rollup(df: DataFrame, key: str, statistics: Sequence[Statistic]) -> FeatureTable:
    """Compute ``statistics`` with one row per non-null key. NaN must already have been replaced with null."""
    dtypes = dict(df.dtypes)
    columns = column_names((statistic.name for statistic in statistics), [key])
    aggregates = [
        F.expr(f"{_aggregate_sql(statistic, dtypes)} AS {quoted(column)}")
        for statistic, column in zip(statistics, columns)
    ]
    return FeatureTable(
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates),
        tuple(
            Feature(statistic.name, column, statistic.kind)
            for statistic, column in zip(statistics, columns)
        ),
    )


def rollup_with_categories(
    df: DataFrame,
    key: str,
    statistics: Sequence[Statistic],
    vocabulary: Vocabulary,
    prefix: str = "",
    hows: Sequence[str] = ("mean",),
    null_category: bool = True,
) -> FeatureTable:
    """Run ``rollup`` and add the ``hows`` aggregates of every category indicator.

    The high- and low-cardinality query plans produce the same features.
    """
    if is_high_cardinality(vocabulary):
        names = [feature_name(prefix, name) for name in vocabulary.names(null_category)]
        category_stats = indicator_statistics(
            indicator_sums(df, key, vocabulary, null_category, F.lit(1)),
            key,
            names,
            hows,
        )
        return join_rollups(rollup(df, key, statistics), [category_stats], key)
    encoded = one_hot(df, vocabulary, null_category, keep=list(vocabulary.values))
    return rollup(
        encoded.frame,
        key,
        [*statistics, *feature_statistics(encoded.features, hows, prefix)],
    )


def is_high_cardinality(vocabulary: Vocabulary) -> bool:
    return vocabulary.size > MAX_SUMMED_INDICATORS


def indicator_statistics(
    sums: DataFrame, key: str, names: Sequence[str], hows: Sequence[str]
) -> FeatureTable:
    """Derive features named ``name_how`` from the output of ``indicator_sums``."""

    def build_statistic_array(how: str) -> Column:
        return F.expr(
            f"transform(sums, ones -> {_INDICATOR_AGGREGATE_SQL[how].format(ones='ones', rows='total')})"
        )

    return FeatureTable.of_arrays(
        sums,
        [key],
        [
            (build_statistic_array(how), [f"{name}_{how}" for name in names])
            for how in hows
        ],
    )


def _aggregate_sql(statistic: Statistic, dtypes: Mapping[str, str]) -> str:
    value = "1" if statistic.how == "size" else quoted(statistic.column)
    if statistic.where:
        value = f"IF({statistic.where}, {value}, NULL)"
    elif (
        statistic.kind == CATEGORY
        and dtypes[statistic.column] == "int"
        and statistic.how in _INDICATOR_AGGREGATE_SQL
    ):
        return _INDICATOR_AGGREGATE_SQL[statistic.how].format(
            ones=f"sum({value})", rows="count(1)"
        )
    sql = _AGGREGATE_SQL[statistic.how].format(value)
    if statistic.how in _UNDEFINED_WITH_INFINITIES and dtypes.get(statistic.column) in (
        "float",
        "double",
    ):
        sql = f"nanvl({sql}, NULL)"
    return f"IF(bool_or({statistic.where}), {sql}, NULL)" if statistic.where else sql
