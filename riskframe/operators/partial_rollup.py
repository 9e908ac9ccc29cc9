"""Incremental rollups built from mergeable partial aggregates, for data that arrives in batches or as a stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.operators.cleaning import replace_nan_with_null
from riskframe.operators.rollup import Statistic

# The partial aggregates each statistic requires. "squares" is the sum of squared deviations from the partial's mean.
_REQUIRED_PARTIALS = {
    "min": ("min",),
    "max": ("max",),
    "sum": ("sum",),
    "mean": ("sum", "n"),
    "var": ("sum", "n", "squares"),
    "size": (),
    "nunique": (),
}
_PARTIAL_SQL = {
    "min": "min({value})",
    "max": "max({value})",
    "sum": "sum({value})",
    "n": "count({value})",
    "squares": "var_pop({value}) * count({value})",
}
# Each partial adds n * (partial mean - overall mean)^2 to "squares". Expressing this with covariances avoids both a
# second pass for the overall mean and the catastrophic cancellation caused by subtracting two sums of squares.
_MERGE_SQL = {
    "min": "min({min})",
    "max": "max({max})",
    "sum": "sum({sum})",
    "n": "sum({n})",
    "squares": (
        "sum({squares}) + count({sum}) * (covar_pop({sum}, try_divide({sum}, {n}))"
        " - try_divide(sum({sum}), sum({n})) * covar_pop({n}, try_divide({sum}, {n})))"
    ),
}
_FINALIZE_SQL = {
    "min": "{min}",
    "max": "{max}",
    "sum": "coalesce({sum}, 0)",
    "mean": "try_divide({sum}, {n})",
    "var": "IF({n} > 1, try_divide(greatest({squares}, 0), {n} - 1), NULL)",
    "size": "sum(_rows)",
    "nunique": "count(DISTINCT {value})",
}


@dataclass(frozen=True)
class PartialRollup:
    """A two-phase rollup: ``finish`` on the ``pieces`` of any split of the rows matches ``rollup`` on all of them.

    Columns that need a distinct count are added to the grouping key of the partials, so no row stores an unbounded set.
    """

    keys: Sequence[str]
    wanted: Sequence[Statistic]

    def __post_init__(self) -> None:
        if any(statistic.where for statistic in self.wanted):
            raise ValueError(
                "a partial roll-up has no segments; filter its rows instead"
            )

    def pieces(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates for a batch of rows. NaN must already have been replaced with null."""
        return self._summarise(
            df.dropna(subset=list(self.keys)), _PARTIAL_SQL, "count(1)"
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Compact partial aggregates by merging those that share a grouping key."""
        return self._summarise(partials_df, _MERGE_SQL, "sum(_rows)")

    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Finalize partial aggregates into one row per key with the requested statistics."""
        aggregates = []
        for statistic in self.wanted:
            names = _names(statistic.column)
            merge_exprs = {
                partial: template.format(**names)
                for partial, template in _MERGE_SQL.items()
            }
            sql = _FINALIZE_SQL[statistic.how].format(
                **merge_exprs, value=names["value"]
            )
            aggregates.append(F.expr(f"{sql} AS {quoted(statistic.name)}"))
        return replace_nan_with_null(partials_df.groupBy(*self.keys).agg(*aggregates))

    def _summarise(
        self, df: DataFrame, templates: dict[str, str], row_count_sql: str
    ) -> DataFrame:
        nunique_columns = dict.fromkeys(
            s.column for s in self.wanted if s.how == "nunique"
        )
        partials = dict.fromkeys(
            (s.column, partial)
            for s in self.wanted
            for partial in _REQUIRED_PARTIALS[s.how]
        )
        aggregates = (
            f"{templates[partial]} AS {{{partial}}}".format(**_names(column))
            for column, partial in partials
        )
        return df.groupBy(*self.keys, *nunique_columns).agg(
            *map(F.expr, [f"{row_count_sql} AS _rows", *aggregates])
        )


def _names(column: str | None) -> dict[str, str]:
    return {"value": quoted(str(column))} | {
        partial: quoted(f"_{column}_{partial}") for partial in _PARTIAL_SQL
    }
