"""Cell-level cleaning rules for recoding, sentinel values and outliers. Rules never drop rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.functions.numeric import nan_to_null

_COMPARISONS = {"equals": operator.eq, "below": operator.lt, "above": operator.gt}


@dataclass(frozen=True)
class CleaningRule:
    """Replace values equal to, strictly below or strictly above ``threshold`` with ``replacement`` (default null)."""

    column: str
    comparison: str
    threshold: int
    replacement: int | None = None

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"comparison must be one of {list(_COMPARISONS)}, not {self.comparison!r}"
            )

    def hits(self, value: Column) -> Column:
        return _COMPARISONS[self.comparison](value, self.threshold)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("float", "double")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def apply_cleaning_rules(df: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    """Replace NaN with null, then apply the rules in order."""
    cleaned: dict[str, Column] = {}
    for rule in rules:
        value = cleaned.get(rule.column, F.col(rule.column))
        cleaned[rule.column] = F.when(rule.hits(value), rule.replacement).otherwise(
            value
        )
    return replace_nan_with_null(df).withColumns(cleaned)


def audit_rules(df: DataFrame, rules: Sequence[CleaningRule]) -> DataFrame:
    """Return one row per rule with its column's non-missing value count and the number of values it would change."""
    rule_stats = []
    for rule in rules:
        value = nan_to_null(F.col(rule.column))
        rule_stats.append(
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.comparison).alias("comparison"),
                F.lit(rule.threshold).cast("bigint").alias("threshold"),
                F.count(value).alias("value_count"),
                F.count_if(rule.hits(value)).alias("hit_count"),
            )
        )
    return df.agg(F.array(*rule_stats).alias("rules")).select(F.inline("rules"))
