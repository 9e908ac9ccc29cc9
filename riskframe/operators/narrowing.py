"""Reduce table size by downcasting each 64-bit column to the narrowest type that fits its values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.functions.numeric import FLOAT_MAX, finite, nan_to_null
from riskframe.operators.features import explode_vectors

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


class TypeChange(NamedTuple):
    column_name: str
    old_type: str
    new_type: str
    min_value: float | None
    max_value: float | None


TYPE_CHANGE_SCHEMA = "column_name string, old_type string, new_type string, min_value double, max_value double"


def infer_downcasts(
    packed_df: DataFrame, columns: Sequence[tuple[str, str]]
) -> list[TypeChange]:
    """Infer a target type for each (name, type) in ``columns``, which must match the vector order of ``packed_df``.

    Integer type bounds are exclusive, so a maximum of 127 requires a smallint. A double is downcast to
    float unless it has a finite value outside the float range.
    """
    value = nan_to_null(F.col("value"))
    ranges_df = (
        explode_vectors(packed_df)
        .groupBy("position")
        .agg(F.min(value), F.max(value), F.bool_or(F.abs(finite(value)) > FLOAT_MAX))
    )
    stats_by_position = {position: stats for position, *stats in ranges_df.collect()}
    changes = []
    for position, (name, old_type) in enumerate(columns):
        min_value, max_value, overflows_float = stats_by_position.get(
            position, (None, None, False)
        )
        if old_type in ("double", "float"):
            new_type = "double" if overflows_float else "float"
        else:
            new_type = _smallest_integer_type(min_value, max_value) or old_type
        changes.append(TypeChange(name, old_type, new_type, min_value, max_value))
    return changes


def apply_downcasts(df: DataFrame, changes: Sequence[TypeChange]) -> DataFrame:
    """Cast the columns. Integers, nulls and infinities are preserved; other values round to the nearest float."""
    new_types = {change.column_name: change.new_type for change in changes}
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(name)} AS {new_types[name]}) AS {quoted(name)}"
                if name in new_types
                else quoted(name)
            )
            for name in df.columns
        )
    )


def _smallest_integer_type(
    min_value: float | None, max_value: float | None
) -> str | None:
    if min_value is None:
        return None
    candidates = (
        name
        for name, bits in _INTEGER_BITS.items()
        if max(-min_value, max_value + 1) < 2 ** (bits - 1)
    )
    return next(candidates, None)
