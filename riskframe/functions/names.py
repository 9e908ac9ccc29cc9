"""Feature naming, and escaping of data-derived identifiers and literals for use in a query plan.

Stages with hundreds of columns are written as SQL expressions, because Spark parses these several times
faster than it builds the same expression trees through the ``Column`` API.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_name(*parts: object) -> str:
    """Build a name of the form ``prefix_column_statistic``, skipping empty parts."""
    return "_".join(str(part) for part in parts if part != "")


def column_names(features: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Return column names for ``features`` that do not collide with each other or with ``reserved``.

    Spark column names are case-insensitive but categories are not, so the second of ``job_Clerk`` and ``job_clerk``
    is stored as ``job_clerk#2``. ``${`` is rewritten to prevent Spark's variable substitution.
    """
    used = {name.upper().casefold() for name in reserved}
    columns = []
    for feature in features:
        base_name = column = feature.replace("${", "$_{")
        suffix = 1
        while column.upper().casefold() in used:
            suffix += 1
            column = f"{base_name}#{suffix}"
        used.add(column.upper().casefold())
        columns.append(column)
    return columns


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + column.replace("`", "``") + "`"


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else str(int(value))
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, passed to Spark in one call and constant-folded before execution."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
