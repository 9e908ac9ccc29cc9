"""Split CSV lines into cells and parse the cells as typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in input files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "#N/A")

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long lines.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if its quoting is malformed. Whitespace is preserved.

    ``from_csv`` cannot be used here: it silently repairs malformed quoting and requires a fixed schema.
    """
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        F.array_join(cells, ",") == line, F.transform(cells, _unquote)
    )


def missing_to_null(cell: Column) -> Column:
    """Replace any of the ``NULL_MARKERS`` with null."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null for malformed or out-of-range numbers."""
    if data_type == "string":
        return text
    return F.when(text.rlike(_NUMERIC_PATTERNS[data_type]), text.try_cast(data_type))


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first of bigint, double and string that parses all values, or double if there are none."""
    type_rank = (
        F.when(text.isNull(), None)
        .when(strict_cast(text, "bigint").isNotNull(), 0)
        .when(text.rlike(_DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    return F.lit(["bigint", "double", "string"])[F.coalesce(F.max(type_rank), F.lit(1))]


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
