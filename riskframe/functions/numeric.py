"""Numeric column expressions that represent missing values as null and never raise on division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_MAX = 3.4028234663852886e38
_CELLS_PER_OCTAVE = 128
_MIN_EXPONENT = -1075


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def probability(value: Column) -> Column:
    """Return the value, or null if it is outside [0, 1]."""
    return F.when(value.between(0, 1), value)


def binary_label(label: Column) -> Column:
    """Cast a boolean or 0/1 label to an integer. Any other value fails the job, as its class cannot be inferred."""
    numeric_label = label.cast("double")
    error_message = F.concat(
        F.lit("a label must be 0 or 1, not "), label.cast("string")
    )
    return F.when(~numeric_label.isin(0, 1), F.raise_error(error_message)).otherwise(
        numeric_label.cast("int")
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns. x/0 is infinity with the sign of x, and an undefined result is null."""
    quotient = F.when(denominator == 0, numerator * math.inf).otherwise(
        F.try_divide(numerator, denominator)
    )
    return nan_to_null(quotient)


def replace_infinity(value: Column, replacement: float) -> Column:
    """Replace positive infinity only. Finite values above ``replacement`` and negative infinity are unchanged."""
    return F.when(value == math.inf, float(replacement)).otherwise(value)


def difference(left: Column, right: Column) -> Column:
    """Subtract ``right`` from ``left``, returning null if the result is undefined."""
    return nan_to_null(left - right)


def positive_part(value: Column) -> Column:
    """Return the value if it is positive, and 0 otherwise, including for null and NaN."""
    return F.greatest(nan_to_null(value), F.lit(0.0))


def clamp(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return (
        F.when(value < F.lit(low), low).when(value > F.lit(high), high).otherwise(value)
    )


def round_to_int(value: Column) -> Column:
    """Round half to even, returning null on 32-bit overflow."""
    return F.rint(value).try_cast("int")


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero, returning null on 32-bit overflow."""
    return value.try_cast("int")


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, even beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole rounded half to even at one decimal. Integer arithmetic keeps ties exact."""
    tenths = integer_divide(part * 1000, whole)
    twice_remainder = part * 1000 % whole * 2
    round_up = (twice_remainder > whole) | (
        (twice_remainder == whole) & (tenths % 2 == 1)
    )
    return (tenths + round_up.cast("int")) / 10


def magnitude_cell(value: Column) -> Column:
    """Map a finite value to its cell index on a fixed logarithmic grid. The mapping is non-decreasing.

    Cells are about 0.5% wide. There are roughly half a million, each containing fewer than 100,000
    distinct 32-bit floats. This bounds both the size of a histogram over cells and the work within a cell.
    """
    shifted_log2 = F.log2(F.abs(value)) - _MIN_EXPONENT
    return F.coalesce(
        F.floor(F.signum(value) * shifted_log2 * _CELLS_PER_OCTAVE), F.lit(0)
    )


def key_hash(key: Column, seed: int) -> Column:
    """Return a seeded 64-bit hash of the key cast to string, so that downcasting the key does not change it."""
    return F.xxhash64(F.lit(seed), key.cast("string"))


def seeded_uniform(seed: int, *key_columns: Column) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and ``key_columns``, so task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / float(
        2**53
    )
