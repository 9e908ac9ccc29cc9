"""Semi-join or anti-join wide rows against a table of keys while minimizing the shuffle.

The strategy depends on the key count. Small key sets are broadcast. For larger ones, a size-bounded blocked Bloom
filter (Putze et al., 2007) is broadcast, and only the rows that pass it are shuffled for the join. If the filter
would be saturated, all rows are shuffled. Every strategy gives the same result and uses only built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import column_names, quoted
from riskframe.operators.combine import MAX_BROADCAST_ROWS

MAX_FILTER_WORDS = 1 << 20

# Target and maximum keys per 64-bit word. At three bits per key, the false positive rates are about 1% and 50%.
_ROOMY, _FULL = 4, 32


def filter_by_keys(rows: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Semi-join ``rows`` to the single-column ``keys`` if ``keep``, else anti-join. Both should be materialized."""
    (key,), n_keys, how = (
        keys.columns,
        keys.count(),
        "left_semi" if keep else "left_anti",
    )
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), key, how)
    if n_keys > _FULL * MAX_FILTER_WORDS:
        return rows.join(keys, key, how)
    word_col, bits_col = column_names(["word", "bits"], rows.columns)
    word_idx, mask = _bloom_word_and_mask(
        F.col(quoted(key)), min(n_keys // _ROOMY + 1, MAX_FILTER_WORDS)
    )
    bloom_filter = keys.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = rows.withColumn(word_col, word_idx).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    may_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    joined = probed.filter(may_match).drop(word_col, bits_col).join(keys, key, how)
    return (
        joined
        if keep
        else joined.unionByName(probed.filter(~may_match).drop(word_col, bits_col))
    )


def _bloom_word_and_mask(key: Column, words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(F.shiftright(key_hash, 18), F.lit(words)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
