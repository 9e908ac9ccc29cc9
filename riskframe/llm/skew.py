"""Mitigate data skew with salted joins and hot key detection."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tasks import map_blocks

MAX_HOT_HASHES = 1_000_000

_SALTS_PER_PARTITION = 4
_HOT_SAMPLE_HITS = 24


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread: str,
    how: str = "left",
    asking: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df``, whose keys may be arbitrarily skewed.

    The salt is a hash of the ``spread`` column. Each lookup row is replicated only for the salts that occur with
    its key, so rare keys are not inflated. Finding those pairs takes a second scan of ``df``, unless ``asking``
    provides a cheaper source of the same ``key`` and ``spread`` values.
    """
    salt = F.pmod(
        F.xxhash64(spread),
        F.lit(_SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)),
    )
    salted_keys = (
        (df if asking is None else asking).select(key, salt.alias("salt")).distinct()
    )
    return (
        df.withColumn("salt", salt)
        .join(salted_keys.join(lookup_df, key), [key, "salt"], how)
        .drop("salt")
    )


def find_hot_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], min_count: float
) -> np.ndarray:
    """Return up to ``MAX_HOT_HASHES`` hashes that occur roughly ``min_count`` times or more, most frequent first.

    Like a range partitioner, this works from a sample and is used only to balance a shuffle. Callers produce the
    same results regardless of which hashes it returns.
    """

    def count_hashes(block: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = np.unique(hash_fn(block["text"]), return_counts=True)
        return pa.record_batch({"hash": hashes.view(np.int64), "seen": counts})

    sample = texts.sample(min(2 * _HOT_SAMPLE_HITS / max(min_count, 1), 1.0), seed=0)
    counts = (
        map_blocks(sample, count_hashes, "hash long, seen long")
        .groupBy("hash")
        .agg(F.sum("seen").alias("seen"))
    )
    hot_df = (
        counts.filter(F.col("seen") >= _HOT_SAMPLE_HITS)
        .orderBy(F.desc("seen"), "hash")
        .limit(MAX_HOT_HASHES)
    )
    return hot_df.toArrow()["hash"].to_numpy().view(np.uint64)
