"""Run functions over Arrow blocks on executors and cache their models per worker."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.names import column_names
from riskframe.llm.arrays import BLOCK_BYTES, slice_texts_by_size

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class WorkerSingleton:
    """A value built lazily from a broadcast factory, once per Python worker, and reused across its tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Any:
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["value"]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks each, unless the session already sets a limit.

    Each batch is copied several times between the JVM and Python, and both retain the memory of their largest batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of whole texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts_by_size(texts):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    use_small_batches(SparkSession.active())
    return F.arrow_udf(process_batches, result_type)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows, sized by the bytes in their ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_size(batch["text"], block_bytes):
                yield func(batch[row_slice])
        pa.default_memory_pool().release_unused()

    use_small_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    (temp_col,) = column_names(["fields"], df.columns)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
