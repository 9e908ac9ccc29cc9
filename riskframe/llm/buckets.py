"""Shuffle large numbers of small records as compressed columnar batches.

The overhead of one Spark row per shingle would be several times the shingle's size. Instead, a batch's records for
each bucket are packed into one row (a shuffle block). Tasks process buckets sequentially, and each fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.arrays import mix, run_offsets

SHUFFLE_BLOCK_SCHEMA = "address long, raw_size long, payload binary"
MAX_FAN_OUT = 512
MAX_LOCAL_FAN_OUT = 32

_RELAY_BATCH_BYTES = 16 << 20


def document_hashes(records: pa.RecordBatch) -> np.ndarray:
    """Hash each record's ``id`` and ``version``."""
    return mix(records["id"].to_numpy() ^ records["version"].to_numpy())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


class HashBuckets:
    """Hash-partitions records into at least ``min_buckets`` buckets, and at least one per partition.

    A batch is split into at most ``MAX_FAN_OUT`` shuffle blocks, so that blocks stay large enough to compress at
    any corpus size. A task that receives too much data for one bucket splits it locally into at most
    ``MAX_LOCAL_FAN_OUT`` buckets. Higher bucket counts take extra shuffles, one per digit of the bucket id.
    """

    def __init__(self, schema: pa.Schema, min_buckets: float, num_partitions: int):
        min_buckets = max(math.ceil(min_buckets), num_partitions, 2)
        self._schema = schema.append(pa.field("route", pa.uint32()))
        self._hops = max(
            math.ceil(math.log(min_buckets / MAX_LOCAL_FAN_OUT, MAX_FAN_OUT)), 1
        )
        self._fan_out = min(math.ceil(min_buckets ** (1 / self._hops)), MAX_FAN_OUT)
        self._receivers = self._fan_out**self._hops
        self._local_fan_out = math.ceil(min_buckets / self._receivers)
        self.count = self._receivers * self._local_fan_out
        self._partitions = min(max(num_partitions, self.count // 16), self._receivers)

    def parcels(self, records: pa.RecordBatch, hashes: np.ndarray) -> pa.RecordBatch:
        """Partition records by hash into shuffle blocks, returned as rows of ``SHUFFLE_BLOCK_SCHEMA``."""
        routed = records.append_column(
            "route", pa.array((hashes % self.count).astype(np.uint32))
        )
        return self._forward(
            routed, int(hashes.sum()) % self._receivers, self._fan_out, self._receivers
        )

    def reduce(
        self,
        blocks_df: DataFrame,
        reduce_fn: Callable[[int, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and call ``reduce_fn`` with the id and records of each non-empty bucket."""

        def reroute(
            shuffled_df: DataFrame, fan_out: int, num_addresses: int
        ) -> DataFrame:
            def reroute_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for address, record_batches in self._opened(batches):
                    for records in coalesce_batches(record_batches, _RELAY_BATCH_BYTES):
                        yield self._forward(records, address, fan_out, num_addresses)
                pa.default_memory_pool().release_unused()

            return shuffled_df.mapInArrow(reroute_partition, SHUFFLE_BLOCK_SCHEMA)

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for address, record_batches in self._opened(batches):
                yield from reduce_fn(
                    address,
                    (records.drop_columns("route") for records in record_batches),
                )
            pa.default_memory_pool().release_unused()

        blocks_df = self._shuffled(blocks_df)
        for _ in range(self._hops - 1):
            blocks_df = self._shuffled(
                reroute(blocks_df, self._fan_out, self._receivers)
            )
        if self._local_fan_out > 1:
            blocks_df = reroute(
                blocks_df, self._local_fan_out, self.count
            ).sortWithinPartitions("address")
        return blocks_df.mapInArrow(reduce_partition, schema)

    def _shuffled(self, blocks_df: DataFrame) -> DataFrame:
        return blocks_df.repartitionById(
            self._partitions, blocks_df.address.cast("int")
        ).sortWithinPartitions("address")

    def _forward(
        self, records: pa.RecordBatch, source_address: int, fan_out: int, count: int
    ) -> pa.RecordBatch:
        """Split records into compressed blocks, shifting the next route digit into the address modulo ``count``.

        By the last shuffle, the initial address has been shifted out entirely.
        """
        remaining_route, digits = np.divmod(
            records["route"].to_numpy(), np.uint32(fan_out)
        )
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        records = (
            records.set_column(
                records.num_columns - 1, "route", pa.array(remaining_route)
            )
            .take(order)
            .cast(self._schema)
        )
        offsets = run_offsets(digits[order])
        addresses = (
            source_address * fan_out + digits[order[offsets[:-1]]].astype(np.int64)
        ) % count
        codec = pa.Codec("zstd", 1)
        buffers = [
            records[start:end].serialize() for start, end in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "address": addresses,
                "raw_size": pa.array([buffer.size for buffer in buffers], pa.int64()),
                "payload": pa.array(
                    [codec.compress(buffer, asbytes=True) for buffer in buffers],
                    pa.binary(),
                ),
            }
        )

    def _opened(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
        codec = pa.Codec("zstd")
        blocks = (
            block
            for batch in batches
            for block in zip(
                batch["address"].to_pylist(),
                batch["raw_size"].to_pylist(),
                batch["payload"],
            )
        )
        for address, group in groupby(blocks, itemgetter(0)):
            buffers = (
                codec.decompress(payload.as_buffer(), size)
                for _, size, payload in group
            )
            yield address, (
                pa.ipc.read_record_batch(buffer, self._schema) for buffer in buffers
            )
