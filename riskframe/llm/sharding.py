"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their next
free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard reassigns
few slots besides its own. A row's slot is a hash of its key, and its shard is one lookup in the broadcast table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.storage import create_small_dataframe

MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """Shard ids and the size of their lookup table, which must be a prime no greater than ``MAX_SLOTS``.

    Use at least about 100 slots per shard, and keep the size fixed when adding or removing shards.
    """

    shards: Sequence[int]
    size: int = 65_537

    def __post_init__(self) -> None:
        if not 0 < len(set(self.shards)) == len(self.shards) <= self.size:
            raise ValueError(
                "shards must be distinct, and from one to as many as there are slots"
            )
        if not 2 <= self.size <= MAX_SLOTS or any(
            self.size % n == 0 for n in range(2, math.isqrt(self.size) + 1)
        ):
            raise ValueError(f"size must be a prime of at most {MAX_SLOTS}")

    def preference(self, shard: int) -> tuple[int, int]:
        """Return a shard's starting slot and step. The table size is prime, so the probe sequence visits every slot."""
        digest = hashlib.sha256(str(shard).encode()).digest()
        return (
            int.from_bytes(digest[:8]) % self.size,
            int.from_bytes(digest[8:16]) % (self.size - 1) + 1,
        )

    def owners(self) -> list[int]:
        """Return the shard assigned to each slot."""
        probe_state = {shard: self.preference(shard) for shard in sorted(self.shards)}
        slot_to_shard = [None] * self.size
        for shard in islice(cycle(probe_state), self.size):
            slot, step = probe_state[shard]
            while slot_to_shard[slot] is not None:
                slot = (slot + step) % self.size
            slot_to_shard[slot], probe_state[shard] = shard, (slot, step)
        return slot_to_shard

    def assign(self, df: DataFrame, key: str | Column = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns without a shuffle.

        The key is hashed as a string, so assignments are stable across integer types. Rows with equal keys go to the
        same shard, as do all rows with a null key.
        """
        key = F.col(quoted(key)) if isinstance(key, str) else key
        lookup_df = create_small_dataframe(
            df.sparkSession, enumerate(self.owners()), "slot int, shard int"
        )
        slotted_df = df.withColumn(
            "slot", F.pmod(F.xxhash64(key.cast("string")), F.lit(self.size)).cast("int")
        )
        slotted_df = slotted_df.drop("shard")
        return slotted_df.join(F.broadcast(lookup_df), "slot", "left").select(
            *map(quoted, slotted_df.columns), "shard"
        )

    def write(self, df: DataFrame, path: str, key: str | Column = "doc_id") -> None:
        """Write Parquet partitioned by ``shard``. Spark splits a large shard across several tasks and files."""
        self.assign(df, key).hint("rebalance", "shard").write.partitionBy(
            "shard"
        ).parquet(path)
