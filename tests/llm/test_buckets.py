import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import buckets
from riskframe.llm.buckets import SHUFFLE_BLOCK_SCHEMA, HashBuckets
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    ("wanted", "shuffles"), [(4, 1), (11, 1), (16, 2), (40, 2), (60, 3)]
)
def test_routes_records_to_buckets_with_minimal_shuffles(
    spark, monkeypatch, wanted, shuffles
):
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(buckets, "MAX_LOCAL_FAN_OUT", 3)
    partitioner = HashBuckets(pa.schema({"id": pa.int64()}), wanted, 2)

    def to_shuffle_blocks(batches):
        return (
            partitioner.parcels(batch, batch["id"].to_numpy().astype(np.uint64))
            for batch in batches
        )

    def collect_bucket_ids(bucket_id, batches):
        yield pa.record_batch(
            {
                "bucket": [bucket_id],
                "ids": [sorted(pa.concat_batches(list(batches))["id"].to_pylist())],
            }
        )

    blocks_df = spark.range(0, 500, 1, 3).mapInArrow(
        to_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA
    )
    result_df = partitioner.reduce(
        blocks_df, collect_bucket_ids, "bucket long, ids array<long>"
    )
    assert (
        get_physical_plan(result_df).count("Exchange") == shuffles
        and partitioner.count >= wanted
    )
    bucket_ids, id_groups = zip(*result_df.collect())
    assert sorted(bucket_ids) == list(range(partitioner.count))
    assert sorted(id_groups) == [
        list(range(start, 500, partitioner.count)) for start in range(partitioner.count)
    ]
