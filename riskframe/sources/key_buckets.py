"""Store a table partitioned by hash bucket of its key, so that key lookups can skip unrelated buckets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.storage import Folder, create_small_dataframe

BUCKETS_SETTING = "spark.riskframe.keyBuckets"
DEFAULT_BUCKETS = 16


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new table. Existing tables keep the count they were created with."""
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


def compute_bucket_id(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(num_buckets)).cast(
        "string"
    )


def write_buckets(df: DataFrame, key: str, num_buckets: int, path: str) -> None:
    """Write one partition per non-empty bucket. Spark splits large buckets across several tasks."""
    bucketed_df = df.withColumn("bucket", compute_bucket_id(key, num_buckets)).hint(
        "rebalance", "bucket"
    )
    bucketed_df.sortWithinPartitions("bucket", key).write.partitionBy("bucket").parquet(
        path
    )


def list_bucket_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each written bucket ID to its partition folder name."""
    return {
        name.partition("=")[2]: name for name in Folder(spark, path).names("bucket=*")
    }


def read_folders(parent: Folder, names: Iterable[str], schema: StructType) -> DataFrame:
    paths = [parent / name for name in names]
    return (
        parent.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_dataframe(parent.spark, [], schema)
    )
