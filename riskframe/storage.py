"""Utilities for folders and intermediate tables on the cluster's shared file system.

Lineage is truncated only by writing under ``spark.checkpoint.dir``, so executor loss causes no data loss.
Only a ``ScratchFolder`` is ever deleted, and only by the run that created it. Overwritten outputs are backed up.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BACKUP_SUFFIX = "_replaced"

_SCRATCH_SCOPE: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def require_empty(self) -> Folder:
        """Return this folder, or raise if it is not empty. Use for jobs that must not overwrite existing results."""
        if self.last_name("*"):
            raise FileExistsError(f"{self.path} is not empty")
        return self

    def make_room(self) -> Folder:
        """Move any existing table to the sibling ``_replaced`` folder, which Spark ignores, and return this folder.

        A non-empty folder that is not a table raises ``FileExistsError`` and is left unchanged.
        """
        if self.has("_SUCCESS") or self.has("_temporary") or self.last_name("part-*"):
            table_path = self._files.makeQualified(self._hadoop_path(self.path))
            version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            backup_path = self._hadoop_path(
                table_path.getParent(),
                f"{BACKUP_SUFFIX}/{table_path.getName()}-{version}",
            )
            if not (
                self._files.mkdirs(backup_path.getParent())
                and self._files.rename(table_path, backup_path)
            ):
                raise OSError(f"could not move {self.path} to {backup_path}")
        return self.require_empty()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self / f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            raise FileExistsError(f"{self / name} was written by another job")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(self / pattern)) or []


class ScratchFolder(Folder):
    """A unique temporary folder under the checkpoint directory, deleted when its scope or the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark, f"{_get_checkpoint_root(spark)}/riskframe-{label}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._hadoop_path(self.path))
        self._files.deleteOnExit(self._hadoop_path(self.path))
        if (scope := _SCRATCH_SCOPE.get()) is not None:
            scope.append(self)

    def remove(self) -> None:
        """Delete the folder now to free space. Tables stored in it can no longer be read."""
        self._files.delete(self._hadoop_path(self.path), True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Write or collect all results before exiting."""
    scratch_folders: list[ScratchFolder] = []
    token = _SCRATCH_SCOPE.set(scratch_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in scratch_folders:
            folder.remove()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, backing up any existing table, and return a DataFrame over the written files."""
    df.write.mode("append").parquet(Folder(df.sparkSession, path).make_room().path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage so that it can be read repeatedly without recomputation."""
    return write_table(df, ScratchFolder(df.sparkSession, label) / "rows")


def write_and_release_shuffle(df: DataFrame, path: str) -> DataFrame:
    """Write the small result of large shuffles with ``write_table``, then clean up the shuffle files.

    Spark would otherwise retain them until the shuffle dependencies are garbage collected.
    """
    rdd = df.rdd
    written_df = write_table(
        df.sparkSession.createDataFrame(rdd, df.schema, verifySchema=False), path
    )
    rdd.cleanShuffleDependencies(blocking=True)
    return written_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows. Reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()
