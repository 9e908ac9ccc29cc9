"""A persisted feature table that supports incremental upserts.

The table is plain Parquet. Each delivery appends a layer containing its partial aggregates, bucketed by key, and
the updated features for its keys. A merge reads only the affected buckets, and compacts a bucket only when it
exceeds ``MAX_LAYERS`` layers. A layer is committed only once a new manifest lists it, so a failed merge leaves the
previous version intact. Nothing is ever deleted: ``superseded`` lists the paths that are safe to clean up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.combine import semi_join
from riskframe.operators.ordering import top_k
from riskframe.operators.partial_rollup import PartialRollup
from riskframe.sources.key_buckets import (
    get_bucket_count,
    list_bucket_folders,
    read_folders,
    write_buckets,
)
from riskframe.storage import Folder

MAX_LAYERS = 16


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version: its storage layout and the inputs merged so far.

    ``layers`` is ordered oldest first, ``pieces`` maps each bucket to its partial aggregate folders, and ``columns``
    records their schema. ``deliveries`` holds inclusive [first, last] ID ranges; batch IDs of the ``stream`` are
    tracked separately.
    """

    version: int = 0
    layers: Sequence[str] = ()
    buckets: int = 0
    pieces: Mapping[str, Sequence[str]] = field(default_factory=dict)
    columns: Sequence[str] = ()
    deliveries: Sequence[Sequence[int]] = ()
    stream: str | None = None
    last_batch: int = -1

    def has(self, delivery: int) -> bool:
        return any(first <= delivery <= last for first, last in self.deliveries)

    def with_delivery(self, delivery: int) -> _Manifest:
        ranges = [
            [first, delivery if last == delivery - 1 else last]
            for first, last in self.deliveries
        ]
        if all(last != delivery for _, last in ranges):
            ranges.append([delivery, delivery])
        return replace(self, deliveries=ranges)


class RollupTable:
    """A feature table keyed by the rollup's first grouping key. Concurrent writers are not supported.

    ``regroup`` aggregates a multi-key rollup to one row per first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rollup: PartialRollup,
        regroup: Callable[[DataFrame], DataFrame] = lambda features: features,
    ):
        self.spark = spark
        self.rollup = rollup
        self.regroup = regroup
        self.folder = Folder(spark, path)
        self.key = rollup.keys[0]

    def merge(self, pieces: DataFrame, delivery: int) -> bool:
        """Upsert a delivery's partial aggregates (``pieces``). Return False if the delivery was already merged."""
        manifest = self._manifest()
        if manifest.has(delivery):
            return False
        self._add_layer(pieces, manifest.with_delivery(delivery))
        return True

    def merge_batch(self, pieces: DataFrame, stream: str, batch_id: int) -> bool:
        """Upsert a micro-batch from the table's only source stream. Return False if the last batch is replayed.

        A different stream or an out-of-sequence batch ID means that the checkpoint was lost or reset. The batch is
        then rejected, because there is no way to tell which of its rows were already merged.
        """
        manifest = self._manifest()
        if manifest.stream not in (
            None,
            stream,
        ) or batch_id - manifest.last_batch not in (0, 1):
            raise ValueError(
                f"{self.folder.path} has batches up to {manifest.last_batch} of stream {manifest.stream} and cannot "
                f"take batch {batch_id} of stream {stream}; restore the stream's progress, or rebuild the table elsewhere"
            )
        if batch_id == manifest.last_batch:
            return False
        self._add_layer(pieces, replace(manifest, stream=stream, last_batch=batch_id))
        return True

    def read(self) -> DataFrame:
        """Return the current features, taking each key's row from the latest layer that contains it."""
        layers = self._manifest().layers
        if not layers:
            raise FileNotFoundError(f"nothing has been merged into {self.folder.path}")
        base_path, *update_paths = (self.folder / f"{name}/features" for name in layers)
        base_df = self.spark.read.parquet(base_path)
        if not update_paths:
            return base_df
        updates_df = self.spark.read.schema(base_df.schema).parquet(*update_paths)
        # Layer names are prefixed with their version, so file paths sort chronologically.
        latest_df = top_k(
            updates_df, 1, [self.key], [F.desc("_metadata.file_path")], "_age"
        ).drop("_age")
        return base_df.join(updates_df, self.key, "left_anti").unionByName(latest_df)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete layers and manifests. Call only while no merge is running."""
        obsolete_layers = set(self.folder.names("layer-*")) - set(
            self._manifest().layers
        )
        return [
            self.folder / name
            for name in (
                *sorted(obsolete_layers),
                *self.folder.names("manifest-*.json")[:-1],
            )
        ]

    def _add_layer(self, pieces: DataFrame, manifest: _Manifest) -> None:
        columns = sorted(f"{name} {dtype}" for name, dtype in pieces.dtypes)
        if manifest.layers and (manifest.columns != columns or not manifest.buckets):
            raise ValueError(
                f"{self.folder.path} has other statistics, types or no buckets; rebuild it elsewhere"
            )
        version = manifest.version + 1
        num_buckets = manifest.buckets or get_bucket_count(self.spark)
        layer = f"layer-{version:010}-{uuid.uuid4().hex}"

        def write_partials(df: DataFrame, name: str) -> dict[str, list[str]]:
            write_buckets(df, self.key, num_buckets, self.folder / name)
            return {
                bucket: [f"{name}/{subdir}"]
                for bucket, subdir in list_bucket_folders(
                    self.spark, self.folder / name
                ).items()
            }

        def read_partials(*folder_lists: Sequence[str]) -> DataFrame:
            return read_folders(self.folder, chain(*folder_lists), pieces.schema)

        new_folders = write_partials(pieces, f"{layer}/pieces")
        affected = {
            bucket: [*manifest.pieces.get(bucket, ()), *added]
            for bucket, added in new_folders.items()
        }
        to_compact = [
            folders for folders in affected.values() if len(folders) > MAX_LAYERS
        ]
        to_append = [
            folders for folders in affected.values() if len(folders) <= MAX_LAYERS
        ]
        changed_df = read_partials(*(folders[-1:] for folders in to_append))
        if existing_folders := [folders[:-1] for folders in to_append if folders[:-1]]:
            changed_df = changed_df.unionByName(
                semi_join(read_partials(*existing_folders), changed_df, self.key)
            )
        if to_compact:
            # Compact each full bucket into one folder and recompute all its features, superseding its older layers.
            compacted = write_partials(
                self.rollup.merge(read_partials(*to_compact)), f"{layer}/folded"
            )
            changed_df, affected = (
                changed_df.unionByName(read_partials(*compacted.values())),
                affected | compacted,
            )
        self.regroup(self.rollup.finish(changed_df)).write.parquet(
            self.folder / f"{layer}/features"
        )

        folders = {**manifest.pieces, **affected}
        layers = sorted(
            {layer, *(folder.partition("/")[0] for folder in chain(*folders.values()))}
        )
        manifest = replace(
            manifest,
            version=version,
            layers=layers,
            buckets=num_buckets,
            pieces=folders,
            columns=columns,
        )
        self.folder.publish_text(
            f"manifest-{version:010}.json", json.dumps(asdict(manifest))
        )

    def _manifest(self) -> _Manifest:
        name = self.folder.last_name("manifest-*.json")
        return (
            _Manifest(**json.loads(self.folder.read_text(name)))
            if name
            else _Manifest()
        )
