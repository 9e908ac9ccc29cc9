"""Pack tokenized documents into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the sequence length are split, into full sequences plus a remainder. Each task packs its
own partition, a bounded number of tokens at a time, so no shuffle is needed. Which documents share a sequence
therefore depends on the input partitioning; shard or shuffle the documents first to mix them.

A null or empty token list produces no segment, and null token ids are replaced with the padding id. Null and
duplicate document ids are passed through unchanged, and an empty DataFrame produces no sequences.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.batches import from_matrix, to_matrix
from riskframe.functions.names import quoted
from riskframe.llm.arrays import (
    lengths_to_offsets,
    list_offsets,
    owners,
    concat_ranges,
    run_offsets,
    slice_by_size,
    slice_texts_by_size,
    to_list_array,
)
from riskframe.llm.buckets import coalesce_batches
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.tokenization import Tokenizer
from riskframe.storage import Folder, write_table

_SEQUENCE_SCHEMA = (
    "pack_id long, sequence_no int, n_tokens int, input_ids array<int>, position_ids array<int>, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<int>"
)
_INDEX_SCHEMA = "pack_id long, sequence_no int, n_tokens int, doc_ids array<long>, doc_offsets array<int>"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing options.

    ``pack_tokens`` is the approximate number of tokens sorted and packed together. Larger values reduce padding but
    use more memory.
    """

    sequence_length: int = 2048
    pad_id: int = 0
    pack_tokens: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.sequence_length <= self.pack_tokens:
            raise ValueError("sequence_length must be from 1 to pack_tokens")


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer | None = None,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    column: str | None = None,
) -> DataFrame:
    """Return one row per packed sequence, reading ``token_ids`` by default, or ``text`` if a tokenizer is given.

    Rows with the same ``pack_id``, ordered by ``sequence_no``, form one matrix. ``input_ids`` holds ``n_tokens`` ids
    followed by padding. ``position_ids`` resets to 0 at each segment and is 0 for padding. Segment ``i`` spans
    ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and comes from ``doc_ids[i]`` at token offset ``doc_offsets[i]``.
    """
    input_df = _select_inputs(docs, tokenizer, id_column, column)
    return input_df.mapInArrow(
        lambda batches: _pack_partition(batches, tokenizer, packing), _SEQUENCE_SCHEMA
    )


def write_packs(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer | None = None,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    column: str | None = None,
) -> DataFrame:
    """Write the matrices from ``pack_sequences`` as ``.npy`` files that a trainer can memory-map.

    ``folder`` must be empty and be an absolute path or URI accessible from every executor. Each pack produces
    ``PACK_ID.input_ids.npy``, ``.position_ids.npy`` and ``.cu_seqlens.npy``; ``cu_seqlens`` rows are padded with
    their last value. The ``index`` table maps each row to its documents; it is written last and returned.
    """
    output_dir = Folder(docs.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    fits_uint16 = (
        tokenizer is not None
        and tokenizer.vocabulary_size <= 1 << 16
        and 0 <= packing.pad_id < 1 << 16
    )
    id_dtype = np.uint16 if fits_uint16 else np.int32
    position_dtype = np.min_scalar_type(packing.sequence_length - 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        for pack in _pack_partition(batches, tokenizer, packing):
            matrices = {
                "input_ids": to_matrix(pack["input_ids"]).astype(id_dtype),
                "position_ids": to_matrix(pack["position_ids"]).astype(position_dtype),
                "cu_seqlens": _to_padded_matrix(pack["cu_seqlens"]),
            }
            for name, matrix in matrices.items():
                # Write then rename so readers never see a partial file. A retried task overwrites the same final paths.
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    np.save(stream, matrix)
                fs.move(temp_path, f"{root}/{pack['pack_id'][0].as_py()}.{name}.npy")
            yield pack.drop_columns(list(matrices))

    return write_table(
        _select_inputs(docs, tokenizer, id_column, column).mapInArrow(
            write_partition, _INDEX_SCHEMA
        ),
        output_dir / "index",
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first in the fullest bin that fits, or else a new bin."""
    capacity_tree = _CapacityTree(capacity)
    bins_by_remaining = defaultdict(list)
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if remaining := capacity_tree.least_from(length):
            bin_id = bins_by_remaining[remaining].pop()
            if not bins_by_remaining[remaining]:
                capacity_tree.mark(remaining, False)
        else:
            bin_id = num_bins
            remaining = capacity
            num_bins = num_bins + 1
        bins[item] = bin_id
        if remaining > length:
            bins_by_remaining[remaining - length].append(bin_id)
            capacity_tree.mark(remaining - length, True)
    return bins


class _CapacityTree:
    """Segment tree over remaining bin capacities. Each node stores the largest capacity present in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)

    def mark(self, remaining: int, present: bool) -> None:
        tree, node = self._tree, self._leaves + remaining
        tree[node] = remaining if present else 0
        while node := node // 2:
            tree[node] = tree[2 * node + 1] or tree[2 * node]

    def least_from(self, length: int) -> int:
        """Return the smallest remaining capacity that is at least ``length``, or 0 if there is none."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return 0
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        return tree[node]


def _select_inputs(
    docs: DataFrame, tokenizer: Tokenizer | None, id_column: str, column: str | None
) -> DataFrame:
    content = (
        text_or_empty(column or "text")
        if tokenizer
        else F.col(quoted(column or "token_ids")).cast("array<int>")
    )
    return docs.select(
        F.col(quoted(id_column)).cast("long").alias("doc_id"), content.alias("content")
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer | None,
    packing: PackingConfig,
) -> Iterator[pa.RecordBatch]:
    def iter_tokenized() -> Iterator[tuple[pa.Array, pa.Array]]:
        for doc_ids, content in (batch.columns for batch in batches):
            if tokenizer:
                yield from (
                    (doc_ids[rows], tokenizer.encode_block(content[rows]))
                    for rows in slice_texts_by_size(content)
                )
            else:
                yield doc_ids, content

    segments = (
        batch
        for doc_ids, token_lists in iter_tokenized()
        for batch in _split_into_segments(doc_ids, token_lists, packing)
    )
    for pack_index, pack_segments in enumerate(
        coalesce_batches(segments, 4 * packing.pack_tokens)
    ):
        yield _build_pack(
            pack_segments, TaskContext.get().partitionId() << 32 | pack_index, packing
        )


def _split_into_segments(
    doc_ids: pa.Array, token_lists: pa.Array, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Split documents into segments of at most ``sequence_length`` tokens, in batches much smaller than a pack."""
    doc_lengths = np.diff(list_offsets(token_lists))
    segment_counts = -(-doc_lengths // packing.sequence_length)
    doc_indices = owners(lengths_to_offsets(segment_counts))
    offsets = (
        concat_ranges(np.zeros_like(segment_counts), segment_counts)
        * packing.sequence_length
    )
    lengths = np.minimum(doc_lengths[doc_indices] - offsets, packing.sequence_length)
    token_ids = to_list_array(
        token_lists.flatten().fill_null(packing.pad_id), lengths_to_offsets(lengths)
    )
    segments = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "offset": offsets.astype(np.int32),
            "ids": token_ids,
        }
    )
    return (
        segments[rows] for rows in slice_by_size(lengths, packing.pack_tokens // 8 + 1)
    )


def _build_pack(
    segments: pa.RecordBatch, pack_id: int, packing: PackingConfig
) -> pa.RecordBatch:
    lengths = np.diff(list_offsets(segments["ids"]))
    bins = best_fit_decreasing(lengths, packing.sequence_length)
    order = np.lexsort((-lengths, bins))
    segments = segments.take(order)
    lengths = lengths[order]
    bin_offsets = run_offsets(bins[order])
    token_offsets = lengths_to_offsets(lengths)
    boundary_counts = np.diff(bin_offsets) + 1
    n_tokens = np.diff(token_offsets[bin_offsets]).astype(np.int32)
    token_mask = np.arange(packing.sequence_length) < n_tokens[:, None]
    input_ids = np.full(token_mask.shape, packing.pad_id, np.int32)
    position_ids = np.zeros(token_mask.shape, np.int32)
    input_ids[token_mask] = segments["ids"].flatten().to_numpy()
    position_ids[token_mask] = concat_ranges(np.zeros_like(lengths), lengths)
    cu_seqlens = token_offsets[
        concat_ranges(bin_offsets[:-1], boundary_counts)
    ] - np.repeat(token_offsets[bin_offsets[:-1]], boundary_counts)
    return pa.record_batch(
        {
            "pack_id": np.full(len(token_mask), pack_id, np.int64),
            "sequence_no": np.arange(len(token_mask), dtype=np.int32),
            "n_tokens": n_tokens,
            "input_ids": from_matrix(input_ids),
            "position_ids": from_matrix(position_ids),
            "cu_seqlens": to_list_array(
                cu_seqlens.astype(np.int32), lengths_to_offsets(boundary_counts)
            ),
            "doc_ids": to_list_array(segments["doc_id"], bin_offsets),
            "doc_offsets": to_list_array(segments["offset"], bin_offsets),
        }
    )


def _to_padded_matrix(list_array: pa.Array) -> np.ndarray:
    offsets = list_offsets(list_array)
    indices = offsets[:-1, None] + np.arange(np.diff(offsets).max())
    return list_array.flatten().to_numpy()[np.minimum(indices, offsets[1:, None] - 1)]
