"""Deduplicate passages across documents using super-k-mer partitioning (Li et al., 2013).

The minimiser of a word window is the minimum hash of its shorter n-grams. Equal windows have equal minimisers, and
adjacent windows usually do too. Adjacent windows with the same minimiser are therefore shuffled to its bucket as one
packed string (a super-k-mer), then expanded and sorted to find duplicates. Matches are verified by comparing words,
not just hashes.

Two measures keep frequent passages from skewing a bucket. A string that also occurs in an earlier document of the
same block or bucket is marked as a duplicate immediately and its words are dropped. Windows with a hot minimiser are
partitioned by their own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import column_names, quoted
from riskframe.llm.arrays import HashIndex, mix, owners, run_offsets, to_bytes
from riskframe.llm.buckets import (
    SHUFFLE_BLOCK_SCHEMA,
    HashBuckets,
    document_hashes,
    coalesce_batches,
)
from riskframe.llm.corpus import KEY_TYPE, Corpus
from riskframe.llm.skew import find_hot_hashes, shuffle_partitions
from riskframe.llm.spans import cut_spans
from riskframe.llm.tasks import WorkerSingleton, map_blocks
from riskframe.llm.words import Spans, WordSplitter, Words
from riskframe.storage import ScratchFolder, write_and_release_shuffle

_WORD_SPLITTER = WordSplitter()
_BLOCK_BYTES = 4 << 20
_AVG_WORD_BYTES = 6
# Each record covers the word range ``[start, end)`` of a document. Null ``words`` marks a confirmed duplicate.
_RECORD_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "words": pa.binary(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    minimiser: int = 3,
    bucket_bytes: int = 12 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. All windows are matched against the original input.
    Every row is returned, with ``n_words``, ``n_removed`` and ``removed_spans`` (word ranges) added; the remaining
    text keeps its formatting. Rows with the same id are not deduplicated against each other, null ids sort last,
    and a null text stays null and has no words. ``minimiser`` (in words) and ``bucket_bytes`` affect only speed
    and memory use.

    ``docs`` is scanned several times and should be a materialised table.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("window and minimiser must be at least 1")
    corpus = Corpus(docs, id_column, text_column)
    key_col, spans_col, result_col = column_names(["key", "spans", "cut"], docs.columns)
    duplicates = _find_duplicate_spans(
        corpus, _WindowPartitioner(window, min(minimiser, window)), bucket_bytes
    ).toDF(key_col, spans_col)
    joined = docs.withColumn(key_col, corpus.key).join(duplicates, key_col, "left")
    output_fields = {
        text_column: "text",
        "n_words": "n_words",
        "n_removed": "n_cut",
        "removed_spans": "spans",
    }
    return (
        joined.withColumn(
            result_col,
            cut_spans(F.col(quoted(text_column)), F.col(spans_col), _WORD_SPLITTER),
        )
        .withColumns(
            {name: F.col(result_col)[field] for name, field in output_fields.items()}
        )
        .drop(key_col, spans_col, result_col)
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    length: int
    minimiser: int

    @property
    def per_string(self) -> float:
        """Average number of consecutive windows that share a minimiser."""
        return (self.length - self.minimiser + 2) / 2

    def runs(
        self, words: Words, hot_index: HashIndex | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group consecutive windows by partition key and return each run's start index, word count and key."""
        window_starts, offsets = words.windows(self.length)
        min_hashes = words.run_hashes(self.minimiser)
        width = 1
        target_width = self.length - self.minimiser + 1
        while step := min(width, target_width - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        partition_keys = min_hashes[window_starts]
        if hot_index is not None and len(
            hot_windows := hot_index.matches(partition_keys)[0]
        ):
            partition_keys[hot_windows] = words.run_hashes(self.length)[
                window_starts[hot_windows]
            ]
        run_bounds = run_offsets(partition_keys, owners(offsets))
        return (
            window_starts[run_bounds[:-1]],
            np.diff(run_bounds) + self.length - 1,
            partition_keys[run_bounds[:-1]],
        )


def _find_duplicate_spans(
    corpus: Corpus, partitioner: _WindowPartitioner, bucket_bytes: int
) -> DataFrame:
    """Return the key of each document with duplicate windows, and the spans that cover exactly those windows."""
    texts = corpus.texts()
    text_bytes = corpus.text_bytes()
    expansion = 1 + (partitioner.length - 1) / partitioner.per_string
    buckets = HashBuckets(
        _RECORD_SCHEMA,
        text_bytes * expansion / bucket_bytes,
        shuffle_partitions(corpus.spark),
    )
    strings_per_bucket = (
        text_bytes / _AVG_WORD_BYTES / partitioner.per_string / buckets.count
    )
    hot_minimisers = find_hot_hashes(
        texts,
        lambda block: partitioner.runs(_WORD_SPLITTER.split(block))[2],
        strings_per_bucket / 2,
    )
    hot_index = WorkerSingleton(corpus.spark, lambda: HashIndex(hot_minimisers))

    def partition_block(block: pa.RecordBatch) -> pa.RecordBatch:
        words = _WORD_SPLITTER.split(block["text"])
        run_starts, lengths, partition_keys = partitioner.runs(words, hot_index.get())
        text_idx = words.text_of(run_starts)
        start = run_starts - words.bounds[text_idx]
        records = _build_records(
            block, text_idx, start, start + lengths, words.packed(run_starts, lengths)
        )
        is_duplicate = _duplicate_string_mask(records)
        spans = Spans.merged(
            text_idx[is_duplicate], start[is_duplicate], (start + lengths)[is_duplicate]
        )
        duplicates = _build_records(block, spans.text, spans.start, spans.end)
        hashes = np.concatenate(
            [mix(partition_keys[~is_duplicate]), document_hashes(duplicates)]
        )
        return buckets.parcels(
            pa.concat_batches([records.filter(~is_duplicate), duplicates]), hashes
        )

    def reduce_bucket(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        candidates = pa.RecordBatch.from_pylist([], _RECORD_SCHEMA)
        for records in coalesce_batches(batches, 2 * bucket_bytes):
            yield records.drop_columns("words").filter(records["words"].is_null())
            candidates = pa.concat_batches(
                [candidates, records.filter(records["words"].is_valid())]
            )
            is_duplicate = _duplicate_string_mask(candidates)
            yield candidates.drop_columns("words").filter(is_duplicate)
            candidates = candidates.filter(~is_duplicate)
        yield _find_duplicate_windows(candidates, partitioner.length).drop_columns(
            "words"
        )

    shuffle_blocks = map_blocks(
        texts, partition_block, SHUFFLE_BLOCK_SCHEMA, _BLOCK_BYTES
    )
    spans = buckets.reduce(
        shuffle_blocks, reduce_bucket, "id long, version long, start int, end int"
    )
    by_document = spans.groupBy(F.struct("id", "version").cast(KEY_TYPE).alias("key"))
    duplicate_spans = by_document.agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    # The shuffle data is several times the corpus size, so release it before shuffling the texts to join their spans.
    return write_and_release_shuffle(
        duplicate_spans, ScratchFolder(corpus.spark, "repeats") / "rows"
    )


def _find_duplicate_windows(records: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find a bucket's duplicate windows by sorting on hash, then comparing words where documents share a hash."""
    words = Words(*to_bytes(records["words"]))
    window_starts, offsets = words.windows(length)
    hashes = words.run_hashes(length)[window_starts]
    order = np.argsort(hashes)
    window_starts = window_starts[order]
    record_idx = owners(offsets)[order]
    runs = run_offsets(hashes[order])
    ids = records["id"].to_numpy()[record_idx]
    is_shared = np.repeat(
        np.minimum.reduceat(ids, runs[:-1]) < np.maximum.reduceat(ids, runs[:-1]),
        np.diff(runs),
    )
    window_starts = window_starts[is_shared]
    record_idx = record_idx[is_shared]
    is_duplicate = _above_group_min_mask(
        pc.rank(words.packed(window_starts, length), tiebreaker="dense").to_numpy(),
        ids[is_shared],
    )
    start = (
        window_starts
        - words.bounds[record_idx]
        + records["start"].to_numpy()[record_idx]
    )[is_duplicate]
    spans = Spans.merged(record_idx[is_duplicate], start, start + length)
    return _build_records(records, spans.text, spans.start, spans.end)


def _duplicate_string_mask(records: pa.RecordBatch) -> np.ndarray:
    return _above_group_min_mask(
        records["words"].dictionary_encode().indices.to_numpy(),
        records["id"].to_numpy(),
    )


def _above_group_min_mask(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that are greater than the minimum id in their group."""
    min_ids = np.full(len(ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return ids > min_ids[groups]


def _build_records(
    source: pa.RecordBatch,
    row_indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    words: pa.Array | None = None,
) -> pa.RecordBatch:
    words = pa.nulls(len(row_indices), pa.binary()) if words is None else words
    keys = source["id"].take(row_indices), source["version"].take(row_indices)
    return pa.record_batch(
        [*keys, start.astype(np.int32), end.astype(np.int32), words],
        schema=_RECORD_SCHEMA,
    )
