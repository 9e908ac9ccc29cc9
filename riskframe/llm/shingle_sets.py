"""Convert documents into sets of word shingles, sorted in a single global order with the rarest first.

Each shingle is identified by a 64-bit hash. A shingle that occurs in only one document cannot be in any
intersection, so it counts towards the set size and is then dropped. Most documents have too many unique shingles to
reach the similarity threshold, and are pruned from the join at this stage.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskframe.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    mix,
    owners,
    row_sums,
    run_offsets,
    to_list_array,
    to_struct,
)
from riskframe.llm.buckets import SHUFFLE_BLOCK_SCHEMA, HashBuckets, document_hashes
from riskframe.llm.corpus import KEY_TYPE, Corpus
from riskframe.llm.skew import MAX_HOT_HASHES, find_hot_hashes, shuffle_partitions
from riskframe.llm.tasks import WorkerSingleton, map_blocks, make_text_udf
from riskframe.llm.words import WordSplitter

_WORD_SPLITTER = WordSplitter(lower=True)
_POSTING_SCHEMA = pa.schema(
    {"id": pa.int64(), "version": pa.int64(), "size": pa.int32(), "token": pa.int64()}
)
# A token's top byte is its log-scale frequency level (four per doubling). The top level is reserved for hot shingles.
_LEVEL_SHIFT = 56
_HOT_LEVEL = 127


def shingle_set_fingerprint(text: Column, width: int) -> Column:
    """Return a struct of the shingle set's ``size`` and 128-bit hash. Equal sets have equal fingerprints."""
    fingerprint_udf = make_text_udf(
        lambda texts: _compute_fingerprints(*_sets(texts, width)),
        "size long, low long, high long",
    )
    return fingerprint_udf(text)


def build_sorted_token_sets(
    corpus: Corpus, width: int, threshold: Fraction, bucket_bytes: int
) -> DataFrame:
    """Return ``key``, ``size`` and ascending ``tokens`` for documents that share at least ``threshold`` of their set.

    A token represents a shingle found in multiple documents, and rarer shingles get smaller tokens. Among documents
    with identical sets, only the one with the smallest key is guaranteed to be considered.

    Shingles are shuffled into hash buckets to compute document frequencies, and the shared ones are then regrouped
    by document. Hot shingles are already known to be common, so they are spread across all buckets to avoid skew.
    """
    texts = corpus.texts()
    text_bytes = corpus.text_bytes()
    buckets = HashBuckets(
        _POSTING_SCHEMA, text_bytes / bucket_bytes, shuffle_partitions(corpus.spark)
    )
    hot_hashes = find_hot_hashes(
        texts, lambda batch: _sets(batch, width)[0], text_bytes / buckets.count / 32
    )
    hot_index = WorkerSingleton(corpus.spark, lambda: HashIndex(hot_hashes))

    def build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = _sets(batch["text"], width)
        keep_mask = np.repeat(
            _first_occurrence_mask(batch, _compute_fingerprints(shingles, offsets)),
            np.diff(offsets),
        )
        shingles = shingles[keep_mask]
        doc_indices = owners(offsets)[keep_mask]
        docs = batch.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets), pa.int32())
        )
        postings = docs.take(doc_indices).append_column(
            "token", pa.array(shingles.view(np.int64))
        )
        partition_keys, (hot_positions, _) = shingles.copy(), hot_index.get().matches(
            shingles
        )
        partition_keys[hot_positions] = document_hashes(batch)[
            doc_indices[hot_positions]
        ]
        return buckets.parcels(postings, partition_keys)

    def assign_tokens(
        bucket: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        postings = pa.concat_batches(list(batches))
        shingles, inverse, counts = np.unique(
            postings["token"].to_numpy(), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        levels = np.minimum(4 * np.log2(counts), _HOT_LEVEL - 1).astype(np.int64)
        tokens = levels << _LEVEL_SHIFT | np.cumsum(is_shared) * buckets.count + bucket
        hot_positions, ranks = hot_index.get().matches(shingles.view(np.uint64))
        tokens[hot_positions], is_shared[hot_positions] = (
            _HOT_LEVEL << _LEVEL_SHIFT | MAX_HOT_HASHES - ranks,
            True,
        )
        shared_postings = (
            postings.drop_columns("token")
            .append_column("token", pa.array(tokens[inverse]))
            .filter(is_shared[inverse])
        )
        yield buckets.parcels(shared_postings, document_hashes(shared_postings))

    def group_by_document(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ids, versions, sizes, tokens = (
            column.to_numpy() for column in pa.concat_batches(list(batches)).columns
        )
        order = np.lexsort((versions, ids))
        offsets = run_offsets(ids[order], versions[order])
        counts = np.diff(offsets)
        first_rows = order[offsets[:-1]]
        meets_threshold = (
            counts * threshold.denominator
            >= sizes[first_rows].astype(np.int64) * threshold.numerator
        )
        tokens = tokens[order[np.repeat(meets_threshold, counts)]]
        offsets = lengths_to_offsets(counts[meets_threshold])
        first_rows = first_rows[meets_threshold]
        _sort_rows(tokens, offsets)
        key = to_struct(id=ids[first_rows], version=versions[first_rows])
        yield pa.record_batch(
            {
                "key": key,
                "size": sizes[first_rows].astype(np.int64),
                "tokens": to_list_array(tokens, offsets),
            }
        )

    shared_postings_df = buckets.reduce(
        map_blocks(texts, build_postings, SHUFFLE_BLOCK_SCHEMA),
        assign_tokens,
        SHUFFLE_BLOCK_SCHEMA,
    )
    return buckets.reduce(
        shared_postings_df,
        group_by_document,
        f"key {KEY_TYPE}, size long, tokens array<long>",
    )


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a ragged array of values and offsets."""
    _, offsets, hashes = _WORD_SPLITTER.split(texts).shingles(width)
    _sort_rows(hashes, offsets)
    distinct_offsets = run_offsets(hashes, owners(offsets))
    return hashes[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    low, high = (
        row_sums(values, offsets).view(np.int64) for values in (shingles, mix(shingles))
    )
    return to_struct(size=np.diff(offsets), low=low, high=high)


def _first_occurrence_mask(batch: pa.RecordBatch, fingerprints: pa.Array) -> np.ndarray:
    """Return a mask selecting the document with the smallest key for each distinct shingle set in the batch."""
    fingerprint_fields = [field.to_numpy() for field in fingerprints.flatten()]
    order = np.lexsort(
        (batch["version"].to_numpy(), batch["id"].to_numpy(), *fingerprint_fields)
    )
    is_first = np.zeros(len(order), bool)
    is_first[
        order[run_offsets(*(field[order] for field in fingerprint_fields))[:-1]]
    ] = True
    return is_first
