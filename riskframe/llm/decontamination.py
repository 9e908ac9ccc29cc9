"""Detect benchmark contamination in training documents and remove the matching spans or documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The hashes of the benchmark's
word n-grams (windows) are broadcast, every document window is looked up, and each match is verified word by word.
The documents are never shuffled.

Null text is treated as empty in both tables. An item with a null id still produces matches, but is omitted from
``item_ids``. Items that share an id are listed once. Every document row is scanned independently, including duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import column_names, quoted
from riskframe.llm.arrays import HashIndex, concat_ranges, to_list_array, to_struct
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.spans import cut_spans
from riskframe.llm.tasks import WorkerSingleton, make_text_udf, with_struct_fields
from riskframe.llm.words import SPANS_TYPE, Spans, WordSplitter
from riskframe.operators.ordering import with_running_aggregate
from riskframe.storage import ScratchFolder, materialize, write_table

_WORD_SPLITTER = WordSplitter(
    bytes(value for value in range(128) if not chr(value).isalnum()), lower=True
)
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, matched by n-grams of ``window`` words. A shorter, non-empty item forms a single window.

    The total size of the items is computed first. If it exceeds ``max_broadcast_bytes``, they are broadcast in
    chunks of that size and the documents are scanned once per chunk. Chunking does not affect the result.
    """

    items: DataFrame
    window: int = 10
    id_column: str = "item_id"
    text_column: str = "text"
    max_broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be at least 1")

    def annotate(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_hit`` (words in any matching window), their ``hit_spans`` and sorted ``item_ids``."""
        scanned, result_col = self._scan(docs, text_column)
        return with_struct_fields(scanned, F.col(result_col)).drop(result_col)

    def remove_documents(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the documents that contain no benchmark window."""
        scanned, result_col = self._scan(docs, text_column)
        return scanned.filter(F.col(result_col)["n_hit"] == 0).drop(result_col)

    def remove_spans(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return all documents with the contaminated spans removed from their text."""
        scanned, result_col = self._scan(docs, text_column)
        clean_text = cut_spans(
            F.col(quoted(text_column)), F.col(result_col)["hit_spans"], _WORD_SPLITTER
        )["text"]
        return scanned.withColumn(text_column, clean_text).drop(result_col)

    def _scan(self, docs: DataFrame, text_column: str) -> tuple[DataFrame, str]:
        """Return the documents with a struct column of scan results, and the name of that column."""
        spark = docs.sparkSession
        text = text_or_empty(text_column)
        result_col, chunk_result_col = column_names(["found", "fresh"], docs.columns)

        def scan_chunk(chunk: DataFrame) -> Column:
            index = _WindowIndex(chunk.toArrow(), self.window)
            shared_index = WorkerSingleton(spark, lambda: index)
            return make_text_udf(
                lambda texts: shared_index.get().scan(texts), _CONTAMINATION_SCHEMA
            )(text)

        first_chunk, *remaining_chunks = self._parts()
        docs = docs.withColumn(result_col, scan_chunk(first_chunk))
        previous_scratch = None
        for chunk in remaining_chunks:
            # Materialize between scans so that executors hold only one chunk in memory at a time.
            scratch = ScratchFolder(spark, "contamination")
            docs = write_table(docs, scratch / "rows").withColumn(
                chunk_result_col, scan_chunk(chunk)
            )
            if previous_scratch:
                previous_scratch.remove()
            old = F.col(result_col)
            new = F.col(chunk_result_col)
            previous_scratch = scratch
            span_union = cut_spans(
                text, F.concat(old["hit_spans"], new["hit_spans"]), _WORD_SPLITTER
            )
            merged = F.struct(
                old["n_words"].alias("n_words"),
                span_union["n_cut"].alias("n_hit"),
                span_union["spans"].alias("hit_spans"),
                F.array_sort(F.array_union(old["item_ids"], new["item_ids"])).alias(
                    "item_ids"
                ),
            )
            docs = docs.withColumn(result_col, merged).drop(chunk_result_col)
        return docs, result_col

    def _parts(self) -> list[DataFrame]:
        item_id = F.col(quoted(self.id_column)).cast("string")
        items = self.items.select(
            item_id.alias("item_id"), text_or_empty(self.text_column).alias("text")
        )
        size = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
        total_bytes = items.agg(F.sum(size)).first()[0] or 0
        if total_bytes <= self.max_broadcast_bytes:
            return [items]
        items = with_running_aggregate(
            materialize(items.distinct(), "items"), "sum", size, [], ["text", "item_id"]
        )
        items = materialize(
            items.withColumn("part", F.expr(f"running DIV {self.max_broadcast_bytes}")),
            "items",
        )
        chunk_ids = sorted(
            row.part for row in items.select("part").distinct().collect()
        )
        return [
            items.filter(F.col("part") == chunk_id).select("item_id", "text")
            for chunk_id in chunk_ids
        ]


class _WindowIndex:
    """Inverted index of distinct benchmark windows: their hashes by length, word offsets and source items."""

    def __init__(self, items: pa.Table, window: int):
        self._words = words = _WORD_SPLITTER.split(items["text"].combine_chunks())
        self._names = items["item_id"].unique().drop_null().sort()
        id_codes = pc.index_in(items["item_id"], self._names).fill_null(-1).to_numpy()
        starts, _, hashes = words.shingles(window)
        sort_order = np.argsort(hashes)
        starts, hashes = starts[sort_order], hashes[sort_order]
        item_idx = words.text_of(starts)
        lengths = np.minimum(words.counts[item_idx], window)

        is_new = np.ones(len(hashes) + 1, bool)
        repeat_idx = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        current, previous = (
            words.packed(starts[idx], lengths[idx])
            for idx in (repeat_idx, repeat_idx - 1)
        )
        is_new[repeat_idx] = pc.not_equal(current, previous).to_numpy(
            zero_copy_only=False
        )
        self._holder_bounds = np.flatnonzero(is_new)
        self._holders = id_codes[item_idx]
        distinct_idx = self._holder_bounds[:-1]
        self._firsts = starts[distinct_idx]
        self._by_length = {}
        for length in np.unique(lengths).tolist():
            window_ids = np.flatnonzero(lengths[distinct_idx] == length)
            self._by_length[length] = window_ids, HashIndex(
                hashes[distinct_idx[window_ids]]
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _WORD_SPLITTER.split(texts)
        hits = [np.empty((4, 0), np.int64)]
        for length, (window_ids, index) in self._by_length.items():
            word_idx, match_idx = index.matches(words.run_hashes(length))
            in_bounds = word_idx + length <= words.bounds[words.text_of(word_idx) + 1]
            word_idx = word_idx[in_bounds]
            window = window_ids[match_idx[in_bounds]]
            is_match = pc.equal(
                words.packed(word_idx, length),
                self._words.packed(self._firsts[window], length),
            )
            text_idx = words.text_of(word_idx)
            start = word_idx - words.bounds[text_idx]
            hits.append(
                np.stack([text_idx, start, start + length, window])[
                    :, is_match.to_numpy(zero_copy_only=False)
                ]
            )
        text_idx, start, end, window = np.concatenate(hits, axis=1)
        spans = Spans.merged(text_idx, start, end)
        return to_struct(
            n_words=words.counts,
            n_hit=spans.word_counts(len(texts)),
            hit_spans=spans.lists(len(texts)),
            item_ids=self._items(text_idx, window, len(texts)),
        )

    def _items(
        self, text_idx: np.ndarray, window: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, window = np.divmod(np.unique(text_idx << 32 | window), 1 << 32)
        starts = self._holder_bounds[window]
        counts = self._holder_bounds[window + 1] - starts
        text_idx = np.repeat(text_idx, counts)
        id_codes = self._holders[concat_ranges(starts, counts)]
        text_idx, id_codes = np.divmod(
            np.unique((text_idx << 32 | id_codes)[id_codes >= 0]), 1 << 32
        )
        return to_list_array(
            self._names.take(id_codes),
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
        )
