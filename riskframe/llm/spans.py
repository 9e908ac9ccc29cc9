"""Remove word spans from a text column."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.llm.arrays import list_offsets, owners, slice_texts_by_size, to_struct
from riskframe.llm.words import SPANS_TYPE, Spans, WordSplitter


def cut_spans(text: Column, spans: Column, splitter: WordSplitter) -> Column:
    """Remove ``spans`` from ``text`` and return a struct column describing the result.

    The struct holds the remaining ``text``, the original word count ``n_words``, the removed word count ``n_cut``
    and the merged ``spans``. Input spans are zero-based, end-exclusive word ranges and may be null, overlapping
    or unsorted.
    """

    def cut_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_texts_by_size(batch.field("text")):
                texts, span_lists = batch[row_slice].flatten()
                starts, ends = (
                    field.to_numpy() for field in span_lists.flatten().flatten()
                )
                merged = Spans.merged(owners(list_offsets(span_lists)), starts, ends)
                remaining, n_words = splitter.cut(texts, merged)
                n_cut = merged.word_counts(len(texts))
                yield to_struct(
                    text=remaining,
                    n_words=n_words,
                    n_cut=n_cut,
                    spans=merged.lists(len(texts)),
                )

    cut_udf = F.arrow_udf(
        cut_batches, f"text string, n_words long, n_cut long, spans {SPANS_TYPE}"
    )
    return cut_udf(F.struct(text.cast("string").alias("text"), spans.alias("spans")))
