"""Language identification using prediction by partial matching (Cleary and Witten, 1984; PPMC, Moffat, 1990).

Each language has a tree of the byte contexts seen in its training texts. A text is assigned to the language whose
tree encodes it in the fewest bits. Counts are frozen after fitting, so each distinct n-gram is scored only once.

An n-gram is packed into an integer: a leading sentinel 1, then its bytes from oldest to newest. Dropping the last
byte gives its context.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.names import quoted
from riskframe.llm.arrays import row_sums, run_offsets, to_bytes, to_struct
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.tasks import (
    WorkerSingleton,
    map_blocks,
    make_text_udf,
    with_struct_fields,
)
from riskframe.operators.combine import broadcast_if_small
from riskframe.storage import materialize, scratch_scope

UNDETERMINED = "und"
MAX_ORDER = 6

_COUNT_BLOCK_BYTES = 8 << 20


class ContextTree:
    """N-gram counts for one language. The input must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(ngrams)
        self._grams = ngrams[sort_order]
        self._counts = counts[sort_order]
        offsets = run_offsets(self._grams >> 8)
        self._contexts = self._grams[offsets[:-1]] >> 8
        self._distinct = np.diff(offsets)
        self._totals = row_sums(self._counts, offsets)
        # PPM exclusion: after an escape, the bytes seen in that context are excluded. Precompute their total weight
        # in the next shorter context. Below the empty context (order -1), every byte has weight 1.
        weights = np.ones(len(ngrams), np.int64)
        lengths = _ngram_lengths(self._grams)
        has_context = lengths > 1
        weights[has_context] = self._counts[
            np.searchsorted(
                self._grams,
                _ngram_suffixes(self._grams[has_context], lengths[has_context] - 1),
            )
        ]
        self._ruled_out = row_sums(weights, offsets)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes from longer contexts."""
        lengths = _ngram_lengths(ngrams)
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        is_pending = np.ones(len(ngrams), bool)
        for length in range(lengths.max(initial=0), 0, -1):
            rows = np.flatnonzero(is_pending & (lengths >= length))
            suffixes = _ngram_suffixes(ngrams[rows], length)
            node, context_found = _search_sorted(self._contexts, suffixes >> 8)
            rows = rows[context_found]
            node = node[context_found]
            ngram_idx, ngram_found = _search_sorted(
                self._grams, suffixes[context_found]
            )
            weight = np.where(
                ngram_found, self._counts[ngram_idx], self._distinct[node]
            )
            probs[rows] *= weight / (
                self._totals[node] - excluded[rows] + self._distinct[node]
            )
            excluded[rows], is_pending[rows] = self._ruled_out[node], ~ngram_found
        probs[is_pending] /= 256 - excluded[is_pending]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """PPM language identification model. ``counts`` has the columns ``language``, ``gram`` and ``count``."""

    counts: pa.Table

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_grams: int = 2_000_000,
        language_column: str = "lang",
        text_column: str = "text",
    ) -> LanguageModel:
        """Fit the model by counting byte n-grams with contexts of up to ``order`` bytes.

        Rows without a language or text are ignored, and duplicate rows are each counted. The trees are broadcast,
        so they are capped at ``max_grams`` n-grams in total. A language that exceeds its equal share has its least
        frequent branches pruned, and the affected bytes back off to shorter contexts.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        language = F.col(quoted(language_column)).cast("string")
        rows = (
            docs.filter(language.isNotNull())
            .select(language, text_or_empty(text_column))
            .toDF("language", "text")
        )
        with scratch_scope():
            return cls(
                _keep_top_ngrams(
                    materialize(_count_ngrams(rows, order), "grams"), max_grams
                ).toArrow()
            )

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.counts).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        return cls(spark.read.parquet(path).toArrow())

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``lang_score`` among the known languages, and its ``bits_per_byte``.

        The full text is scored, and ties are broken by language name. Text that is null or contains no letters is
        labeled ``und``, with score 0 and null ``bits_per_byte``. The same applies to all texts if the model is empty.
        """
        trees = WorkerSingleton(docs.sparkSession, partial(context_trees, self.counts))
        order = int(_ngram_lengths(self.counts["gram"].to_numpy()).max(initial=1)) - 1
        result_schema = "lang_pred string, lang_score double, bits_per_byte double"
        predict_udf = make_text_udf(
            lambda texts: _identify_languages(texts, trees.get(), order), result_schema
        )
        return with_struct_fields(docs, predict_udf(text_or_empty(text_column)))


def context_trees(counts: pa.Table) -> dict[str, ContextTree]:
    trees = {}
    for language in sorted(counts["language"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["language"], language))
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["count"].to_numpy()
        )
    return trees


def code_lengths(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per tree and one column per text."""
    ngrams, offsets = _grams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    sort_order = np.argsort(unique_ngrams)
    bits = np.empty(len(unique_ngrams))
    totals = np.empty((len(trees), len(texts)))
    for row, tree in enumerate(trees.values()):
        bits[sort_order] = tree.bits(unique_ngrams[sort_order])
        totals[row] = row_sums(bits.take(indices), offsets)
    return totals


def _identify_languages(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bit_rates = np.zeros(len(texts))
    is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(trees)
    if is_scorable.any():
        texts = texts.filter(is_scorable)
        bits = code_lengths(texts, trees, order)
        labels[is_scorable] = np.array(list(trees), object)[bits.argmin(axis=0)]
        scores[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        bit_rates[is_scorable] = bits.min(axis=0) / pc.binary_length(texts).to_numpy()
    return to_struct(
        lang_pred=pa.array(labels, pa.string()),
        lang_score=scores,
        bits_per_byte=pa.array(bit_rates, mask=~is_scorable),
    )


def _count_ngrams(rows: DataFrame, order: int) -> DataFrame:
    """Count the longest n-gram at each byte, then derive shorter n-gram counts from the much smaller aggregate."""

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        batches = []
        for language in block["language"].unique():
            ngrams, _ = _grams(
                block["text"].filter(pc.equal(block["language"], language)), order
            )
            ngrams.sort()
            offsets = run_offsets(ngrams)
            languages = pa.repeat(language, len(offsets) - 1)
            batches.append(
                pa.record_batch(
                    {
                        "language": languages,
                        "gram": ngrams[offsets[:-1]],
                        "count": np.diff(offsets),
                    }
                )
            )
        return pa.concat_batches(batches)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))

    longest_ngrams = sum_counts(
        map_blocks(
            rows,
            count_block,
            "language string, gram long, count long",
            _COUNT_BLOCK_BYTES,
        )
    )
    sentinels = F.explode(
        F.array(
            *(F.lit(1 << 8 * length).cast("long") for length in range(1, order + 2))
        )
    )
    suffixes = longest_ngrams.withColumn("lead", sentinels).filter("gram >= lead")
    return sum_counts(suffixes.withColumn("gram", F.expr("gram % lead + lead")))


def _keep_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, up to an equal share of ``max_grams``.

    A suffix is at least as frequent as its n-gram, so the suffixes of retained n-grams are also retained.
    """
    quota = max_grams // max(counts.select("language").distinct().count(), 1)
    counts = counts.withColumn("level", F.floor(8 * F.log2("count")))
    level_window = Window.partitionBy("language").orderBy(F.desc("level"))
    levels = (
        counts.groupBy("language", "level")
        .count()
        .withColumn("grams", F.sum("count").over(level_window))
    )
    top_levels = levels.filter(F.col("grams") <= quota).select("language", "level")
    return counts.join(broadcast_if_small(top_levels), ["language", "level"]).select(
        "language", "gram", "count"
    )


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, with up to ``order`` context bytes from the same text, and the offsets."""
    data, offsets = to_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    ngrams = _ngram_suffixes(
        np.ndarray(len(data), ">i8", padded, strides=(1,)), order + 1
    )
    for position in range(order):
        truncated_idx = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[truncated_idx] = _ngram_suffixes(ngrams[truncated_idx], position + 1)
    return ngrams, offsets


def _ngram_suffixes(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    sentinel = 1 << 8 * length
    suffixes = ngrams & (sentinel - 1)
    suffixes |= sentinel
    return suffixes


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << 8 * np.arange(1, MAX_ORDER + 2), ngrams, "right")


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
