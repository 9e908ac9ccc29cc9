"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao et al., 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets are joined
on these prefix shingles, three filters prune most candidate pairs, and each remaining pair is verified once:

- length filter: the smaller set must be large enough to reach the threshold;
- positional filter: the remaining overlap is bounded by the length of the shorter suffix;
- suffix filter: shingles are hashed into fixed buckets, and each bucket whose count parity differs between the two
  suffixes implies at least one unshared shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    lengths_to_offsets,
    list_offsets,
    mix,
    owners,
    concat_ranges,
    slice_by_size,
)
from riskframe.llm.components import connected_components
from riskframe.llm.corpus import KEY_TYPE, Corpus, get_document_id
from riskframe.llm.shingle_sets import build_sorted_token_sets, shingle_set_fingerprint
from riskframe.llm.skew import salted_join
from riskframe.storage import materialize

_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_PREFIX_SCHEMA = f"token long, key {KEY_TYPE}, size long, rest long, " + ", ".join(
    f"{name} long" for name in _PARITY_COLUMNS
)
_BLOCK_TOKENS = 1 << 18


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is a single shingle.
    Null or blank text yields the empty set and matches nothing. Documents with identical sets form an equivalence
    class, represented in the join by its smallest id; null ids sort last. Every input row produces a result row.

    Each task counts the shingles of about ``bucket_bytes`` of text at a time, and compares at most about
    ``tile_rows`` by ``tile_rows`` sets per shingle. Neither setting affects the result. ``docs`` is scanned several
    times and should be materialized.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        bucket_bytes: int = 8 << 20,
        tile_rows: int = 1000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._corpus = corpus = Corpus(docs, id_column, text_column)
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_rows = tile_rows

        rows = docs.select(
            corpus.id, corpus.key, shingle_set_fingerprint(corpus.text, width)
        ).toDF("doc_id", "key", "identity")
        rows = materialize(rows, "identities")
        classes = (
            rows.filter("identity.size > 0")
            .groupBy("identity")
            .agg(F.min("key").alias("class"))
        )
        members = salted_join(rows, classes, "identity", spread="key")
        members = members.selectExpr(
            "doc_id",
            "key",
            "identity.size AS n_shingles",
            "coalesce(class, key) AS class",
        )
        self._members = materialize(members, "classes")

        sets = build_sorted_token_sets(corpus, width, self._threshold, bucket_bytes)
        self._sets = materialize(
            sets.join(self._members.filter("key = class"), "key", "left_semi"), "sets"
        )
        self._prefixes = materialize(_prefixes(self._sets, self._threshold), "prefixes")

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id``, the id that represents the document in ``pairs``."""
        return self._members.select(
            "doc_id", "n_shingles", get_document_id("class").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return all similar class pairs: ``left_id``, ``right_id``, ``intersection``, ``union`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster, so prefer ``components`` for large clusters.
        """
        candidates = materialize(
            self._candidates(self._prefixes.withColumn("root", F.col("key"))),
            "candidates",
        )
        return self._verified(candidates).select(
            get_document_id("left").alias("left_id"),
            get_document_id("right").alias("right_id"),
            "intersection",
            "union",
            (F.col("intersection") / F.col("union")).alias("similarity"),
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component."""
        return self._rooted_members().select(
            "doc_id", "n_shingles", get_document_id("root").alias("component_id")
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the smallest id in each component, with all input columns."""
        return self._corpus.without(self._rooted_members().filter("key != root"))

    def _rooted_members(self) -> DataFrame:
        """Compute connected components without enumerating all pairs within a near-duplicate cluster.

        Each set is first compared with a few leaders per prefix shingle, which connects such a cluster in linear
        time. The full join then runs only on pairs that are still in different components.
        """
        leader_pairs = materialize(self._leader_candidates(), "candidates")
        roots = connected_components(
            self._verified(leader_pairs).select("left", "right")
        )
        prefixes = self._prefixes.join(roots.toDF("key", "root"), "key", "left")
        prefixes = materialize(
            prefixes.withColumn("root", F.coalesce("root", "key")), "prefixes"
        )
        candidates = materialize(
            self._candidates(prefixes).join(
                leader_pairs, ["left", "right"], "left_anti"
            ),
            "candidates",
        )
        if not candidates.isEmpty():
            roots = connected_components(
                roots.union(self._verified(candidates).select("left", "right"))
            )
        members = salted_join(
            self._members, roots.toDF("class", "root"), "class", spread="key"
        )
        return members.withColumn("root", F.coalesce("root", "class"))

    def _leader_candidates(self) -> DataFrame:
        """Pair each set with two leaders per prefix shingle.

        One leader is the set in which the shingle occurs earliest, as the most typical; the other is chosen by hash.
        """
        entries = self._prefixes.drop(*_PARITY_COLUMNS)
        sort_keys = [F.col("size") - F.col("rest"), F.xxhash64("key")]
        leaders = F.array(
            *(
                F.min(F.struct(sort_key.alias("order"), "key", "size", "rest"))
                for sort_key in sort_keys
            )
        )
        shared = (
            entries.groupBy("token")
            .agg(leaders.alias("leaders"), F.count("*").alias("sets"))
            .filter("sets > 1")
        )
        with_leaders = salted_join(entries, shared, "token", spread="key", how="inner")
        pairs = with_leaders.select(
            F.struct("key", "size", "rest").alias("a"), F.explode("leaders").alias("b")
        )
        return _distinct_pairs(
            pairs.filter(F.expr("a.key != b.key") & self._passes_length_and_position())
        )

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Return all pairs with different ``root`` values that share a prefix shingle and pass the filters.

        Every such pair includes a set outside the shingle's largest component, so only those sets form the probe
        side. Long posting lists are split into tiles to distribute them across tasks.
        """
        component_sizes = entries.groupBy("token", "root").count()
        largest = F.max(F.struct("count", "root"))
        tilings = component_sizes.groupBy("token").agg(
            largest["root"].alias("largest"),
            F.ceil((F.sum("count") - largest["count"]) / self._tile_rows).alias("rows"),
            F.ceil(F.sum("count") / self._tile_rows).alias("columns"),
        )
        entries = materialize(
            salted_join(
                entries, tilings.filter("rows > 0"), "token", spread="key", how="inner"
            ),
            "probes",
        )

        def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
            df = df.withColumn(
                f"{hash_axis}_tile", F.pmod(F.xxhash64("key"), F.col(hash_axis))
            )
            return df.withColumn(
                f"{replica_axis}_tile",
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_axis) - 1)),
            )

        probes = assign_tiles(
            entries.filter("root != largest"), "rows", "columns"
        ).alias("a")
        pairs = probes.join(
            assign_tiles(entries, "columns", "rows").alias("b"),
            ["token", "rows_tile", "columns_tile"],
        )
        is_canonical = F.expr("b.root = b.largest OR a.root < b.root")
        return _distinct_pairs(
            pairs.filter(
                is_canonical
                & self._passes_length_and_position()
                & self._passes_suffix()
            )
        )

    def _passes_length_and_position(self) -> Column:
        smaller = F.least("a.size", "b.size")
        larger = F.greatest("a.size", "b.size")
        passes_length = (
            smaller * self._threshold.denominator >= larger * self._threshold.numerator
        )
        return passes_length & self._suffices(1 + F.least("a.rest", "b.rest"))

    def _passes_suffix(self) -> Column:
        hamming_distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in _PARITY_COLUMNS
        )
        return self._suffices(
            F.expr(f"1 + (a.rest + b.rest - ({hamming_distance})) DIV 2")
        )

    def _suffices(self, overlap: Column) -> Column:
        """Check whether sets ``a`` and ``b`` meet the threshold with this overlap, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (F.col("a.size") + F.col("b.size")) * numerator
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates
        for side, other_side, alias in (("left", "right", "a"), ("right", "left", "b")):
            sets = self._sets.select(
                F.col("key").alias(side), F.struct("size", "tokens").alias(alias)
            )
            pairs = salted_join(pairs, sets, side, spread=other_side, asking=candidates)
        pairs = pairs.withColumn(
            "intersection",
            F.size(F.array_intersect("a.tokens", "b.tokens")).cast("long"),
        )
        matches = pairs.filter(self._suffices(F.col("intersection")))
        return matches.select(
            "left",
            "right",
            "intersection",
            F.expr("a.size + b.size - intersection").alias("union"),
        )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.least("a.key", "b.key"), F.greatest("a.key", "b.key"))
        .toDF("left", "right")
        .distinct()
    )


def _prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix token, with the suffix length and the suffix's per-bucket parity bits."""

    def build_entries(block: pa.RecordBatch) -> pa.RecordBatch:
        tokens = block["tokens"].flatten().to_numpy()
        offsets = list_offsets(block["tokens"])
        min_overlap = -(
            -block["size"].to_numpy() * threshold.numerator // threshold.denominator
        )
        prefix_lengths = np.diff(offsets) - min_overlap + 1
        positions = concat_ranges(offsets[:-1], prefix_lengths)
        row_idx = owners(lengths_to_offsets(prefix_lengths))
        last_idx = offsets[row_idx + 1] - 1
        columns = {
            "token": tokens[positions],
            "key": block["key"].take(row_idx),
            "size": block["size"].take(row_idx),
        }
        columns["rest"] = last_idx - positions
        word_idx, bit_idx = np.divmod(mix(tokens) % (64 * len(_PARITY_COLUMNS)), 64)
        for i, name in enumerate(_PARITY_COLUMNS):
            cumulative_xor = np.bitwise_xor.accumulate(
                (word_idx == i).astype(np.uint64) << bit_idx
            )
            columns[name] = (cumulative_xor[last_idx] ^ cumulative_xor[positions]).view(
                np.int64
            )
        return pa.record_batch(columns)

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                np.diff(list_offsets(batch["tokens"])), _BLOCK_TOKENS
            ):
                yield build_entries(batch[row_slice])

    return sets.mapInArrow(explode_prefixes, _PREFIX_SCHEMA)
