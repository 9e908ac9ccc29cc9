"""Vectorised word splitting, n-gram hashing and packing, and span removal for blocks of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    lengths_to_offsets,
    concat_rows,
    from_bytes,
    mix,
    concat_ranges,
    row_sums,
    to_bytes,
    to_list_array,
    to_struct,
)

WHITESPACE = b" \t\n\v\f\r"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The words in a block of texts, indexed across the block; text ``i`` covers ``[bounds[i], bounds[i + 1])``.

    ``data`` holds the words in packed form, with each word followed by exactly one space.
    """

    def __init__(self, data: np.ndarray, byte_offsets: np.ndarray):
        self.data = data
        self.starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        self.bounds = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.bounds)
        self._hashes = None

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, words, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``length``-word window within a text, as a ragged array grouped by text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``windows`` and their hashes, treating a non-empty text shorter than ``length`` as one window."""
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        window_starts = concat_ranges(self.bounds[:-1], counts)
        offsets = lengths_to_offsets(counts)
        hashes = self.run_hashes(length)[window_starts]
        for short_length in np.unique(
            self.counts[(self.counts > 0) & (self.counts < length)]
        ):
            indices = offsets[:-1][self.counts == short_length]
            hashes[indices] = self.run_hashes(short_length)[window_starts[indices]]
        return window_starts, offsets, hashes

    def run_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the ``length``-word n-gram starting at each word, ignoring text boundaries."""
        if self._hashes is None:
            self._hashes = self._word_hashes()
        ngram_hashes = self._hashes.copy()
        for offset in range(1, length):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-offset] += self._hashes[offset:]
        return mix(ngram_hashes)

    def packed(self, run_starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return runs of words in packed form. Two packed runs are equal if and only if their words are equal."""
        lengths = np.broadcast_to(lengths, run_starts.shape)
        return concat_rows(
            from_bytes(self.data, self.starts).take(concat_ranges(run_starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks. Most words fit in one chunk, including the trailing space."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.starts[:-1]
        lengths = np.diff(self.starts)
        hashes = mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            chunks[starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_words] += row_sums(
            mix(mix(tail_chunks) + offset.view(np.uint64)),
            lengths_to_offsets(tail_counts),
        )
        return hashes


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping, non-adjacent word ranges, each indexed relative to the start of its own text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def merged(cls, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> Spans:
        """Sort the ranges and merge those that overlap or are adjacent."""
        base = text.astype(np.int64) << 32
        starts = np.sort(base + start)
        ends = np.sort(base + end)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        return cls(starts >> 32, starts.astype(np.int32), ends.astype(np.int32))

    def word_counts(self, n_texts: int) -> np.ndarray:
        return row_sums(self.end - self.start, self._bounds(n_texts))

    def lists(self, n_texts: int) -> pa.Array:
        return to_list_array(
            to_struct(start=self.start, end=self.end), self._bounds(n_texts)
        )

    def _bounds(self, n_texts: int) -> np.ndarray:
        return np.searchsorted(self.text, np.arange(n_texts + 1))


class WordSplitter:
    """Split texts into words on whitespace and any extra ASCII ``separators``. ``lower`` lowercases A-Z only."""

    def __init__(self, separators: bytes = b"", lower: bool = False):
        separators += WHITESPACE
        table = bytes.maketrans(separators, b" " * len(separators))
        self._table = table.lower() if lower else table

    def split(self, texts: pa.Array) -> Words:
        data, offsets = self._spaced(texts)
        keep_mask = data != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        return Words(
            data[keep_mask],
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        )

    def cut(self, texts: pa.Array, spans: Spans) -> tuple[pa.Array, np.ndarray]:
        """Remove each span and its trailing separators, returning the new texts and the original word counts.

        Everything else is preserved, including nulls.
        """
        normalised, normalised_offsets = self._spaced(texts)
        word_starts = np.flatnonzero(
            np.diff((normalised != _SPACE).view(np.int8), prepend=np.int8(0)) == 1
        )
        word_offsets = np.searchsorted(word_starts, normalised_offsets)
        word_starts = np.append(word_starts, len(normalised))
        data, offsets = to_bytes(texts)
        cut_starts = word_starts[word_offsets[spans.text] + spans.start] - spans.text
        cut_ends = np.minimum(
            word_starts[word_offsets[spans.text] + spans.end] - spans.text,
            offsets[spans.text + 1],
        )
        edges = np.concatenate(
            [[0], np.column_stack([cut_starts, cut_ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        offset_shifts = lengths_to_offsets(cut_ends - cut_starts)[
            np.searchsorted(spans.text, np.arange(len(offsets)))
        ]
        remaining = from_bytes(data[keep_mask], offsets - offset_shifts).view(
            pa.string()
        )
        row_indices = pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
        return remaining.take(row_indices), np.diff(word_offsets)

    def _spaced(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets after replacing separators with spaces and appending a space to each text."""
        data, offsets = to_bytes(texts)
        normalised = (
            np.insert(data, offsets[1:], _SPACE).tobytes().translate(self._table)
        )
        return np.frombuffer(normalised, np.uint8), offsets + np.arange(len(offsets))
