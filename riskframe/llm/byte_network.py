"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks, so that every window of ``width`` bytes is fully contained in a chunk.
Bytes are embedded, convolved and max-pooled per chunk. The mean and maximum of the pooled activations over all
chunks feed one hidden layer and a sigmoid output. The mean measures how much of the text matches a pattern, and is
low for repetitive text; the maximum measures whether any part of it matches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.functions.batches import sigmoid
from riskframe.llm.arrays import lengths_to_offsets, owners, concat_ranges, to_bytes

Weights = dict[str, np.ndarray]

_PADDING_ID = 256
_CHUNKS_PER_BATCH = 256


@dataclass(frozen=True)
class ByteNetwork:
    """The network architecture. ``stride`` is the number of filter positions in a chunk."""

    embedding: int = 8
    width: int = 4
    filters: int = 32
    stride: int = 64
    hidden: int = 16

    def initial_weights(self, rng: np.random.Generator) -> Weights:
        def sample_normal(num_rows: int, num_cols: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (num_rows, num_cols)).astype(np.float32)

        fan_in = self.width * self.embedding
        return {
            "embedding": sample_normal(_PADDING_ID + 1, self.embedding, 1),
            "filters": sample_normal(self.filters, fan_in, fan_in**-0.5),
            "centre": np.zeros(2 * self.filters, np.float32),
            "hidden": sample_normal(2 * self.filters, self.hidden, self.filters**-0.5),
            "hidden_bias": np.zeros(self.hidden, np.float32),
            "output": sample_normal(1, self.hidden, self.hidden**-0.5)[0],
            "output_bias": np.zeros(1, np.float32),
        }

    def probabilities(self, weights: Weights, texts: pa.Array) -> np.ndarray:
        return _forward_head(weights, self.features(weights, texts))[1]

    def features(self, weights: Weights, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the means of the pooled activations over chunks, followed by their maxima."""
        chunks, offsets = self._chunks(texts)
        return _pool_chunks(self._pooled(weights, chunks), offsets)

    def gradients(
        self, weights: Weights, texts: pa.Array, labels: np.ndarray
    ) -> Weights:
        """Compute the gradient of the mean log loss. Positions tied for a maximum split its gradient equally."""
        chunks, offsets = self._chunks(texts)
        pooled = self._pooled(weights, chunks)
        text_idx = owners(offsets)
        features = _pool_chunks(pooled, offsets)
        hidden, probabilities = _forward_head(weights, features)

        d_output = ((probabilities - labels) / len(labels)).astype(features.dtype)
        d_hidden = np.outer(d_output, weights["output"]) * (1 - hidden**2)
        d_features = d_hidden @ weights["hidden"].T
        d_means, d_maxima = np.split(d_features, 2, axis=1)
        is_max = (pooled == features[text_idx, self.filters :]).astype(pooled.dtype)
        d_pooled = is_max * (d_maxima / np.add.reduceat(is_max, offsets[:-1]))[text_idx]
        d_pooled += (d_means / np.diff(offsets)[:, None])[text_idx]
        return self._filter_gradients(weights, chunks, d_pooled) | {
            "centre": -d_features.sum(axis=0),
            "hidden": (features - weights["centre"]).T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_output @ hidden,
            "output_bias": d_output.sum(keepdims=True),
        }

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return byte chunks and their offsets per text. The last chunk is right-aligned; short texts are padded."""
        data, text_offsets = to_bytes(texts)
        chunk_size = self.stride + self.width - 1
        lengths = np.diff(text_offsets)
        max_start = np.maximum(lengths - chunk_size, 0)
        counts = 1 - (-max_start // self.stride)
        offsets = lengths_to_offsets(counts)
        text_idx = owners(offsets)
        starts = text_offsets[text_idx] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * self.stride,
            max_start[text_idx],
        )
        padded = np.concatenate([data, np.zeros(chunk_size, np.int16)])
        chunks = np.lib.stride_tricks.sliding_window_view(padded, chunk_size)[starts]
        short_idx = np.flatnonzero(lengths < chunk_size)
        chunks[offsets[short_idx]] = np.where(
            np.arange(chunk_size) < lengths[short_idx, None],
            chunks[offsets[short_idx]],
            _PADDING_ID,
        )
        return chunks, offsets

    def _windows(self, weights: Weights, chunks: np.ndarray) -> np.ndarray:
        """Return the filter inputs as a strided view of shape (position, input, chunk). Windows share memory."""
        embedded = np.ascontiguousarray(
            weights["embedding"].take(chunks.T, axis=0).transpose(0, 2, 1)
        )
        shape = self.stride, self.width * self.embedding, len(chunks)
        strides = self.embedding * len(chunks), len(chunks), 1
        return np.lib.stride_tricks.as_strided(
            embedded, shape, [stride * embedded.itemsize for stride in strides]
        )

    def _pooled(self, weights: Weights, chunks: np.ndarray) -> np.ndarray:
        """Return the max-pooled activations, with one row per chunk and one column per filter."""
        pooled = np.empty((len(chunks), self.filters), weights["filters"].dtype)
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            rows = slice(start, start + _CHUNKS_PER_BATCH)
            activations = (
                weights["filters"] @ window
                for window in self._windows(weights, chunks[rows])
            )
            running_max = next(activations)
            for activation in activations:
                np.maximum(running_max, activation, out=running_max)
            pooled[rows] = running_max.T
        return pooled

    def _filter_gradients(
        self, weights: Weights, chunks: np.ndarray, d_pooled: np.ndarray
    ) -> Weights:
        d_filters = np.zeros_like(weights["filters"])
        d_embedding = np.zeros_like(weights["embedding"])
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH // 4):
            rows = slice(start, start + _CHUNKS_PER_BATCH // 4)
            windows = self._windows(weights, chunks[rows])
            activations = weights["filters"] @ windows
            d_activations = (activations == activations.max(axis=0)).astype(
                activations.dtype
            )
            d_activations *= d_pooled[rows].T / d_activations.sum(axis=0)
            d_filters += (d_activations @ windows.transpose(0, 2, 1)).sum(axis=0)
            d_windows = (weights["filters"].T @ d_activations).reshape(
                self.stride, self.width, self.embedding, -1
            )
            d_embedded = np.zeros(
                (chunks.shape[1], *d_windows.shape[2:]), d_windows.dtype
            )
            for offset in range(self.width):
                d_embedded[offset : offset + self.stride] += d_windows[:, offset]
            byte_ids = chunks[rows].T.ravel().astype(np.intp)
            for dim in range(self.embedding):
                d_embedding[:, dim] += np.bincount(
                    byte_ids, d_embedded[:, dim].ravel(), _PADDING_ID + 1
                )
        return {"embedding": d_embedding, "filters": d_filters}


def _pool_chunks(pooled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    means = (
        np.add.reduceat(pooled, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    return np.hstack(
        [means.astype(pooled.dtype), np.maximum.reduceat(pooled, offsets[:-1])]
    )


def _forward_head(
    weights: Weights, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(
        (features - weights["centre"]) @ weights["hidden"] + weights["hidden_bias"]
    )
    return hidden, sigmoid(
        (hidden @ weights["output"] + weights["output_bias"]).astype(np.float64)
    )
