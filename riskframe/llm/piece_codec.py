"""Encode and decode batches of texts with a SentencePiece BPE model.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
re-merging the pair from its characters yields the same two pieces. Encoding therefore needs no priority queue: it
takes the longest piece compatible with the previous one and backtracks when there is none. Only one such sequence
ends at any position, so a failed position is never retried and encoding runs in linear time.
"""

from __future__ import annotations

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import (
    lengths_to_offsets,
    concat_rows,
    from_bytes,
    list_offsets,
    mix,
    concat_ranges,
    to_bytes,
    to_list_array,
)
from riskframe.llm.longest_match import NO_MATCH, LongestMatchAutomaton
from riskframe.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    SentencePieceModel,
)

_MAX_CACHED_PAIRS = 1 << 21
_NO_MERGE_SCORE = float("-inf")


class Encoder:
    def __init__(self, model: SentencePieceModel):
        self._model = model
        piece_to_id = {
            piece.encode(): piece_id for piece, piece_id in model.ids(NORMAL).items()
        }
        self._longest = LongestMatchAutomaton(piece_to_id)
        self._byte_ids = np.array(model.byte_ids(), np.int32)
        self._scores = {
            model.pieces[piece_id]: model.scores[piece_id]
            for piece_id in piece_to_id.values()
        }
        self._sizes = np.ones(len(model.pieces), np.int64)
        self._shorter = np.full(len(model.pieces), NO_MATCH)
        for piece, piece_id in piece_to_id.items():
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._sizes[piece_id] = len(piece)
            self._shorter[piece_id] = next(
                (piece_to_id[prefix] for prefix in prefixes if prefix in piece_to_id),
                NO_MATCH,
            )
        # A byte pair that occurs in no piece is always a token boundary, so texts split there into short segments.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for pair in {pair for piece in piece_to_id for pair in pairwise(piece)}:
            self._apart[pair] = False
        self._known_pairs = np.full(_MAX_CACHED_PAIRS, -1)

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.Array:
        """Return the token ids of each text. Each distinct segment in the batch is encoded only once."""
        data, offsets = to_bytes(pc.replace_substring(texts, SPACE_SYMBOL, " "))
        if self._model.adds_space:
            nonempty_starts = offsets[:-1][offsets[1:] > offsets[:-1]]
            data = np.insert(data, nonempty_starts, ord(" "))
            offsets = offsets + np.searchsorted(nonempty_starts, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = from_bytes(data, segment_offsets).dictionary_encode()
        ids, id_offsets = self._backtrack(*to_bytes(segments.dictionary))
        dict_indices = segments.indices.to_numpy()
        counts = np.diff(id_offsets)[dict_indices]
        ids = ids[concat_ranges(id_offsets[dict_indices], counts)]
        offsets = lengths_to_offsets(counts)[np.searchsorted(segment_offsets, offsets)]
        for enabled, piece, side in (
            (add_bos, self._model.begin_piece, 0),
            (add_eos, self._model.end_piece, 1),
        ):
            if enabled:
                ids = np.insert(
                    ids,
                    offsets[side : len(texts) + side],
                    self._model.pieces.index(piece),
                )
                offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def _backtrack(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of segments, vectorized across segments, and return the token ids and their offsets.

        In each iteration, a segment accepts its candidate piece, tries the next shorter one, or marks its position
        as failed and backtracks.
        """
        longest_match = self._longest.find(data)
        longest_match = np.append(
            np.where(longest_match == NO_MATCH, self._byte_ids[data], longest_match),
            NO_MATCH,
        )
        piece_starting_at, piece_ending_at = np.full(
            (2, len(longest_match)), NO_MATCH, np.int32
        )
        failed_bitmap = np.zeros(len(data) // 8 + 1, np.uint8)
        pos = offsets[:-1]
        end = offsets[1:]
        piece = longest_match[offsets[:-1]]
        while len(pos):
            prev_piece = piece_ending_at[pos]
            next_pos = pos + self._sizes[piece]
            shorter_piece = self._shorter[piece]
            accepted = (next_pos <= end) & (
                failed_bitmap[next_pos >> 3] >> (next_pos & 7) & 1 == 0
            )
            accepted[accepted] = self._are_compatible(
                prev_piece[accepted], piece[accepted]
            )
            exhausted = ~accepted & (shorter_piece == NO_MATCH)
            has_next = accepted & (next_pos < end)
            piece_starting_at[pos] = np.where(accepted, piece, NO_MATCH)
            piece_ending_at[next_pos[has_next]] = piece[has_next]
            np.bitwise_or.at(
                failed_bitmap,
                pos[exhausted] >> 3,
                (1 << (pos[exhausted] & 7)).astype(np.uint8),
            )
            piece = np.where(
                accepted,
                longest_match[next_pos],
                np.where(exhausted, prev_piece, shorter_piece),
            )
            pos = np.where(
                accepted, next_pos, pos - exhausted * self._sizes[prev_piece]
            )
            active = np.flatnonzero(pos < end)
            pos = pos[active]
            end = end[active]
            piece = piece[active]
        token_starts = np.flatnonzero(piece_starting_at != NO_MATCH)
        return piece_starting_at[token_starts], np.searchsorted(token_starts, offsets)

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent in a BPE encoding. Byte pieces never merge.

        Pairs are cached in a fixed-size hash table, with the result stored in the lowest bit of each entry.
        """
        pieces = self._model.pieces
        kinds = self._model.kinds
        pair_keys = (left.astype(np.int64) + 1) * len(pieces) + right
        slots = mix(pair_keys).view(np.int64) & (_MAX_CACHED_PAIRS - 1)
        cached = self._known_pairs[slots]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(misses):
            _, first_indices, inverse = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            results = [
                kinds[b] == BYTE
                or self._merge_again(
                    "" if a == NO_MATCH or kinds[a] == BYTE else pieces[a], pieces[b]
                )
                for a, b in zip(
                    left[misses[first_indices]].tolist(),
                    right[misses[first_indices]].tolist(),
                )
            ]
            self._known_pairs[slots[misses]] = cached[misses] = (
                pair_keys[misses] << 1 | np.array(results)[inverse]
            )
        return cached & 1 == 1

    def _merge_again(self, left: str, right: str) -> bool:
        """Return whether running BPE on ``left + right`` reproduces both pieces. ``left`` may be empty.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        parts = list(left + right)
        boundary = len(left)
        get_score = self._scores.get
        scores = [
            get_score(first + second, _NO_MERGE_SCORE)
            for first, second in pairwise(parts)
        ]
        while scores and (best_score := max(scores)) > _NO_MERGE_SCORE:
            i = scores.index(best_score)
            if i == boundary - 1:
                return False
            boundary -= i < boundary
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_MERGE_SCORE)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE_SCORE)
        return len(parts) == 1 + bool(left)


class Decoder:
    def __init__(self, model: SentencePieceModel):
        special_surfaces = {UNKNOWN: model.unknown_text, CONTROL: ""}
        surfaces = [
            special_surfaces.get(kind, piece).encode()
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        for value, piece_id in enumerate(model.byte_ids()):
            surfaces[piece_id] = bytes([value])
        # The second half holds each piece's start-of-text form, without the leading space that encoding adds.
        surfaces += [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.adds_space
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._kinds = np.array(model.kinds, np.int8)
        self._continues = np.isin(
            np.arange(len(model.kinds)), model.byte_ids()[0x80:0xC0]
        )

    def decode(self, token_lists: pa.Array) -> pa.Array:
        ids = token_lists.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(token_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError(f"token ids must be from 0 to {len(self._kinds) - 1}")
        kinds = self._kinds[ids]
        non_control = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
        first_non_control = non_control[np.searchsorted(non_control, offsets[:-1])]
        surface_indices = ids.copy()
        surface_indices[first_non_control[first_non_control < offsets[1:]]] += len(
            self._kinds
        )
        surfaces = self._surfaces.take(surface_indices)
        texts = concat_rows(surfaces, offsets).view(pa.string())
        if (
            _is_utf8(texts)
            and not self._continues[ids[1:][kinds[:-1] == CONTROL]].any()
        ):
            return texts
        repaired = [
            _decode_with_replacement(surfaces[start:end].to_pylist(), kinds[start:end])
            for start, end in pairwise(offsets)
        ]
        return pa.array(repaired, pa.string())


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


def _decode_with_replacement(surfaces: list[bytes], kinds: np.ndarray) -> str:
    """Decode each run of byte pieces separately, emitting a replacement character for every invalid UTF-8 byte."""
    runs = groupby(zip(kinds, surfaces), lambda pair: pair[0] == BYTE)
    text = "".join(
        b"".join(surface for _, surface in run).decode(errors="surrogateescape")
        for _, run in runs
    )
    return re.sub(r"[\U0000DC80-\U0000DCFF]", "\N{REPLACEMENT CHARACTER}", text)
