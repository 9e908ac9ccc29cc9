"""An Aho-Corasick automaton that finds the longest pattern starting at every byte of a text."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

import numpy as np

NO_MATCH = -1

_LANE_BYTES = 128


class LongestMatchAutomaton:
    """Scans right to left. The state is the longest pattern suffix that starts at the current position."""

    def __init__(self, patterns: Mapping[bytes, int]):
        suffixes = sorted(
            {pattern[i:] for pattern in patterns for i in range(len(pattern))}, key=len
        )
        states = {suffix: state for state, suffix in enumerate([b"", *suffixes])}
        alphabet = sorted({suffix[0] for suffix in suffixes})
        self._symbols = np.zeros(256, np.int16)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._reach = len(suffixes[-1])
        self._moves = np.zeros(
            (len(states), len(alphabet) + 1), np.min_scalar_type(len(states))
        )
        self._matches = np.full(len(states), NO_MATCH, np.int32)
        failure_links = np.zeros(len(states), np.int32)
        for depth, level in groupby(suffixes, len):
            rows = [
                (
                    states[suffix],
                    states[suffix[1:]],
                    suffix[0],
                    patterns.get(suffix, NO_MATCH),
                )
                for suffix in level
            ]
            state, parent, byte, match = np.array(rows).T
            if depth > 1:
                failure_links[state] = self._moves[
                    failure_links[parent], self._symbols[byte]
                ]
            self._moves[parent, self._symbols[byte]] = state
            self._moves[state] = self._moves[failure_links[state]]
            self._matches[state] = np.where(
                match == NO_MATCH, self._matches[failure_links[state]], match
            )

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest pattern starting at each byte, or ``NO_MATCH``.

        A state depends on no more bytes than the longest pattern, so the scan is vectorized over overlapping lanes.
        """
        lane_length = _LANE_BYTES + self._reach
        symbols = np.concatenate([self._symbols[data], np.zeros(lane_length, np.int16)])
        lanes = np.lib.stride_tricks.sliding_window_view(symbols, lane_length)[
            ::_LANE_BYTES
        ].T
        states = np.zeros((lane_length + 1, lanes.shape[1]), np.intp)
        for i in reversed(range(lane_length)):
            states[i] = self._moves.take(
                states[i + 1] * self._moves.shape[1] + lanes[i]
            )
        return self._matches[states[:_LANE_BYTES]].T.ravel()[: len(data)]
