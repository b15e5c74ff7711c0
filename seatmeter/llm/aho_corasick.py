"""An Aho-Corasick automaton vectorized with NumPy to scan a batch of words at once."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from seatmeter.llm.arrays import concat_ranges

NO_MATCH = -1

_ROOT = 0
_CHUNK_LENGTH = 256


class LongestPatternMatcher:
    """Finds the longest pattern that starts at each position.

    Standard Aho-Corasick reports matches that end at the current position, so this automaton reverses the patterns
    and scans backwards. Symbols are integers below ``alphabet_size``, and each must also be a pattern on its own.
    """

    def __init__(
        self, patterns: Mapping[tuple[int, ...], int], alphabet_size: int
    ) -> None:
        suffixes = {
            pattern[start:] for pattern in patterns for start in range(len(pattern) + 1)
        }
        states = {
            suffix: state for state, suffix in enumerate(sorted(suffixes, key=len))
        }
        transition_keys = [-1]
        failure_links = [_ROOT]
        matches = [NO_MATCH]
        for suffix in list(states)[1:]:
            fallback = next(
                states[suffix[:stop]]
                for stop in range(len(suffix) - 1, -1, -1)
                if suffix[:stop] in states
            )
            transition_keys.append(states[suffix[1:]] * alphabet_size + suffix[0])
            failure_links.append(fallback)
            matches.append(patterns.get(suffix, matches[fallback]))
        self._alphabet = alphabet_size
        self._reach = max(map(len, patterns))
        self._transitions = pd.Index(transition_keys)
        self._failure = np.array(failure_links)
        self._match = np.array(matches, np.int32)

    def find(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the value of the longest pattern at each position in ``symbols``, without crossing word boundaries."""
        # Scan long words in chunks that overlap by the length of the longest pattern.
        num_chunks = -(-np.diff(offsets) // _CHUNK_LENGTH)
        starts = (
            np.repeat(offsets[:-1], num_chunks)
            + concat_ranges(np.zeros_like(num_chunks), num_chunks) * _CHUNK_LENGTH
        )
        position = (
            np.minimum(
                starts + _CHUNK_LENGTH + self._reach, np.repeat(offsets[1:], num_chunks)
            )
            - 1
        )
        state = np.full(len(starts), _ROOT)
        deepest_state = np.full(len(symbols), _ROOT)
        while len(state):
            next_state = self._transitions.get_indexer(
                state * self._alphabet + symbols[position]
            )
            np.maximum.at(deepest_state, position, next_state)
            state = np.where(next_state > _ROOT, next_state, self._failure[state])
            position -= next_state > _ROOT
            active = np.flatnonzero(position >= starts)
            state = state[active]
            position = position[active]
            starts = starts[active]
        return self._match[deepest_state]
