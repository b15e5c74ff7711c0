"""Linear-time byte-pair encoding (BPE) that uses backtracking instead of merging.

A token sequence matches the output of rank-based merging if and only if every adjacent pair is compatible, meaning
that encoding their concatenation gives the same two tokens. The encoder therefore picks the longest matching token
that is compatible with the previous one, and backtracks when there is none.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from seatmeter.llm.aho_corasick import NO_MATCH, LongestPatternMatcher

# Size of the direct-mapped pair compatibility cache (a prime). A pair is recomputed if a collision evicts it.
_PAIR_SLOTS = 1_048_573
# With fewer words remaining, a vectorized NumPy step costs more than a Python step per word.
_SMALL_BATCH_WORDS = 16


class BacktrackingEncoder:
    """Encodes words, given as bytes, into BPE token ids.

    Internally, tokens are indexed in creation order: the base symbols first, then one token per merge.

    Args:
        vocabulary: Mapping from token to id.
        merges: Token pairs to merge, highest priority first. Each must create a new token from earlier ones.
        byte_alphabet: The 256 characters that represent bytes in the vocabulary.
        end_of_word: Suffix that marks end-of-word tokens, if the vocabulary has them.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        byte_alphabet: str,
        end_of_word: str = "",
    ) -> None:
        symbols = [
            *byte_alphabet,
            *(symbol + end_of_word for symbol in byte_alphabet if end_of_word),
        ]
        if not vocabulary.keys() >= set(symbols):
            raise ValueError("The vocabulary needs a token for every byte")
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        token_symbols = [(rank,) for rank in ranks.values()]
        self._parts: list[tuple[int, int] | None] = [None] * len(symbols)
        for left, right in merges:
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            ranks[left + right] = len(ranks)
            self._parts.append((ranks[left], ranks[right]))
            token_symbols.append(
                token_symbols[ranks[left]] + token_symbols[ranks[right]]
            )
        self._size = len(ranks)
        self._final_letters = len(symbols) - len(byte_alphabet)
        self._ids = np.array([vocabulary[token] for token in ranks], np.int32)
        self._lengths = np.array([len(sequence) for sequence in token_symbols])
        self._merged = {
            parts: token for token, parts in enumerate(self._parts) if parts
        }
        self._pair_table = np.full(_PAIR_SLOTS, -1)
        reachable = {token_symbols[token]: token for token in self._reachable_tokens()}
        self._shorter = np.array(
            [_longest_prefix(sequence, reachable) for sequence in token_symbols],
            np.int32,
        )
        self._automaton = LongestPatternMatcher(reachable, len(symbols))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in ``data`` delimited by ``offsets``, returning the token ids and per-word token offsets.

        Each step is vectorized across all words. Only one valid token sequence leads to any position, so each position
        is reached at most once, which keeps the running time linear.
        """
        non_empty = np.flatnonzero(np.diff(offsets))
        start = offsets[non_empty]
        stop = offsets[non_empty + 1]
        symbols = data.astype(np.int16)
        symbols[stop - 1] += self._final_letters
        longest = np.append(self._automaton.find(symbols, offsets), np.int32(NO_MATCH))
        # Each token accepted so far is stored at the position of its last symbol.
        output = np.full(len(symbols), NO_MATCH, np.int32)
        position, token = start.copy(), longest[start]
        while len(token) > _SMALL_BATCH_WORDS:
            previous = np.where(position > start, output[position - 1], NO_MATCH)
            backtrack = np.flatnonzero(token == NO_MATCH)
            valid = np.flatnonzero(
                (token != NO_MATCH)
                & ((previous == NO_MATCH) | self._compatible(previous, token))
            )
            position[valid] += self._lengths[token[valid]]
            output[position[valid] - 1] = token[valid]
            output[position[backtrack] - 1] = NO_MATCH
            position[backtrack] -= self._lengths[previous[backtrack]]
            token[backtrack] = previous[backtrack]
            token = self._shorter[token]
            token[valid] = longest[position[valid]]
            active = np.flatnonzero(position < stop)
            start = start[active]
            stop = stop[active]
            position = position[active]
            token = token[active]
        for word_state in zip(
            start.tolist(),
            stop.tolist(),
            position.tolist(),
            token.tolist(),
            strict=True,
        ):
            self._finish(*word_state, memoryview(longest), memoryview(output))
        token_ends = np.flatnonzero(output != NO_MATCH)
        return self._ids[output[token_ends]], np.searchsorted(token_ends, offsets)

    def _finish(
        self,
        start: int,
        stop: int,
        position: int,
        token: int,
        longest: memoryview,
        output: memoryview,
    ) -> None:
        """Finish encoding a single word with a scalar loop."""
        lengths = memoryview(self._lengths)
        prefix_tokens = memoryview(self._shorter)
        while position < stop:
            previous = output[position - 1]
            if token == NO_MATCH:
                output[position - 1] = NO_MATCH
                position = position - lengths[previous]
                token = prefix_tokens[previous]
            elif position == start or self._stay_apart(
                previous, token, until=self._size
            ):
                position += lengths[token]
                output[position - 1], token = token, longest[position]
            else:
                token = prefix_tokens[token]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is compatible. Cache entries hold the pair key followed by one result bit."""
        keys = np.maximum(left, 0).astype(np.int64) * self._size + np.maximum(right, 0)
        entries = self._pair_table[keys % _PAIR_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        codes, new_keys = pd.factorize(keys[cache_misses])
        is_compatible = [
            self._stay_apart(*divmod(key, self._size), until=self._size)
            for key in new_keys.tolist()
        ]
        self._pair_table[new_keys % _PAIR_SLOTS] = new_entries = (
            new_keys << 1 | np.array(is_compatible, bool)
        )
        entries[cache_misses] = new_entries[codes]
        return entries & 1 == 1

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens whose symbols merge back into the same token. No input can produce any other token."""
        reachable: set[int] = set()
        for token, parts in enumerate(self._parts):
            if (
                not parts
                or reachable.issuperset(parts)
                and self._stay_apart(*parts, until=token)
            ):
                reachable.add(token)
        return reachable

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return whether no merge ranked before token ``until`` crosses the boundary between ``left`` and ``right``.

        Undoes merges in reverse order, always splitting the later of the two tokens. On ties, the leftmost merge is
        treated as the earlier one.
        """
        while self._merged.get((left, right), until) >= until:
            parts = self._parts[max(left, right)]
            if not parts:
                return True
            if left > right:
                until, left = left, parts[1]
            else:
                until, right = right + 1, parts[0]
        return False


def _longest_prefix(
    symbols: tuple[int, ...], tokens: Mapping[tuple[int, ...], int]
) -> int:
    prefixes = (symbols[:length] for length in range(len(symbols) - 1, 0, -1))
    return next((tokens[prefix] for prefix in prefixes if prefix in tokens), NO_MATCH)
