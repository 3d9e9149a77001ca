"""Byte-pair encoding of individual words by dynamic programming over their prefixes.

Any prefix of a BPE encoding is itself the encoding of the text it covers. Each word prefix thus has
a unique last token: the only token ending there that is compatible with the preceding last token.
An Aho-Corasick automaton yields the candidates, longest first. Backtracking through the last tokens
from the end of the word recovers the encoding, in time linear in the word length.

Token ids are assigned in creation order: bytes, end-of-word bytes, then merges.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

WORD_END = 256
SYMBOLS = 512
# Minimum number of unfinished words for the vectorised path, which advances them all in each step.
LOCKSTEP_WORDS = 200

_NEVER = 2**31


class MergeTable:
    """BPE merge rules, given as pairs of earlier token ids, and their Aho-Corasick automaton."""

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        token_strings = [chr(symbol) for symbol in range(SYMBOLS)]
        for left, right in pairs:
            token_strings.append(token_strings[left] + token_strings[right])
        self.lengths = np.array([len(token_string) for token_string in token_strings])
        self.left, self.right = np.array(
            [*zip(range(SYMBOLS), range(SYMBOLS)), *pairs]
        ).T.copy()
        self.pairs = pd.Index((self.left << 32 | self.right)[SYMBOLS:])
        self._build_automaton(
            {token_strings[token]: token for token in self._reachable().tolist()}
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets`. Return token ids and per-word token offsets."""
        last = self._last_tokens(symbols, offsets)
        is_token_end = np.zeros(len(symbols), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while len(positions) >= LOCKSTEP_WORDS:
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
            is_token_end[positions] = True
            positions = positions - self.lengths[last[positions]]
        for position, start in zip(positions.tolist(), starts.tolist()):
            while position >= start:
                is_token_end[position] = True
                position -= self.lengths[last[position]]
        ends = np.flatnonzero(is_token_end)
        return last[ends], np.searchsorted(ends, offsets)

    def compatible(
        self, first: np.ndarray, second: np.ndarray, merge_limit=_NEVER
    ) -> np.ndarray:
        """Return whether each token pair's boundary is preserved by merges with ids below `merge_limit`.

        Merges next to the boundary are undone in reverse order. A pair is incompatible if the newly
        adjacent tokens have a merge that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(first), bool)
        pair_idx = np.arange(len(first))
        while len(pair_idx):
            merge_rank = self.pairs.get_indexer(first << 32 | second)
            has_conflict = (merge_rank >= 0) & (merge_rank + SYMBOLS < merge_limit)
            is_compatible[pair_idx[has_conflict]] = False
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(first, second) >= SYMBOLS)
            )
            pair_idx = pair_idx[active]
            first = first[active]
            second = second[active]
            undo_first = first > second
            # Merges of equal rank are applied left to right.
            merge_limit = np.where(undo_first, first, second + 1)
            first = np.where(undo_first, self.right[first], first)
            second = np.where(undo_first, second, self.left[second])
        return is_compatible

    def _last_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token in the encoding of the word prefix ending at each position."""
        last = np.zeros(len(symbols), np.int64)
        non_empty = np.diff(offsets) > 0
        positions = offsets[:-1][non_empty]
        ends = offsets[1:][non_empty]
        states = np.zeros(len(positions), np.int64)
        prefix_len = 0
        while len(positions) >= LOCKSTEP_WORDS:
            states = self._advance(states, symbols[positions])
            last[positions] = candidates = self.longest[states]
            pending = positions
            while len(pending):
                has_predecessor = self.lengths[candidates] <= prefix_len
                pending = pending[has_predecessor]
                candidates = candidates[has_predecessor]
                incompatible = ~self.compatible(
                    last[pending - self.lengths[candidates]], candidates
                )
                pending = pending[incompatible]
                candidates = self.shorter[candidates[incompatible]]
                last[pending] = candidates
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            prefix_len = prefix_len + 1
        for start, stop, state in zip(
            (positions - prefix_len).tolist(), ends.tolist(), states.tolist()
        ):
            prefix_last = last[start : start + prefix_len].tolist()
            last[start:stop] = self._finish(
                prefix_last, symbols[start + prefix_len : stop].tolist(), state
            )
        return last

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.empty_like(states)
        word_idx = np.arange(len(states))
        while len(word_idx):
            next_states[word_idx] = targets = self.edges.get_indexer(
                states * SYMBOLS + symbols[word_idx]
            )
            word_idx = word_idx[targets < 0]
            states = self.fallback[states[targets < 0]]
        return next_states

    def _finish(self, last: list[int], symbols: list[int], state: int) -> list[int]:
        """Compute one word's remaining last tokens when too few words are left to vectorise."""
        edges, merges, fallback, longest, shorter, lengths, left, right = (
            self._plain_tables
        )

        def is_compatible(first: int, second: int) -> bool:
            merge_limit = _NEVER
            while merges.get(first << 32 | second, _NEVER) >= merge_limit:
                if first < SYMBOLS and second < SYMBOLS:
                    return True
                if first > second:
                    merge_limit, first = first, right[first]
                else:
                    merge_limit, second = second + 1, left[second]
            return False

        for symbol in symbols:
            while state * SYMBOLS + symbol not in edges:
                state = fallback[state]
            state = edges[state * SYMBOLS + symbol]
            token = longest[state]
            while lengths[token] <= len(last) and not is_compatible(
                last[-lengths[token]], token
            ):
                token = shorter[token]
            last.append(token)
        return last

    @cached_property
    def _plain_tables(self) -> tuple:
        edges = {edge: state for state, edge in enumerate(self.edges.tolist())}
        merges = {
            pair: token for token, pair in enumerate(self.pairs.tolist(), SYMBOLS)
        }
        tables = (
            self.fallback,
            self.longest,
            self.shorter,
            self.lengths,
            self.left,
            self.right,
        )
        return edges, merges, *map(memoryview, tables)

    def _reachable(self) -> np.ndarray:
        """Return the ids of tokens that encode to themselves. No input can produce the others."""
        merged_ids = np.arange(SYMBOLS, len(self.lengths))
        is_reachable = np.ones(len(self.lengths), bool)
        is_reachable[merged_ids] = self.compatible(
            self.left[merged_ids], self.right[merged_ids], merged_ids
        )
        while (
            is_reachable > (is_reachable[self.left] & is_reachable[self.right])
        ).any():
            is_reachable &= is_reachable[self.left] & is_reachable[self.right]
        return np.flatnonzero(is_reachable)

    def _build_automaton(self, tokens: dict[str, int]) -> None:
        """Build the automaton with one state per token prefix, keyed in `edges` by parent and symbol."""
        prefixes = {token[:end] for token in tokens for end in range(1, len(token) + 1)}
        states = {"": 0}
        edges = [-1]
        fallback = [0]
        longest = [0]
        self.shorter = np.zeros(len(self.lengths), np.int64)
        for prefix in sorted(prefixes, key=len):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            states[prefix] = len(edges)
            edges.append(states[prefix[:-1]] * SYMBOLS + ord(prefix[-1]))
            fallback.append(states[suffix])
            longest.append(tokens.get(prefix, longest[states[suffix]]))
            if prefix in tokens:
                self.shorter[tokens[prefix]] = longest[states[suffix]]
        self.edges = pd.Index(np.array(edges))
        self.fallback, self.longest = np.array(fallback), np.array(longest)
