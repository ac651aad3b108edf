"""BPE encoding by dynamic programming over a table of each prefix's last token, instead of by applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that encoding
the pair's concatenated text yields the same two tokens (Berglund and van der Merwe, 2023). Removing the last token from
a valid encoding leaves a valid encoding. So among the tokens ending at a given character, which an Aho-Corasick
automaton enumerates, exactly one is compatible with the last token of the preceding prefix. The token ids are recovered
by backtracking through the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from seismicspark.llm.piece_model import PieceType, PieceModel
from seismicspark.llm.tasks import to_byte_ranges

# Number of longest words to encode with scalar loops, which are faster for them. All other words are vectorized.
LONE_WORDS = 32

_NO_MERGE_SCORE = -math.inf
_CACHE_BITS = 20


class _PairCache:
    """Bounded memoization cache for a function of two small integers, with scalar and vectorized lookups."""

    def __init__(self, func: Callable[[int, int], int]) -> None:
        self.one = lru_cache(maxsize=1 << 16)(func)
        self._keys = np.full(1 << _CACHE_BITS, -1, np.int64)
        self._answers = np.zeros(1 << _CACHE_BITS, np.int32)

    def many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - _CACHE_BITS
        ).view(np.int64)
        results = self._answers[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = np.array(
                [self.one(*divmod(key, 1 << 32)) for key in new_keys.tolist()]
            )[inverse]
            self._keys[slots[misses]] = keys[misses]
            inserted = misses[self._keys[slots[misses]] == keys[misses]]
            self._answers[slots[inserted]] = results[inserted]
        return results


class PrefixTableEncoder:
    """BPE word encoder. The unknown piece id marks both an out-of-vocabulary character and the start of a word."""

    def __init__(self, model: PieceModel) -> None:
        vocab = model.ids_of(PieceType.NORMAL)
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        self._pieces = model.pieces
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in vocab.items()
        }
        self._byte_ids = model.byte_ids()
        self._lengths = np.array([len(piece) for piece in model.pieces])
        self._lengths[self._unknown] = 1

        def longest_match(text: str) -> int:
            return next(
                (vocab[text[i:]] for i in range(len(text)) if text[i:] in vocab),
                self._unknown,
            )

        self._prefixes = sorted(
            {piece[:length] for piece in vocab for length in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._longest_match = np.array(
            [longest_match(prefix) for prefix in self._prefixes]
        )
        self._shorter_match = np.array(
            [longest_match(piece[1:]) for piece in model.pieces]
        )

        self._history = lru_cache(maxsize=None)(self._merge_history)
        self._advance = _PairCache(self._next_state)
        self._fits = _PairCache(self.compatible)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, with byte fallback for unknown characters. Words must be non-empty."""
        data, byte_offsets = to_byte_ranges(words)
        is_lead_byte = (data & 0xC0) != 0x80
        byte_to_char = np.cumsum(is_lead_byte, dtype=np.int32) - 1
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        offsets = np.append(byte_to_char[byte_offsets[:-1]], len(code_points))
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        stops = offsets[longest_first + 1]

        table = np.zeros(len(code_points), np.int32)
        ends_token = np.zeros(len(code_points), bool)
        for start, stop in zip(starts[:LONE_WORDS], stops[:LONE_WORDS]):
            self._fill_alone(
                code_points[start:stop], table[start:stop], ends_token[start:stop]
            )
        self._fill_together(
            code_points, starts[LONE_WORDS:], stops[LONE_WORDS:], table, ends_token
        )

        tokens = table[byte_to_char]
        is_unknown = tokens == self._unknown
        emit_positions = np.flatnonzero(
            is_unknown | is_lead_byte & ends_token[byte_to_char]
        )
        ids = np.where(
            is_unknown[emit_positions],
            self._byte_ids[data[emit_positions]],
            tokens[emit_positions],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(emit_positions, byte_offsets).astype(np.int32), ids
        )

    def compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens' concatenated text encodes to the same pair, assuming `left` encodes to itself.

        Replays the merges of both tokens, highest score first and leftmost on ties. The pair is incompatible if a
        merge across the token boundary ever takes priority.
        """
        if right == self._unknown:
            return True
        right_history = self._history(right)
        if not right_history or left == self._unknown:
            return bool(right_history)
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._scores.get(last + first, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, token: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) per merge step, or [] if BPE cannot produce `token`."""
        symbols, history = list(self._pieces[token]), []
        while True:
            scores = [
                self._scores.get(first + second, _NO_MERGE_SCORE)
                for first, second in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            history.append((symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return history if len(symbols) == 1 else []
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _next_state(self, state: int, code_point: int) -> int:
        """Return the next automaton state: the longest suffix of the input so far that is a prefix of some piece."""
        text = self._prefixes[state] + chr(code_point)
        while text not in self._states:
            text = text[1:]
        return self._states[text]

    def _fill_alone(
        self, word: np.ndarray, table: np.ndarray, ends_token: np.ndarray
    ) -> None:
        """Fill `table` for a single word, then backtrack to mark the last character of each token."""
        state, last_tokens = 0, [self._unknown]
        for code_point in word.tolist():
            state = self._advance.one(state, code_point)
            token = self._longest_match.item(state)
            while not self._fits.one(last_tokens[-self._lengths.item(token)], token):
                token = self._shorter_match.item(token)
            last_tokens.append(token)
        table[:] = last_tokens[1:]
        position = len(word)
        while position:
            ends_token[position - 1] = True
            position -= self._lengths.item(last_tokens[position])

    def _fill_together(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        table: np.ndarray,
        ends_token: np.ndarray,
    ) -> None:
        """Vectorized version of `_fill_alone`. Words must be sorted by descending length."""
        states = np.zeros(len(starts), np.int32)
        active_counts = len(starts) - np.cumsum(np.bincount(stops - starts))[:-1]
        for depth, count in enumerate(active_counts):
            positions = starts[:count] + depth
            states = self._advance.many(states[:count], code_points[positions])
            tokens = self._longest_match[states]
            while len(positions):
                table[positions] = tokens
                lengths = self._lengths[tokens]
                prev_tokens = np.where(
                    lengths > depth, self._unknown, table[positions - lengths]
                )
                incompatible = np.flatnonzero(self._fits.many(prev_tokens, tokens) == 0)
                positions = positions[incompatible]
                tokens = self._shorter_match[tokens[incompatible]]
        while len(stops):
            ends_token[stops - 1] = True
            stops = stops - self._lengths[table[stops - 1]]
            starts, stops = starts[stops > starts], stops[stops > starts]
