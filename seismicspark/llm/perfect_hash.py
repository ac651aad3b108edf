"""Minimal perfect hashing with about three bits per key (BBHash; Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes its keys into a bitmap with two bits per key. Keys without a collision set their bit, and colliding
keys move on to the next, smaller level. A key's slot is the rank of its bit (the number of set bits before it). A
lookup probes 1.6 levels on average.
"""

from __future__ import annotations

import numpy as np

from seismicspark.llm.tasks import mix_bits

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps n keys to unique slots from 0 to n - 1. Each key is a row of two unsigned 64-bit hashes."""

    def __init__(self, level_word_counts: np.ndarray, words: np.ndarray) -> None:
        self._level_words = level_word_counts
        self._words = words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must differ.")
            word_count = -(-len(keys) * _BITS_PER_KEY // 64)
            positions = _compute_bit_positions(keys, len(levels), word_count)
            has_single_key = np.bincount(positions, minlength=64 * word_count) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) // 8 for level in levels], "<u8"),
            np.frombuffer(b"".join(levels), "<u8"),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, word_count in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word_index, bit_index = np.divmod(
                _compute_bit_positions(keys[pending], level, word_count)
                + 64 * word_offset,
                64,
            )
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = self._words[word_index] & bit_mask != 0
            ranks = self._set_before[word_index] + np.bitwise_count(
                self._words[word_index] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + word_count
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the level count, the length of each level, then the bitmaps."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))


def _compute_bit_positions(keys: np.ndarray, level: int, word_count: int) -> np.ndarray:
    return (
        mix_bits(keys[:, 0] + keys[:, 1] * np.uint64(level))
        % np.uint64(64 * word_count)
    ).astype(np.int64)
