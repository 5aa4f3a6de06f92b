"""A minimal perfect hash function that maps n known keys to slots 0 to n - 1 using about 3 bits per key.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed into the next,
smaller array. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, splitmix64

BITS_PER_UNPLACED_KEY = 2


class PerfectHash(NamedTuple):
    """The bit arrays of all levels packed into 64-bit ``words``, and the number of words in each level."""

    words: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for one or more distinct 128-bit keys, each a row of two 64-bit integers."""
        levels = []
        while len(keys):
            n_words = -(-BITS_PER_UNPLACED_KEY * len(keys) // 64)
            bit_idx = _bit_position(keys, len(levels), n_words)
            is_singleton = np.bincount(bit_idx, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<i8"))
            keys = keys[~is_singleton[bit_idx]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or collide with a known key's slot."""
        words = self.words.view(np.uint64)
        rank_offsets = lengths_to_offsets(np.bitwise_count(words))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (level_offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words)
        ):
            bit_idx = _bit_position(keys[unresolved], level, int(n_words))
            word_idx = level_offset + bit_idx // 64
            mask = np.uint64(1) << (bit_idx % 64).astype(np.uint64)
            found = (words[word_idx] & mask) != 0
            slots[unresolved[found]] = (
                rank_offsets[word_idx] + np.bitwise_count(words[word_idx] & (mask - 1))
            )[found]
            unresolved = unresolved[~found]
        return slots


def _bit_position(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    high, low = keys.view(np.uint64).T
    return (splitmix64(splitmix64(high + level) ^ low) % (64 * n_words)).astype(
        np.int64
    )
