"""Vectorised word splitting and 64-bit hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A batch of texts split on ASCII whitespace. The words of text `i` have indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._joined = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self._joined, np.uint8)
        is_space = (self.data == 32) | (self.data - np.uint8(9) <= 4)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word, ignoring ASCII case."""
        lowercased = self._joined.lower()
        uint64_view = np.ndarray(len(lowercased) - 7, "<u8", lowercased, strides=(1,))
        sums = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        sums += self.lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_indices = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_indices] - 1) // 8
        first_blocks = np.cumsum(n_blocks) - n_blocks
        word_indices = np.repeat(long_indices, n_blocks)
        offsets = 8 * (
            np.arange(len(word_indices)) - np.repeat(first_blocks, n_blocks) + 1
        )
        blocks = uint64_view[self.starts[word_indices] + offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        sums[long_indices] += np.add.reduceat(
            combine_hashes(offsets.view(np.uint64), blocks), first_blocks
        )
        return mix64(sums)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def ngram_hashes(hashes: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the hashes of all complete n-grams, as one array for each n from 1 to `order`."""
    ngrams = [hashes]
    for n in range(1, order):
        ngrams.append(combine_hashes(ngrams[-1][:-1], hashes[n:]))
    return ngrams


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like `np.unique`, which builds a hash table and is several times slower on these arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
