"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantised to the level 1 + floor(log2 c), and stored as that many events: (key, 1), (key, 2) and so on.
A lookup probes them in order until one is absent. Levels are never underestimated, and each extra level requires
another false positive. All of a key's bits lie in one block, so the filter can be partitioned at any block boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from frayscan.llm.words import combine_hashes

BLOCK_BYTES = 64
MAX_LEVEL = 63

# Ten bits per event and five probes give a false positive rate of about 1%.
_BITS_PER_EVENT, _PROBES = 10, 5
_ADDRESS_BITS = (8 * BLOCK_BYTES - 1).bit_length()


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the geometric midpoint of each level's count range, or 0 for level 0."""
    return np.sqrt(np.exp2(levels - 1.0) * (np.exp2(levels + 0.0) - 1))


def required_blocks(levels: np.ndarray) -> int:
    return int(levels.sum()) * _BITS_PER_EVENT // (8 * BLOCK_BYTES) + 1


def insert(
    bits: np.ndarray, blocks: np.ndarray, keys: np.ndarray, levels: np.ndarray
) -> None:
    """Insert each key's events into its block, modifying the byte array `bits` in place."""
    active_indices = np.arange(len(keys))
    for level in range(1, levels.max(initial=0) + 1):
        active_indices = active_indices[levels[active_indices] >= level]
        for byte_offsets, masks in _probe_positions(
            blocks[active_indices], keys[active_indices], level
        ):
            np.bitwise_or.at(bits, byte_offsets, masks)


def read_levels(bits: np.ndarray, blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    levels = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    for level in count(1):
        if not len(active_indices) or level > MAX_LEVEL:
            return levels
        is_member = np.ones(len(active_indices), bool)
        for byte_offsets, masks in _probe_positions(
            blocks[active_indices], keys[active_indices], level
        ):
            is_member &= bits[byte_offsets] & masks != 0
        active_indices = active_indices[is_member]
        levels[active_indices] = level


def _probe_positions(
    blocks: np.ndarray, keys: np.ndarray, level: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte offsets and bit masks of each probe for the events (key, `level`)."""
    hashes = combine_hashes(keys, np.uint64(level)).view(np.int64)
    block_offsets = blocks * BLOCK_BYTES
    for probe in range(_PROBES):
        bit_offsets = (hashes >> probe * _ADDRESS_BITS).astype(np.uint16) % (
            8 * BLOCK_BYTES
        )
        yield block_offsets + (bit_offsets >> 3), np.uint8(1) << (
            bit_offsets & 7
        ).astype(np.uint8)
