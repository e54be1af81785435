"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

A count c is quantised to level 1 + floor(log2 c), and the events (key, 1) to (key, level) are inserted into a standard
Bloom filter. Probing successive levels until the first miss never underestimates the level, and overestimates it by
d with probability 2^(-d * n_hashes). Most n-grams occur once and therefore need only one event.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from benefitmart.llm.arrays import UINT64_MASK, GOLDEN_GAMMA, mix64

_MIN_BITS = 1024
_MAX_LEVEL = 63
_EVENT_BATCH_SIZE = 512


def quantise(counts: np.ndarray) -> np.ndarray:
    """Quantise each count to its log-frequency level. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.where(levels > 0, (3 * np.exp2(levels - 1.0) - 1) / 2, 0.0)


def build_filter(keys: np.ndarray, levels: np.ndarray, n_hashes: int) -> np.ndarray:
    """Build a bit-packed filter for the given keys and levels, sized for a 50% fill ratio."""
    n_bits = 8 * math.ceil(
        max(_MIN_BITS, int(levels.sum()) * n_hashes / math.log(2)) / 8
    )
    bits = np.zeros(n_bits, bool)
    for events in _events_by_level(keys, levels):
        for hash_idx in range(n_hashes):
            bits[_bit_position(events, hash_idx, n_bits)] = True
    return np.packbits(bits, bitorder="little")


def probe(bits: np.ndarray, keys: np.ndarray, n_hashes: int) -> np.ndarray:
    """Look up the estimated level of each key in the filter."""
    levels = np.zeros(len(keys), np.int64)
    active_idx, level = np.arange(len(keys)), 0
    hash_idx = np.arange(n_hashes, dtype=np.uint64)[:, None, None]
    while len(active_idx) and level < _MAX_LEVEL:
        # NumPy call overhead dominates when few keys remain, so probe several levels per iteration.
        n_levels = min(_EVENT_BATCH_SIZE // len(active_idx) + 1, _MAX_LEVEL - level)
        events = _hash_events(
            keys[active_idx],
            np.arange(level + 1, level + n_levels + 1, dtype=np.uint64)[:, None],
        )
        positions = _bit_position(events, hash_idx, 8 * len(bits))
        is_hit = (
            bits.take(positions >> 3) >> (positions.astype(np.uint8) & 7) & 1
        ).all(axis=0)
        consecutive_hits = np.logical_and.accumulate(is_hit) if n_levels > 1 else is_hit
        levels[active_idx] += consecutive_hits.sum(axis=0)
        active_idx = active_idx[consecutive_hits[-1]]
        level = level + n_levels
    return levels


def _events_by_level(keys: np.ndarray, levels: np.ndarray) -> Iterator[np.ndarray]:
    for level in count(1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        if not len(keys):
            return
        yield _hash_events(keys, level)


def _hash_events(keys: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    return mix64(keys + (level * GOLDEN_GAMMA & UINT64_MASK))


def _bit_position(
    events: np.ndarray, hash_idx: int | np.ndarray, n_bits: int
) -> np.ndarray:
    """Compute bit positions by double hashing each event's 32-bit halves, with division-free range reduction."""
    return (((events + hash_idx * (events << 32)) >> 32) * n_bits >> 32).view(np.int64)
