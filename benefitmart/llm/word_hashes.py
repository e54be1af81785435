"""Vectorized word hashing over a batch of texts, eight bytes at a time, without allocating an object per word."""

import string
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from benefitmart.llm.arrays import (
    GOLDEN_GAMMA,
    ValuesAndCounts,
    lengths,
    offsets,
    mix64,
)

_CHUNK_BYTES = 8
# Longer words are rare and are hashed individually, which bounds the number of vectorized passes per batch.
_SHORT_WORD_BYTES = 4 * _CHUNK_BYTES
_IS_SPACE = bytes(chr(code) in string.whitespace for code in range(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)


def hash_split_words(texts: Sequence[bytes]) -> ValuesAndCounts:
    """Split texts on ASCII whitespace and return the 64-bit word hashes and the word count of each text."""
    buffer = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
    is_space = np.frombuffer(buffer.translate(_IS_SPACE), bool)
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    word_lengths = ends - starts
    chunk_view = np.ndarray(len(buffer) - _CHUNK_BYTES + 1, "<u8", buffer, strides=(1,))

    hashes = word_lengths.astype(np.uint64) * GOLDEN_GAMMA
    for offset in range(0, _SHORT_WORD_BYTES, _CHUNK_BYTES):
        active = np.flatnonzero(word_lengths > offset)
        chunks = (
            chunk_view[starts[active] + offset]
            & _LOW_BYTE_MASKS[np.minimum(word_lengths[active] - offset, _CHUNK_BYTES)]
        )
        hashes[active] = mix64(hashes[active] ^ chunks)
    for index in np.flatnonzero(word_lengths > _SHORT_WORD_BYTES):
        hashes[index] = xxh3_64_intdigest(buffer[starts[index] : ends[index]])
    return hashes, np.diff(np.searchsorted(starts, offsets(lengths(texts) + 1)))
