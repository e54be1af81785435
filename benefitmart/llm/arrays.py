"""NumPy helpers for ragged arrays within a batch, such as words per text or nodes per tree."""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import regex
from xxhash import xxh3_64_intdigest

# An odd constant with well-distributed bits, used to combine hashes: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
UINT64_MASK = (1 << 64) - 1

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The Latin-1, general and CJK punctuation blocks.
_OTHER_PUNCTUATION = re.compile(
    r"[\xa0-\xbf\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}\N{IDEOGRAPHIC SPACE}-\N{IDEOGRAPHIC HALF FILL SPACE}]"
)
_MAX_BUFFERED_ENTRIES = 750_000

ValuesAndCounts = tuple[np.ndarray, np.ndarray]


def mix64(values):
    """Apply the SplitMix64 finaliser to a uint64 array or Python int, so every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    values = (values ^ values >> 27) * 0x94D049BB133111EB & UINT64_MASK
    return values ^ values >> 31


def lengths(items: Sequence) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    run_offsets = offsets(sizes)
    return np.repeat(starts - run_offsets[:-1], sizes) + np.arange(run_offsets[-1])


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of values. Empty runs sum to zero."""
    sums = np.zeros(len(sizes), np.result_type(values, np.int64))
    sums[sizes > 0] = np.add.reduceat(
        values, offsets(sizes)[:-1][sizes > 0], dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def merge_counts(partial_counts: Sequence[ValuesAndCounts]) -> ValuesAndCounts:
    """Merge (keys, counts) pairs into sorted distinct keys with their totals."""
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def preaggregate_counts(
    partial_counts: Iterable[ValuesAndCounts],
) -> Iterator[ValuesAndCounts]:
    """Combine counts map-side before the shuffle, flushing the buffer when full to bound memory usage."""
    buffer, n_buffered = [], 0
    for keys, counts in partial_counts:
        buffer.append((keys, counts))
        n_buffered += len(keys)
        if n_buffered >= _MAX_BUFFERED_ENTRIES:
            yield merge_counts(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield merge_counts(buffer)


def hash_words(words: Sequence[Sequence[bytes]]) -> ValuesAndCounts:
    """Return a flat array of 64-bit word hashes and the word count per text."""
    sizes = lengths(words)
    return (
        np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum()
        ),
        sizes,
    )


def normalize_text(text: str) -> bytes:
    """Lowercase the text, replace punctuation with spaces and encode it as UTF-8."""
    return (
        _OTHER_PUNCTUATION.sub(" ", text.lower()).encode().translate(_ASCII_PUNCTUATION)
    )


def hash_distinct_terms(texts: Sequence[str]) -> ValuesAndCounts:
    """Return the hashes of each text's distinct lowercase terms, sorted within each text, and the count per text."""
    term_hashes, sizes = hash_words(
        [set(normalize_text(text).split()) for text in texts]
    )
    for doc_term_hashes in np.split(term_hashes, offsets(sizes)[1:-1]):
        doc_term_hashes.sort()
    return term_hashes, sizes


def to_code_points(text: str) -> np.ndarray:
    """Convert text to a read-only int32 array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def from_code_points(code_points: np.ndarray) -> str:
    """Convert Unicode code points to text. Inverse of :func:`to_code_points`."""
    return code_points.astype("<i4").tobytes().decode("utf-32-le")


def build_char_class_table(patterns: Sequence[str]) -> np.ndarray:
    """Map each code point to the 1-based index of the last single-character pattern it matches, or 0 if none."""
    table = np.zeros(0x110000, np.uint8)
    # All letters are in the first four Unicode planes.
    characters = "".join(map(chr, range(0x40000)))
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"(?:{pattern})+", characters):
            table[match.start() : match.end()] = class_id
    return table
