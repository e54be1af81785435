"""I-Match fingerprints (Chowdhury et al., 2002) with lexicon randomisation (Kolcz et al., 2004).

The lexicon holds the terms that are neither common nor rare in the corpus. A text's digest is a hash of its sorted
distinct lexicon terms, so it ignores word order, repetition, stop words and typos. Changing a single lexicon term
would change that digest, so additional digests are computed from random subsets of the lexicon. The sampling fraction
is repeatedly halved: digests of dense subsets tolerate small edits, and some sparse ones still match after large edits.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)
from xxhash import xxh3_64_hexdigest

from benefitmart.llm import arrays
from benefitmart.llm.batches import as_bytes, as_strings
from benefitmart.llm.key_tables import KeyTable, BlockParts, lookup_keys, count_keys

MAX_LEXICON_BROADCAST_BYTES = 128 << 20
# The sampling fraction of each subset: the full lexicon, then three subsets for each of 1/2 to 1/2^30. No string can
# hold more than 2^30 terms, so every text has subsets that contain only one or two of its terms.
SUBSET_FRACTIONS = (
    1.0,
    *(0.5**exponent for exponent in range(1, 31) for _ in range(3)),
)

_DIGEST_SEPARATOR = "-"
# Subsets below _SPARSE_FRACTION are sampled from a shared random pool, to avoid scanning all terms for each one.
_SPARSE_FRACTION = 1 / 256
_POOL_FRACTION = 1 / 16


@dataclass(frozen=True)
class Lexicon:
    """An I-Match lexicon. Each block of ``table`` holds the sorted hashes of its terms."""

    table: KeyTable
    size: int


def build_lexicon(
    docs: DataFrame, band: tuple[float, float] = (0.2, 0.8), text: str = "text"
) -> Lexicon:
    """Build a lexicon of terms whose normalised inverse document frequency, ln(N / df) / ln(N), is within ``band``.

    Terms are lowercase words without punctuation. Every row counts as a document, including duplicates and nulls.
    """
    if not 0 <= band[0] <= band[1] <= 1:
        raise ValueError("The band must lie between 0 and 1")
    texts_df = docs.select(col(text).alias("text"))
    n_docs, n_bytes = texts_df.agg(count("*"), F.sum(octet_length("text"))).first()
    max_doc_freq = math.floor(n_docs ** (1 - band[0]) + 1e-9)
    min_doc_freq = math.ceil(n_docs ** (1 - band[1]) - 1e-9)

    def filter_by_doc_freq(terms: np.ndarray, doc_freqs: np.ndarray):
        selected_terms = terms[
            (doc_freqs >= min_doc_freq) & (doc_freqs <= max_doc_freq)
        ]
        return [selected_terms], [len(selected_terms)]

    filtered_table = count_keys(
        texts_df,
        lambda column: arrays.hash_distinct_terms(as_strings(column))[0],
        filter_by_doc_freq,
        n_bytes or 0,
    )
    [n_terms] = filtered_table.totals(1)
    # The lexicon is far smaller than the corpus, so compact its many small blocks into a few.
    table = count_keys(
        filtered_table.blocks.select(col("parts")[0]),
        lambda column: np.frombuffer(b"".join(as_bytes(column)), np.uint64),
        lambda terms, _: ([terms], []),
        8 * n_terms,
    )
    return Lexicon(table, n_terms)


def fingerprint_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    columns: Mapping[str, str] | None = None,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
    seed: int = 0,
    max_broadcast_bytes: int = MAX_LEXICON_BROADCAST_BYTES,
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one column per output-to-input name pair in ``columns``.

    A fingerprint is one digest for each of ``fractions``, joined by hyphens; a digest is empty if the text has no
    terms in that subset. A text with fewer than ``min_terms`` lexicon terms uses all its terms, since unrelated short
    texts would otherwise collide. A null or wordless text has only empty digests. Equal texts have equal fingerprints.
    """
    columns = columns or {"fingerprint": "text"}
    batch_factory = partial(_FingerprintBatch, tuple(fractions), min_terms, seed)
    added_schema = ", ".join(f"`{name}` string" for name in columns)
    return lookup_keys(
        docs,
        list(columns.values()),
        lexicon.table,
        batch_factory,
        _contains,
        added_schema,
        max_broadcast_bytes,
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching digests, ignoring subsets where both are empty, or 1 if all are empty."""
    matches = zip_with(
        split(left, _DIGEST_SEPARATOR),
        split(right, _DIGEST_SEPARATOR),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    initial_counts = struct(lit(0).alias("equal"), lit(0).alias("used"))
    return aggregate(
        array_compact(matches),
        initial_counts,
        lambda acc, is_match: struct(
            (acc["equal"] + is_match.cast("int")).alias("equal"),
            (acc["used"] + 1).alias("used"),
        ),
        lambda acc: coalesce(try_divide(acc["equal"], acc["used"]), lit(1.0)),
    )


class _FingerprintBatch:
    def __init__(
        self,
        fractions: tuple[float, ...],
        min_terms: int,
        seed: int,
        *columns: pa.Array,
    ):
        self.shares = fractions
        self.min_terms = min_terms
        self.seed = seed
        self.n_columns = len(columns)
        text_to_id = {}
        texts = (text for column in columns for text in as_strings(column))
        self.text_numbers = [
            text_to_id.setdefault(text, len(text_to_id)) for text in texts
        ]
        self.terms, self.sizes = arrays.hash_distinct_terms(list(text_to_id))
        sorted_terms = np.sort(self.terms)
        self.keys = sorted_terms[arrays.run_starts(sorted_terms)]

    def conclude(self, answers: np.ndarray) -> list[np.ndarray]:
        is_selected = pd.Index(self.terms).isin(self.keys[answers > 0])
        is_selected |= np.repeat(
            arrays.run_sums(is_selected, self.sizes) < self.min_terms, self.sizes
        )
        terms = self.terms[is_selected]
        term_counts = arrays.run_sums(is_selected, self.sizes)
        digests = [
            _compute_digests(*subset) for subset in self._subsets(terms, term_counts)
        ]
        fingerprints = np.array([*map(_DIGEST_SEPARATOR.join, zip(*digests))], object)
        return np.split(fingerprints[self.text_numbers], self.n_columns)

    def _subsets(
        self, terms: np.ndarray, term_counts: np.ndarray
    ) -> Iterator[arrays.ValuesAndCounts]:
        pool = self._draw(terms, term_counts, -1, _POOL_FRACTION)
        for subset_id, fraction in enumerate(self.shares):
            if fraction < _SPARSE_FRACTION:
                yield self._draw(*pool, subset_id, fraction / _POOL_FRACTION)
            else:
                yield self._draw(terms, term_counts, subset_id, fraction)

    def _draw(
        self,
        terms: np.ndarray,
        term_counts: np.ndarray,
        subset_id: int,
        fraction: float,
    ) -> arrays.ValuesAndCounts:
        salt = arrays.mix64(
            self.seed * arrays.GOLDEN_GAMMA + subset_id & arrays.UINT64_MASK
        )
        in_subset = arrays.mix64(terms ^ salt) <= min(
            int(fraction * 2**64), arrays.UINT64_MASK
        )
        return terms[in_subset], arrays.run_sums(in_subset, term_counts)


def _compute_digests(terms: np.ndarray, term_counts: np.ndarray) -> list[str]:
    if not len(terms):
        return [""] * len(term_counts)
    buffer = terms.astype("<u8").tobytes()
    offsets = 8 * arrays.offsets(term_counts)
    return [
        xxh3_64_hexdigest(buffer[start:end]) if start < end else ""
        for start, end in pairwise(offsets.tolist())
    ]


def _contains(parts: BlockParts | None, terms: np.ndarray) -> np.ndarray:
    lexicon = np.frombuffer(parts[0] if parts else b"", np.uint64)
    if not len(lexicon):
        return np.zeros(len(terms), bool)
    return lexicon.take(np.searchsorted(lexicon, terms), mode="clip") == terms
