"""Extract classifier terms: whole words, and stems such as ``insu*`` that are shared by the forms of a word.

Stems are fixed-length prefixes, so they are language-agnostic. They are derived from the vocabulary with Spark for
training, and from a batch's distinct words with Arrow for scoring.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, concat, lit, substring, when
from xxhash import xxh3_64_intdigest

from benefitmart.llm import arrays

STEM_LENGTHS = (4, 6, 8)

# Words contain no punctuation, so they cannot collide with a stem or a digest.
_STEM_MARK = "*"
_DIGEST_FORMAT = b"#%x"
_MAX_TERM_BYTES = 64


def distinct_words(texts: Sequence[str]) -> pa.ListArray:
    """Return each text's distinct lowercase words. Very long words are replaced by a digest to bound term size."""

    def tokenize(text: str) -> list[bytes]:
        words = dict.fromkeys(arrays.normalize_text(text).split())
        return [
            (
                word
                if len(word) <= _MAX_TERM_BYTES
                else _DIGEST_FORMAT % xxh3_64_intdigest(word)
            )
            for word in words
        ]

    return pa.array([*map(tokenize, texts)], pa.list_(pa.binary())).cast(
        pa.list_(pa.string())
    )


def extract_stems(word: Column) -> Column:
    """Return one stem for each of ``STEM_LENGTHS`` that does not exceed the word's length."""
    stems = (
        when(F.length(word) >= n, concat(substring(word, 1, n), lit(_STEM_MARK)))
        for n in STEM_LENGTHS
    )
    return array_compact(array(*stems))


def match_terms(words: pa.ListArray, terms: pa.Array) -> arrays.ValuesAndCounts:
    """Return the indices in ``terms`` of each text's words and their stems, and the match count per text."""
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    n_chars = pc.utf8_length(encoded.dictionary)
    candidates = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, _MAX_TERM_BYTES, _STEM_MARK)
        candidates.append(pc.if_else(pc.greater_equal(n_chars, length), stems, None))
    candidate_ids = (
        pc.index_in(pa.concat_arrays(candidates), terms).fill_null(-1).to_numpy()
    )
    term_ids = candidate_ids.reshape(len(candidates), len(vocabulary)).T[
        encoded.indices.to_numpy()
    ]
    return term_ids[term_ids >= 0], arrays.run_sums(
        (term_ids >= 0).sum(axis=1), pc.list_value_length(words).to_numpy()
    )
