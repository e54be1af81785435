"""Word, symbol and repetition counts that need no vocabulary."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col

from benefitmart.llm.arrays import GOLDEN_GAMMA, run_ids, concat_ranges, run_sums, mix64

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_SYMBOLS = b"#*$%&|<>"


def count_symbols(text: bytes) -> int:
    """Count characters that are typical of markup, tables and decoration."""
    return len(text) - len(text.translate(None, _SYMBOLS))


def count_duplicate_lines(text: bytes) -> int:
    """Count non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def count_repeated_words(word_ids: np.ndarray, sizes: np.ndarray) -> Sequence[int]:
    """Count the words covered by repeated n-grams within each text. Identical words must have the same id."""
    starts = np.flatnonzero(
        concat_ranges(0, sizes) + WINDOW_WORDS <= np.repeat(sizes, sizes)
    )
    ngram_hashes = run_ids(sizes)[starts].view(np.uint64)
    for offset in range(WINDOW_WORDS):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_GAMMA
            + word_ids[starts + offset].astype(np.uint64)
            + 1
        )
    repeated_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    covered = np.zeros(len(word_ids), bool)
    covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return run_sums(covered, sizes)


def fails_base_rules() -> Column:
    """Check from its counts whether a text is too short or too repetitive for other metrics to be meaningful."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
