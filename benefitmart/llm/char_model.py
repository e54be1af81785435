"""A word-internal character 5-gram language model, stored in a fixed-size hash table."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitmart.llm import arrays
from benefitmart.llm.batches import Batches, as_strings, map_batches

ORDER = 5
SYMBOL_BITS = 9
HISTORY_BITS = (ORDER - 1) * SYMBOL_BITS
# Any non-letter is a word boundary. The history of a word's first letter contains only this symbol.
BOUNDARY = 0

_CELL_BITS = 22
_PRIOR_COUNT = 20.0
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class CharacterModel:
    """Hashed n-gram and history counts for every order. The table is always 16 MB."""

    counts: np.ndarray

    def cost(self, ngrams: np.ndarray) -> np.ndarray:
        """Return -ln P(last symbol | history) for packed 5-grams, smoothing each order towards the next lower one."""
        probability = 1 / (1 << SYMBOL_BITS)
        capped_counts = np.inf
        for ngram_cells, history_cells in _hash_to_cells(ngrams):
            history_counts = self.counts[history_cells]
            # An n-gram cannot be more frequent than its prefix or suffix, so capping corrects most hash collisions.
            capped_counts = np.minimum(
                self.counts[ngram_cells], np.minimum(history_counts, capped_counts)
            )
            probability = (capped_counts + _PRIOR_COUNT * probability) / (
                history_counts + _PRIOR_COUNT
            )
        return -np.log(np.maximum(probability, 1e-30))


def train_character_model(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Train the model on the lowercased texts. A corpus with no letters gives a uniform distribution."""

    def count_ngrams(batches: Batches) -> Batches:
        texts = ("\n".join(as_strings(batch.column(0))) for batch in batches)
        for ngrams, counts in arrays.preaggregate_counts(
            np.unique(_extract_ngrams(joined), return_counts=True) for joined in texts
        ):
            cells, totals = arrays.merge_counts(
                [(cells, counts) for pair in _hash_to_cells(ngrams) for cells in pair]
            )
            yield pa.record_batch({"cell": cells.astype(np.int32), "n": totals})

    partial_counts_df = map_batches(
        docs.select(text), count_ngrams, "cell int, n long", _SLICE_BYTES
    )
    cell_counts = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros(1 << _CELL_BITS, np.float32)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return CharacterModel(counts)


@cache
def symbol_table() -> np.ndarray:
    """Map code points to symbols. Letters beyond Latin-1 wrap modulo 256, so they stay distinct within an alphabet."""
    code_points = np.arange(0x110000, dtype=np.int32)
    is_letter = arrays.build_char_class_table([r"[\p{L}\p{M}]"])
    return (
        np.where(code_points < 256, code_points, 256 + code_points % 256) * is_letter
    ).astype(np.int16)


def _extract_ngrams(text: str) -> np.ndarray:
    symbols = symbol_table()[arrays.to_code_points(f"{' ' * ORDER}{text.lower()} ")]
    ngrams = symbols[ORDER:].astype(np.int64)
    same_word = np.ones(len(ngrams), bool)
    for lag in range(1, ORDER):
        lagged = symbols[ORDER - lag : -lag]
        same_word &= lagged != BOUNDARY
        ngrams |= (lagged * same_word).astype(np.int64) << lag * SYMBOL_BITS
    return ngrams[ngrams != BOUNDARY]


def _hash_to_cells(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash table indices of the n-grams and their histories, from the lowest order to the highest."""

    def cell_index(packed: np.ndarray, tag: int) -> np.ndarray:
        return (
            (packed << 4 | tag).view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - _CELL_BITS
        ).view(np.int64)

    for order in range(1, ORDER + 1):
        suffix = ngrams & (1 << order * SYMBOL_BITS) - 1
        yield cell_index(suffix, 2 * order), cell_index(
            suffix >> SYMBOL_BITS, 2 * order + 1
        )
