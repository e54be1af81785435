"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by an end token that also serves as the start
token. All training n-grams are counted, without pruning. N-grams are keyed by 64-bit hashes, and the filter uses
about 1.44 * ``n_hashes`` bits for each n-gram that occurs once.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from benefitmart.llm import bloom
from benefitmart.llm.arrays import GOLDEN_GAMMA, offsets, concat_ranges, run_sums, mix64
from benefitmart.llm.batches import as_bytes
from benefitmart.llm.frames import estimate_table_bytes
from benefitmart.llm.key_tables import KeyTable, BlockParts, lookup_keys, count_keys
from benefitmart.llm.word_hashes import hash_split_words

MAX_MODEL_BROADCAST_BYTES = 256 << 20

# Any constant works here, since a collision with a word hash is unlikely.
_END_TOKEN_HASH = GOLDEN_GAMMA
# By Heaps' law, the number of distinct words following a context grows roughly as its count raised to this power.
_NOVELTY_EXPONENT = 0.75


@dataclass(frozen=True)
class UnigramStats:
    """Training token statistics: total count, distinct count and sum of quantised counts."""

    tokens: int
    types: int
    quantised_tokens: float


@dataclass(frozen=True)
class BloomLanguageModel:
    """An n-gram model. Each ``table`` block holds a Bloom filter and exact unigram counts for the base score."""

    table: KeyTable
    unigrams: UnigramStats
    order: int
    n_hashes: int


def train_language_model(
    docs: DataFrame, order: int = 2, n_hashes: int = 7, text: str = "text"
) -> BloomLanguageModel:
    """Train on all n-grams of up to ``order`` tokens. Null texts count as empty, and rows are not deduplicated."""
    if order < 1 or n_hashes < 1:
        raise ValueError("The order and the number of hashes must be at least 1")

    def build_block(keys: np.ndarray, counts: np.ndarray):
        levels = bloom.quantise(counts)
        is_unigram = _is_unigram(keys)
        totals = (
            counts[is_unigram].sum(),
            is_unigram.sum(),
            int(2 * bloom.expected_count(levels[is_unigram]).sum()),
        )
        return (
            bloom.build_filter(keys, levels, n_hashes),
            keys[is_unigram],
            counts[is_unigram],
        ), totals

    texts_df = docs.select(text)
    table = count_keys(
        texts_df,
        lambda column: _NGrams(column, order).all_keys(),
        build_block,
        estimate_table_bytes(texts_df),
    )
    n_tokens, vocab_size, doubled_quantised_total = table.totals(3)
    return BloomLanguageModel(
        table,
        UnigramStats(n_tokens, vocab_size, doubled_quantised_total / 2),
        order,
        n_hashes,
    )


def score_texts(
    docs: DataFrame,
    model: BloomLanguageModel,
    prior_weight: float = 16.0,
    text: str = "text",
    max_broadcast_bytes: int = MAX_MODEL_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability using only the filter's counts. Each order is smoothed towards the next
    lower one as in Witten-Bell: P(w|h) = (c(hw) + a P(w|h')) / (c(h) + a), where a = ``prior_weight`` * c(h)^0.75
    estimates the number of distinct words seen after h. Unigrams use add-one smoothing. Each n-gram count is capped
    at the counts of its prefix and suffix, which removes many of the filter's false positives. ``base_score`` uses
    add-one smoothing of the exact unigram counts, and ``n_known`` is the number of in-vocabulary tokens.

    A null or empty text is scored as a single end token. A model trained on no texts returns 0 for both scores. The
    model is broadcast if it is under ``max_broadcast_bytes``; otherwise the lookup keys are shuffled to its blocks,
    with the same results.
    """
    if prior_weight <= 0:
        raise ValueError("The prior weight must be positive")
    make_batch = partial(
        _ScoringBatch,
        order=model.order,
        unigrams=model.unigrams,
        prior_weight=prior_weight,
    )
    added_schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return lookup_keys(
        docs,
        [text],
        model.table,
        make_batch,
        partial(_lookup_counts, model.n_hashes),
        added_schema,
        max_broadcast_bytes,
    )


class _NGrams:
    """Hash keys of the n-grams ending at each token, by order, with masks excluding those that cross text boundaries.

    The lowest bit of a key is 1 for unigrams and 0 for higher-order n-grams.
    """

    def __init__(self, texts: pa.Array, order: int):
        word_hashes, n_words = hash_split_words(
            [text.lower() for text in as_bytes(texts)]
        )
        token_hashes = np.insert(word_hashes, offsets(n_words)[1:], _END_TOKEN_HASH)
        self.sizes = n_words + 1
        positions = concat_ranges(0, self.sizes)
        self.within = [positions >= length - 2 for length in range(1, order + 1)]
        self.by_order = [token_hashes | 1]
        for _ in range(order - 1):
            self.by_order.append(
                mix64(np.roll(self.by_order[-1], 1) * GOLDEN_GAMMA + token_hashes) << 1
            )

    def all_keys(self) -> np.ndarray:
        return np.concatenate(
            [keys[in_bounds] for keys, in_bounds in zip(self.by_order, self.within)]
        )


class _ScoringBatch:
    def __init__(
        self, texts: pa.Array, order: int, unigrams: UnigramStats, prior_weight: float
    ):
        self.grams = _NGrams(texts, order)
        self.unigrams = unigrams
        self.prior_weight = prior_weight
        self.keys, self.key_numbers = np.unique(
            np.stack(self.grams.by_order), return_inverse=True
        )

    def conclude(self, lookup_results: np.ndarray) -> list[np.ndarray]:
        levels, exact_counts = lookup_results.reshape(-1, 2).T
        unigram_counts = exact_counts[self.key_numbers[0]]
        sizes = self.grams.sizes
        base_log_probs = np.log10(
            (unigram_counts + 1) / (self.unigrams.tokens + self.unigrams.types + 1)
        )
        score = run_sums(
            np.log10(
                self._probabilities(bloom.expected_count(levels)[self.key_numbers])
            ),
            sizes,
        )
        return [
            sizes,
            run_sums(unigram_counts > 0, sizes),
            run_sums(base_log_probs, sizes),
            score,
            10 ** (-score / sizes),
        ]

    def _probabilities(self, counts: np.ndarray) -> np.ndarray:
        ngram_counts = counts[0]
        probability = np.minimum(
            (ngram_counts + 1)
            / (self.unigrams.quantised_tokens + self.unigrams.types + 1),
            1,
        )
        for raw_counts, in_bounds in zip(counts[1:], self.grams.within[1:]):
            context_counts = np.roll(ngram_counts, 1) * in_bounds
            ngram_counts = np.minimum(
                raw_counts, np.minimum(context_counts, ngram_counts)
            )
            pseudocounts = (
                self.prior_weight * np.maximum(context_counts, 1) ** _NOVELTY_EXPONENT
            )
            probability = (ngram_counts + pseudocounts * probability) / (
                context_counts + pseudocounts
            )
        return probability


def _lookup_counts(
    n_hashes: int, parts: BlockParts | None, keys: np.ndarray
) -> np.ndarray:
    """Return each key's Bloom filter level and, for unigrams, its exact count."""
    results = np.zeros((len(keys), 2), np.int64)
    if parts:
        filter_bits, unigram_keys, counts = map(
            np.frombuffer, parts, (np.uint8, np.uint64, np.int64)
        )
        results[:, 0] = bloom.probe(filter_bits, keys, n_hashes)
        if len(unigram_keys):
            indices = np.minimum(
                np.searchsorted(unigram_keys, keys), len(unigram_keys) - 1
            )
            results[:, 1] = counts[indices] * (unigram_keys[indices] == keys)
    return results


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 1
