"""Compare the Bloom filter language model with a reference built from exact n-gram counts."""

import math
from collections import Counter

import numpy as np
import pytest

from benefitmart.llm import bloom, key_tables, queries
from benefitmart.llm.lm_scoring import score_texts, train_language_model
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TRAINING_TEXTS = [*(generate_text(seed) for seed in range(30)), *EDGE_CASE_TEXTS]
TEXTS_TO_SCORE = [
    *TRAINING_TEXTS[25:],
    generate_text(99),
    generate_text(1, language="de"),
    "THE the The",
]
SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def tokens_of(text):
    return [None, *(text or "").encode().lower().split(), None]


def reference_scores(text, counts, order):
    def quantised_count(ngram):
        return (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2 if counts[ngram] else 0
        )

    unigrams = [ngram for ngram in counts if len(ngram) == 1]
    exact_total, quantised_total = (
        sum(map(count_fn, unigrams)) + len(unigrams) + 1
        for count_fn in (counts.get, quantised_count)
    )
    tokens, score = tokens_of(text), 0
    for end in range(2, len(tokens) + 1):
        probability = (quantised_count((tokens[end - 1],)) + 1) / quantised_total
        for length in range(2, min(order, end) + 1):
            ngram = tuple(tokens[end - length : end])
            prior = 16 * max(quantised_count(ngram[:-1]), 1) ** 0.75
            probability = (quantised_count(ngram) + prior * probability) / (
                quantised_count(ngram[:-1]) + prior
            )
        score += math.log10(probability)
    token_counts = [counts[token,] for token in tokens[1:]]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((n + 1) / exact_total) for n in token_counts),
        score,
    )


@pytest.mark.parametrize(
    ("order", "max_broadcast_bytes"), [(1, 1 << 30), (2, 1 << 30), (3, 1 << 30), (3, 0)]
)
def test_scores_match_exact_count_reference(
    spark, monkeypatch, order, max_broadcast_bytes
):
    monkeypatch.setattr(key_tables, "_INPUT_BYTES_PER_BLOCK", 20_000)
    counts = Counter(
        tuple(tokens[end - length : end])
        for tokens in map(tokens_of, TRAINING_TEXTS)
        for end in range(2, len(tokens) + 1)
        for length in range(1, min(order, end) + 1)
    )
    model = train_language_model(documents(spark, TRAINING_TEXTS), order, n_hashes=30)
    scored = score_texts(
        documents(spark, TEXTS_TO_SCORE), model, max_broadcast_bytes=max_broadcast_bytes
    )
    assert model.table.n_blocks > 10
    assert collect_by_id(scored, *SCORE_COLUMNS) == [
        pytest.approx(reference_scores(text, counts, order), rel=1e-3)
        for text in TEXTS_TO_SCORE
    ]


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 200_000, np.uint64)
    levels = np.concatenate(
        [bloom.quantise(rng.zipf(1.7, 100_000)), np.zeros(100_000, int)]
    )
    bloom_filter = bloom.build_filter(keys, levels, 7)
    estimated_levels = bloom.probe(bloom_filter, keys, 7)
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() == pytest.approx(2**-7, rel=0.25)
    assert 8 * len(bloom_filter) < 10.2 * levels.sum()


def test_empty_training_set_yields_no_known_tokens_and_zero_scores(spark):
    scored = score_texts(
        documents(spark, [None, "a b"]), train_language_model(documents(spark, []))
    )
    assert collect_by_id(scored, *SCORE_COLUMNS) == [(1, 0, 0, 0), (3, 0, 0, 0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, datasets):
    scores = queries.language_model_scores(spark, datasets["sf0.01"]).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() < 0
    assert (training.n_known == training.n_tokens).all()
    assert set(scores.train_tokens) == {training.n_tokens.sum()}
