"""Test fertility and repetition metrics against reference implementations, and band filtering on synthetic junk."""

import base64
import math
import random
import re
from collections import Counter

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from benefitmart.llm.fertility import (
    BYTE_RANKS,
    Band,
    apply_bands,
    compute_baselines,
    measure_texts,
)
from benefitmart.llm.piece_encoding import PIECE_MODEL, read_vocabulary_file
from benefitmart.workspace import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def reference_base_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def get_rejection_reasons(spark, texts, languages, **options):
    metrics_df = materialize(measure_texts(documents(spark, texts, lang=languages)))
    return collect_by_id(
        apply_bands(metrics_df, compute_baselines(metrics_df), **options),
        "rejected_for",
    )


def test_base_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        "a b c d e f A b c d e f",
        f"{generate_text(1, 40)} v w x y z v w x y z",
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_by_id(measure_texts(documents(spark, texts)), *columns) == [
        reference_base_counts(text or "") for text in texts
    ]


def test_fertility_matches_reference_tokenizers(spark):
    sp_tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary_file(None, PIECE_MODEL)
    )
    lines = map(bytes.split, read_vocabulary_file(None, BYTE_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    byte_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_expected_metrics(text):
        words = WORD.findall(text)
        n_chars = sum(map(len, words))
        ids = sp_tokenizer.encode(" ".join(words))
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        n_byte_tokens = len(byte_tokenizer.encode_ordinary(" " + " ".join(words)))
        return pytest.approx(
            (
                n_chars / len(ids),
                n_chars / n_byte_tokens,
                sum(map(sp_tokenizer.is_byte, ids)) / len(ids),
                entropy,
            )
        )

    texts = [
        generate_text(1),
        generate_text(2, language="fr"),
        "Привет,\n\nмир 12345 🧪 it's",
        "𐌰𐌱𐌲 ᚠᚢᚦ",
        "日本語の文章",
    ]
    metrics_df = materialize(measure_texts(documents(spark, texts)))
    columns = (
        "chars_per_token",
        "chars_per_byte_token",
        "byte_fallback_share",
        "token_entropy",
    )
    assert collect_by_id(metrics_df, *columns) == list(
        map(compute_expected_metrics, texts)
    )
    assert collect_by_id(metrics_df, "script") == [
        "Latin",
        "Latin",
        "Cyrillic",
        "Other",
        "Han",
    ]


def test_rejects_junk_using_per_language_bands(spark):
    rng = random.Random(0)
    clean = [
        (generate_text(seed, 150, language), language)
        for seed in range(200)
        for language in ("en", "de")
    ]
    junk = {
        " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(100)
        ): "fertility",
        " ".join(f"{word}ᚠ" for word in generate_text(1).split()): "byte_fallback",
        " ".join(
            "-".join(rng.choices(["people", "garden"], k=6)) for _ in range(100)
        ): "fertility",
        generate_text(7, 300, "de"): "fertility",
        "too short": "base_rules",
    }
    texts, languages = zip(*clean, *((text, "en") for text in junk))
    assert get_rejection_reasons(spark, texts, languages) == [None] * len(clean) + list(
        junk.values()
    )


def test_rare_language_falls_back_to_script_band_unless_overridden(spark):
    russian = "Это небольшой текст на русском языке, который написан только для проверки этого правила."
    rng = random.Random(0)
    low_entropy = " ".join(
        "".join(rng.choices(["water", "house"], k=5)) for _ in range(100)
    )
    assert get_rejection_reasons(spark, [russian, low_entropy], ["ru", None]) == [
        None,
        "entropy",
    ]
    assert get_rejection_reasons(
        spark, [russian], ["ru"], language_bands={"ru": Band(9, 10, 0, 10, 1)}
    ) == ["fertility"]


def littered(seed):
    # Generate synthetic text that is deliberately corrupted with symbol noise.
    return " ".join(
        word + ("###", "$$$", "", "")[index % 4]
        for index, word in enumerate(generate_text(seed, 150).split())
    )


@pytest.mark.parametrize(
    "hot",
    [
        [littered(0)] * 100,
        [littered(0)] * 1000,
        [f"{littered(0)} {generate_text(seed, 3)}" for seed in range(100)],
    ],
    ids=["a third are copies", "most are copies", "a third are near copies"],
)
def test_heavily_duplicated_junk_does_not_widen_band(spark, hot):
    clean = [generate_text(seed, 150) for seed in range(200)]
    junk = [*map(littered, range(1, 6)), *hot]
    reasons = get_rejection_reasons(spark, clean + junk, ["en"] * len(clean + junk))
    assert reasons == [None] * len(clean) + ["fertility"] * len(junk)
