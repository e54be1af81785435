"""Text quality filtering based on token fertility under public tokenisers.

Ordinary prose in a given language has a fairly stable number of tokens per character. Encoded data, mojibake
and gibberish need more tokens or trigger byte fallback; filler needs fewer or has very few distinct tokens. Each word
is encoded separately with a leading space, so layout has no effect and a batch encodes each distinct word once.
"""

import base64
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log2,
    percentile,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from benefitmart.llm import arrays, repetition
from benefitmart.llm.batches import add_arrow_columns, as_bytes, as_strings
from benefitmart.llm.frames import join_lookup, temp_column_name
from benefitmart.llm.merges import PieceVocabulary
from benefitmart.llm.piece_encoding import load_piece_vocabulary, read_vocabulary_file

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

# The byte-level BPE pre-tokenisation pattern, without the alternatives for whitespace runs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
_SLICE_BYTES = 4 << 20
_STEPS_PER_UNIT = 100
# Values more than this many median absolute deviations from the median are excluded from baselines as outliers.
_TYPICAL_DEVIATIONS = 3
# The entropy of n tokens is at most log2(n) bits, so it is normalised by that bound, with n capped at this value.
_ENTROPY_TOKENS = 256
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, chars_per_token double, chars_per_byte_token double, byte_fallback_share double, "
    "token_entropy double"
)


@dataclass(frozen=True)
class Band:
    """Acceptance thresholds. ``min_entropy_share`` is relative to the maximum entropy for a text's length."""

    min_chars_per_token: float
    max_chars_per_token: float
    min_chars_per_byte_token: float
    max_chars_per_byte_token: float
    max_fallback_share: float
    min_entropy_share: float = 0.5


# Permissive per-script defaults for languages with little data in the corpus. Small vocabularies encode rarer
# scripts as single characters or bytes, so high fertility and byte fallback are expected there.
SCRIPT_BANDS = {
    "Latin": Band(1.3, 7.0, 1.3, 7.0, 0.15),
    "Cyrillic": Band(1.2, 5.0, 1.1, 6.0, 0.15),
    **dict.fromkeys(
        ("Greek", "Arabic", "Hebrew", "Devanagari", "Bengali", "Thai"),
        Band(0.5, 4.0, 0.3, 5.0, 0.5),
    ),
    **dict.fromkeys(
        ("Han", "Hiragana", "Katakana", "Hangul"), Band(0.45, 3.0, 0.4, 3.0, 0.65)
    ),
    "Other": Band(0.25, 5.0, 0.25, 5.0, 1.0, 0.3),
    "None": Band(1.3, 7.0, 1.3, 7.0, 0.15),
}
_SCRIPTS = (
    "None",
    "Other",
    *(name for name in SCRIPT_BANDS if name not in ("None", "Other")),
)


def measure_texts(
    docs: DataFrame,
    model_path: str | Path | None = None,
    ranks_path: str | Path | None = None,
    text: str = "text",
) -> DataFrame:
    """Add basic counts and fertility metrics in one pass, without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``; ``base_failed`` flags texts whose counts fail the base rules. ``script`` is the dominant
    script. The SentencePiece model gives ``n_tokens``, ``chars_per_token``, ``byte_fallback_share`` and
    ``token_entropy`` in bits; the byte-level rank file gives ``chars_per_byte_token``. All numeric metrics are 0 for
    texts that are null or have no words. Exact duplicates have the same ``text_hash``.
    """
    vocabularies = load_piece_vocabulary(model_path), read_vocabulary_file(
        ranks_path, BYTE_RANKS
    )
    vocabularies_bc = docs.sparkSession.sparkContext.broadcast(vocabularies)
    metrics_df = add_arrow_columns(
        docs,
        [text],
        lambda texts: _measure_batch(texts, *vocabularies_bc.value),
        _METRICS_SCHEMA,
        _SLICE_BYTES,
    )
    return metrics_df.withColumns(
        {"base_failed": repetition.fails_base_rules(), "text_hash": xxhash64(text)}
    )


def compute_baselines(metrics_df: DataFrame, language: str = "lang") -> DataFrame:
    """Compute the count and metric quartiles of texts that pass the base rules, per language and script.

    Texts are deduplicated first. Outliers are then removed from each metric using the median absolute deviation,
    so a large minority of low-quality texts, such as near-duplicates, cannot determine a quartile.
    Quartiles have a resolution of 0.01. They are computed from histograms, whose size is independent of group size.
    """
    metrics = {
        "chars_per_token": col("chars_per_token"),
        "chars_per_byte_token": col("chars_per_byte_token"),
        "fallback_share": col("byte_fallback_share"),
        "entropy_share": _normalized_entropy(),
    }
    bins = array(*(F.round(value * _STEPS_PER_UNIT) for value in metrics.values()))
    valid_df = metrics_df.filter(~col("base_failed"))
    deduplicated_df = valid_df.select(
        _group_key(language).alias("group"), "text_hash", bins.alias("steps")
    ).distinct()
    histogram_df = (
        deduplicated_df.select("group", posexplode("steps"))
        .groupBy("group", "pos", "col")
        .count()
    )
    metric_window = Window.partitionBy("group", "pos")
    total_count = F.sum("count").over(metric_window)
    cumulative_count = F.sum("count").over(metric_window.orderBy("col"))

    def median(name: str) -> Column:
        return percentile(name, 0.5, col("count")).over(metric_window)

    inliers_df = (
        histogram_df.withColumns(
            {"texts": total_count, "deviation": F.abs(col("col") - median("col"))}
        )
        .withColumn("spread", median("deviation"))
        .filter(col("deviation") <= _TYPICAL_DEVIATIONS * col("spread"))
        .withColumns({"typical": total_count, "up_to": cumulative_count})
    )

    def quartile(metric_index: int, q: int) -> Column:
        reaches_quartile = (col("pos") == metric_index) & (
            4 * col("up_to") >= q * col("typical")
        )
        return F.min(when(reaches_quartile, col("col"))) / _STEPS_PER_UNIT

    quartiles = [
        array(*(quartile(index, q) for q in (1, 2, 3))).alias(name)
        for index, name in enumerate(metrics)
    ]
    return inliers_df.groupBy("group").agg(
        struct(F.max("texts").alias("texts"), *quartiles).alias("norm")
    )


def apply_bands(
    metrics_df: DataFrame,
    baselines_df: DataFrame,
    iqr_multiplier: float = 1.0,
    tolerance: float = 0.0,
    prior_count: float = 20.0,
    language_bands: Mapping[str, Band] | None = None,
    language: str = "lang",
) -> DataFrame:
    """Add a ``kept`` flag and a ``rejected_for`` column with the first failed rule, or null if all pass.

    The band for each language and script extends ``iqr_multiplier`` interquartile ranges beyond the quartiles in
    ``baselines_df``. It is widened by the relative ``tolerance``, and further for short texts, whose metrics are
    noisier. It is then averaged with the script's default band, weighted as ``prior_count`` texts, so rare languages
    rely mostly on that default. ``language_bands`` overrides both. A null language is treated as a separate language.
    """
    baseline_col = temp_column_name("norm")
    band_col = temp_column_name("band")
    df = join_lookup(metrics_df, baseline_col, _group_key(language), baselines_df)
    baseline = col(baseline_col)
    band = col(band_col)
    tolerance_factor = exp(tolerance + 1 / sqrt(greatest("n_words", lit(1))))

    def lower_bound(name: str) -> Column:
        return (
            baseline[name][0] - iqr_multiplier * (baseline[name][2] - baseline[name][0])
        ) / tolerance_factor

    def upper_bound(name: str) -> Column:
        return (
            baseline[name][2] + iqr_multiplier * (baseline[name][2] - baseline[name][0])
        ) * tolerance_factor

    learned_band = Band(
        lower_bound("chars_per_token"),
        upper_bound("chars_per_token") * tolerance_factor,
        lower_bound("chars_per_byte_token"),
        upper_bound("chars_per_byte_token") * tolerance_factor,
        upper_bound("fallback_share") + tolerance_factor - 1,
        lower_bound("entropy_share"),
    )
    script_band = _lookup_band(col("script"), SCRIPT_BANDS)
    weight = baseline["texts"] / (baseline["texts"] + prior_count)
    blended_bounds = [
        coalesce(
            weight * getattr(learned_band, name) + (1 - weight) * script_band[name],
            script_band[name],
        ).alias(name)
        for name in (field.name for field in fields(Band))
    ]
    df = df.withColumn(
        band_col,
        _lookup_band(col(language), language_bands or {}, struct(*blended_bounds)),
    )

    def is_out_of_range(name: str) -> Column:
        return ~col(name).between(band[f"min_{name}"], band[f"max_{name}"])

    rejection_reason = (
        when(col("base_failed"), "base_rules")
        .when(col("byte_fallback_share") > band["max_fallback_share"], "byte_fallback")
        .when(
            is_out_of_range("chars_per_token")
            | is_out_of_range("chars_per_byte_token"),
            "fertility",
        )
        .when(_normalized_entropy() < band["min_entropy_share"], "entropy")
    )
    flagged_df = df.withColumn("rejected_for", rejection_reason).withColumn(
        "kept", col("rejected_for").isNull()
    )
    return flagged_df.drop(baseline_col, band_col)


def _group_key(language: str) -> Column:
    return struct(col(language).cast("string").alias("language"), "script")


def _normalized_entropy() -> Column:
    return col("token_entropy") / log2(
        least(greatest("n_tokens", lit(2)), lit(_ENTROPY_TOKENS))
    )


def _lookup_band(key: Column, bands: Mapping[str, Band], *fallbacks: Column) -> Column:
    def to_struct(band: Band) -> Column:
        return struct(
            *(
                lit(float(value)).alias(field.name)
                for field, value in zip(fields(Band), astuple(band))
            )
        )

    return coalesce(
        *(when(key == name, to_struct(band)) for name, band in bands.items()),
        *fallbacks,
    )


def _measure_batch(column: pa.Array, vocabulary: PieceVocabulary, ranks: bytes) -> list:
    texts = as_bytes(column)
    words_per_text = [pa.array(text.split(), pa.large_binary()) for text in texts]
    n_words = arrays.lengths(words_per_text)
    encoded = pa.concat_arrays(words_per_text).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    distinct_words = as_strings(encoded.dictionary)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.run_sums(word_values[word_ids], n_words)

    token_ids, token_counts = _encode_words(distinct_words, vocabulary)
    n_chars = sum_per_text(arrays.lengths(distinct_words))
    n_tokens = sum_per_text(token_counts)
    n_fallbacks = sum_per_text(
        arrays.run_sums(np.isin(token_ids, vocabulary.byte_ids), token_counts)
    )
    token_offsets = arrays.offsets(token_counts)
    word_ids_per_text = np.split(word_ids, arrays.offsets(n_words)[1:-1])
    return [
        n_words,
        n_chars,
        [*map(repetition.count_symbols, texts)],
        [*map(repetition.count_duplicate_lines, texts)],
        repetition.count_repeated_words(word_ids, n_words),
        [*map(_detect_dominant_script, as_strings(column))],
        n_tokens,
        n_chars / np.maximum(n_tokens, 1),
        n_chars
        / np.maximum(sum_per_text(_count_byte_tokens(distinct_words, ranks)), 1),
        n_fallbacks / np.maximum(n_tokens, 1),
        [
            _entropy(
                token_ids[arrays.concat_ranges(token_offsets[ids], token_counts[ids])]
            )
            for ids in word_ids_per_text
        ],
    ]


def _encode_words(
    words: list[str], vocabulary: PieceVocabulary, batch_size: int = 20_000
) -> arrays.ValuesAndCounts:
    batches = [
        vocabulary.encode(words[start : start + batch_size])
        for start in range(0, len(words) + 1, batch_size)
    ]
    return np.concatenate([token_ids for token_ids, _ in batches]), np.concatenate(
        [counts for _, counts in batches]
    )


def _count_byte_tokens(words: list[str], ranks: bytes) -> np.ndarray:
    encoding, starts_word = _byte_encoding(ranks)
    token_ids = encoding.encode_to_numpy(
        " ".join(chain([""], words)), disallowed_special=()
    )
    return np.diff(np.flatnonzero(starts_word[token_ids]), append=len(token_ids))


@lru_cache(maxsize=1)
def _byte_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    tokens = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    starts_word = np.zeros(max(tokens.values()) + 1, bool)
    starts_word[[rank for token, rank in tokens.items() if token.startswith(b" ")]] = (
        True
    )
    return (
        tiktoken.Encoding(
            "words", pat_str=_WORD_PATTERN, mergeable_ranks=tokens, special_tokens={}
        ),
        starts_word,
    )


def _entropy(token_ids: np.ndarray) -> float:
    probabilities = np.diff(
        arrays.run_starts(np.sort(token_ids)), append=len(token_ids)
    ) / max(len(token_ids), 1)
    return float(probabilities @ np.log2(1 / probabilities))


def _detect_dominant_script(text: str) -> str:
    script_counts = np.bincount(
        _script_table()[arrays.to_code_points(text)], minlength=1
    )
    script_counts[0] = 0
    return _SCRIPTS[script_counts.argmax()]


@cache
def _script_table() -> np.ndarray:
    return arrays.build_char_class_table(
        [r"\p{L}", *(rf"\p{{Script={name}}}" for name in _SCRIPTS[2:])]
    )
