"""Identify languages by combining the text likelihood with the declared language and the host.

    P(language | all) ∝ P(text | language) P(declared | language) P(language | host)

The text model is naive Bayes on byte trigrams. The other terms are learned from the corpus without labels: each text
votes for its most likely language, and the votes are aggregated by declared language, TLD, registered domain (site)
and host. Priors are smoothed hierarchically: host towards site, site towards TLD, and TLD towards the corpus. As a
result, a template default declared on pages of every language gets little weight, while a reliable one gets more.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    greatest,
    lit,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from benefitmart.llm import pages
from benefitmart.llm.arrays import normalize_text, preaggregate_counts
from benefitmart.llm.batches import Batches, add_arrow_columns, as_strings, map_batches
from benefitmart.llm.frames import MAX_BROADCAST_BYTES, join_lookup, temp_column_name
from benefitmart.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 255

# The majority language of each country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING_WEIGHT = 0.02
# Each byte is in three trigrams, which naive Bayes would count as three independent observations.
_TRIGRAM_OVERLAP = 3
# Initial weight of a declared language or country-code TLD, before its reliability is estimated from the corpus.
_DECLARED_LANGUAGE_TRUST = 0.8
_LETTER = regex.compile(r"\p{L}")
_TO_SPACES = bytes.maketrans(b"0123456789\t\n\v\f\r", b" " * 15)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities by trigram and language (at most 64 MB). The last language, ``und``, is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Return log likelihoods of shape (texts, languages). A text without letters gets a row of zeros."""
        result = np.zeros((len(texts), len(self.languages)))
        for row, text in zip(result, texts):
            features, counts = np.unique(_hash_trigrams(text), return_counts=True)
            row[:] = (
                counts
                @ self.log_probabilities.take(features, axis=0)
                / _TRIGRAM_OVERLAP
            )
        return result


def train_text_model(
    docs: DataFrame, text: str = "text", language: str = "lang"
) -> TextModel:
    """Train a trigram model on the labelled texts. If there are none, the model contains only ``und``."""
    labelled_df = docs.select(
        col(text).alias("text"), col(language).cast("string").alias("language")
    )
    labelled_df = labelled_df.filter(col("language") != UNDETERMINED)
    languages = sorted(
        row.language
        for row in labelled_df.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language} names more than {MAX_LANGUAGES} languages"
        )
    language_offsets = {name: i * _NUM_FEATURES for i, name in enumerate(languages)}

    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        examples = zip(as_strings(batch["text"]), batch["language"].to_pylist())
        flat_indices = np.concatenate(
            [
                _hash_trigrams(example) + language_offsets[name]
                for example, name in examples
            ]
        )
        return np.unique(flat_indices, return_counts=True)

    def count_partition(batches: Batches) -> Batches:
        for flat_indices, counts in preaggregate_counts(map(count_batch, batches)):
            yield pa.record_batch({"cell": flat_indices.astype(np.int32), "n": counts})

    totals = (
        map_batches(labelled_df, count_partition, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages) + 1, _NUM_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts[-1] = 1
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / _NUM_FEATURES
    )
    return TextModel(
        (*languages, UNDETERMINED),
        np.ascontiguousarray(log_probabilities.T, np.float32),
    )


def identify_languages(
    rows: DataFrame,
    model: TextModel,
    text: str | Column = "text",
    host: Column | None = None,
    declared: Column | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.6,
    prior_weight: float = 10.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``language``, its posterior ``confidence``, the text-only prediction ``text_language``, and ``kept``.

    ``host`` is a host name or any other source label. Each parent prior has the weight of ``prior_weight`` texts.
    A row's own vote is excluded from its host prior (leave-one-out). A null host or declared language is ignored.

    ``kept`` is true if the text has letters and its language meets ``min_confidence``, is not ``und``, and is in
    ``accepted``, if given. A text unlike all known languages is ``und``. A text that is null or has no letters gets a
    null ``text_language``, is classified from the other signals, and is not kept. Ties are broken by language name.

    The texts are scanned twice, for voting and for classification. They are shuffled only if the priors are too large
    to broadcast.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    languages = np.array(model.languages, object)
    is_accepted = np.array(
        [
            name != UNDETERMINED and (accepted is None or name in accepted)
            for name in languages
        ]
    )
    origin = struct(
        lit(host).cast("string").alias("host"),
        lit(declared).cast("string").alias("declared"),
    )

    def emit_votes(batches: Batches) -> Batches:
        for batch in batches:
            votes = _compute_votes(
                broadcast_model.value.log_likelihoods(as_strings(batch["text"]))
            )
            yield pa.record_batch(
                [batch["origin"], votes.argmax(1), votes.max(1)],
                ["origin", "vote", "weight"],
            )

    def classify_batch(texts: pa.Array, evidence: pa.StructArray) -> list:
        likelihoods = broadcast_model.value.log_likelihoods(as_strings(texts))
        host_votes, site_prior, declared_likelihood = (
            field.flatten().to_numpy().reshape(likelihoods.shape)
            for field in evidence.flatten()
        )
        prior = (
            np.maximum(host_votes - _compute_votes(likelihoods), 0)
            + prior_weight * site_prior
        )
        posterior = _softmax(likelihoods + np.log(prior * declared_likelihood))
        best = posterior.argmax(axis=1)
        confidence = posterior.max(axis=1)
        has_letters = likelihoods.any(axis=1)
        text_language = np.where(
            has_letters, languages[likelihoods.argmax(axis=1)], None
        )
        return [
            languages[best],
            confidence,
            text_language,
            has_letters & is_accepted[best] & (confidence >= min_confidence),
        ]

    row_votes_df = map_batches(
        rows.select(origin, text).toDF("origin", "text"),
        emit_votes,
        "origin struct<host: string, declared: string>, vote long, weight double",
    )
    vote_sums = (
        F.sum(when(col("vote") == i, col("weight")).otherwise(0.0))
        for i in range(len(languages))
    )
    origin_votes_df = materialize(
        row_votes_df.groupBy("origin").agg(array(*vote_sums).alias("votes"))
    )
    priors_df = _learn_priors(
        origin_votes_df, model.languages, prior_weight, max_broadcast_bytes
    )

    evidence_col = temp_column_name("evidence")
    enriched_df = join_lookup(
        rows, evidence_col, origin, priors_df, max_broadcast_bytes
    )
    added_schema = (
        "language string, confidence double, text_language string, kept boolean"
    )
    return add_arrow_columns(
        enriched_df, [text, evidence_col], classify_batch, added_schema
    ).drop(evidence_col)


def _learn_priors(
    votes_df: DataFrame, languages: Sequence[str], prior_weight: float, max_bytes: int
) -> DataFrame:
    """Return the host vote totals, site-level prior and declared-language likelihood for each origin."""
    vote_sums = array(*(F.sum(col("votes")[i]) for i in range(len(languages))))
    corpus_votes = (
        np.array([total or 0 for total in votes_df.agg(vote_sums).first()[0]]) + 1
    )
    corpus_prior = lit((corpus_votes / corpus_votes.sum()).tolist())
    zero_votes = lit([0.0] * len(languages))

    host = col("origin.host")
    declared = col("declared")
    votes_df = votes_df.select(
        "*",
        "origin.*",
        pages.extract_registered_domain(host).alias("site"),
        pages.extract_tld(host).alias("suffix"),
    )
    origins_df = votes_df.drop("votes")
    for key in ("host", "site", "suffix", "declared"):
        totals_df = votes_df.dropna(subset=key).groupBy(key).agg(vote_sums)
        origins_df = join_lookup(
            origins_df, f"by_{key}", col(key), totals_df, max_bytes
        )
        origins_df = origins_df.withColumn(
            f"by_{key}", coalesce(f"by_{key}", zero_votes)
        )

    def subtract_votes(parent_col: str, child_col: str) -> Column:
        return zip_with(
            parent_col,
            child_col,
            lambda parent, child: greatest(parent - child, lit(0.0)),
        )

    def smooth(counts: Column, parent_prior: Column) -> Column:
        total = array_repeat(
            aggregate(counts, lit(float(prior_weight)), lambda acc, x: acc + x),
            len(languages),
        )
        return zip_with(
            zip_with(counts, parent_prior, lambda n, p: n + prior_weight * p),
            total,
            lambda n, denom: n / denom,
        )

    def bias_prior(language: Column) -> Column:
        boosts = transform(
            lit(list(languages)),
            lambda name: when(name == language, _DECLARED_LANGUAGE_TRUST).otherwise(
                0.0
            ),
        )
        biased_prior = zip_with(
            corpus_prior,
            boosts,
            lambda p, boost: (1 - _DECLARED_LANGUAGE_TRUST) * p + boost,
        )
        return when(language.isin(*languages), biased_prior).otherwise(corpus_prior)

    language_by_tld = map_from_arrays(
        lit(list(SUFFIX_LANGUAGES)), lit(list(SUFFIX_LANGUAGES.values()))
    )
    tld_prior = smooth(
        subtract_votes("by_suffix", "by_site"),
        bias_prior(try_element_at(language_by_tld, col("suffix"))),
    )
    site_prior = smooth(subtract_votes("by_site", "by_host"), tld_prior)
    # By Bayes' rule, P(declared | language) is proportional to P(language | declared) / P(language).
    declared_likelihood = zip_with(
        smooth(col("by_declared"), bias_prior(declared)),
        corpus_prior,
        lambda posterior, prior: posterior / prior,
    )
    return origins_df.select(
        "origin",
        struct(
            "by_host", site_prior.alias("site"), declared_likelihood.alias("markup")
        ),
    )


def _hash_trigrams(text: str) -> np.ndarray:
    if not _LETTER.search(text):
        return np.zeros(0, np.uint32)
    data = np.frombuffer(b" %b " % normalize_text(text).translate(_TO_SPACES), np.uint8)
    is_space = data == ord(" ")
    data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))].astype(np.uint32)
    return (
        data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ) * 0x9E3779B1 >> 32 - _FEATURE_BITS


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _compute_votes(likelihoods: np.ndarray) -> np.ndarray:
    """Return confidence-weighted one-hot votes, rounded to multiples of 1/1024 so that sums are order-independent."""
    confidence = (
        np.round(1024 * _softmax(likelihoods).max(axis=1))
        / 1024
        * likelihoods.any(axis=1)
    )
    return (
        np.eye(likelihoods.shape[1])[likelihoods.argmax(axis=1)] * confidence[:, None]
    )
