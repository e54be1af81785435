"""Score texts for toxicity after deobfuscation.

The score is a noisy-OR over the distinct words of the deobfuscated text and their stems: each term independently makes
the text toxic with some probability, and a leak probability covers all other causes, including label noise. Unlike an
average over words, this does not dilute a few insults in a long text. Terms are learned from labels, in whatever
languages those cover, and a stem pools the evidence of word forms that are too rare to be learned individually.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    explode,
    log,
    when,
    xxhash64,
)

from benefitmart.llm import arrays
from benefitmart.llm.batches import (
    Batches,
    add_arrow_columns,
    as_lists,
    as_strings,
    flatten,
    map_batches,
)
from benefitmart.llm.char_model import CharacterModel, train_character_model
from benefitmart.llm.deobfuscation import restore_texts
from benefitmart.llm.frames import broadcast_if_small
from benefitmart.llm.stems import distinct_words, match_terms, extract_stems
from benefitmart.workspace import staged

_EM_ITERATIONS = 60
# Smoothing pseudocount: each term is assumed to appear in this many additional non-toxic texts.
_PRIOR_CLEAN_TEXTS = 2.0
# At most about this many terms pass the significance test by chance; the fit then gives them low probabilities.
_EXPECTED_FALSE_POSITIVES = 10
# Even weak effects are significant in a large corpus, so a term must make this share of otherwise clean texts toxic.
_MIN_STRENGTH = 0.1
# One toxic word says nothing about others with its prefix, so a stem needs this many word forms seen in toxic texts.
_MIN_FORMS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The character model for deobfuscation, the toxic terms, their probabilities, and the leak probability."""

    characters: CharacterModel
    terms: pa.Array
    strengths: np.ndarray
    leak: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_entries: int = 2_000_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train the character model on all texts, and learn toxic terms from those whose ``key`` is labelled 0 or 1.

    Terms are counted over all distinct labelled texts and selected if their association with the label is significant
    after correcting for multiple testing. Their probabilities are then fitted jointly, so a word that merely co-occurs
    with toxic terms is not penalised. The fit runs on the driver, on a seeded sample of those texts with about
    ``max_fit_entries`` texts and term occurrences in total, or on all of them if there are fewer.

    Null keys and labels are ignored, and a key with conflicting labels is toxic. Duplicate texts count once, as toxic
    if at least half of the copies are. Without labels, every text scores 0.
    """
    char_model = train_character_model(docs, text)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)

    def extract_words(batches: Batches) -> Batches:
        for batch in batches:
            words = distinct_words(
                restore_texts(as_strings(batch["text"]), broadcast_model.value)
            )
            yield batch.select(["draw", "toxic"]).append_column("words", words)

    targets = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("toxic")
    )
    targets = (
        targets.filter(col("toxic").isin(0, 1))
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = docs.select(col(key).alias("key"), col(text).alias("text")).join(
        broadcast_if_small(targets), "key"
    )
    majority_label = (avg("toxic") >= 0.5).cast("int")
    labelled = labelled.groupBy("text").agg(
        F.min("key").alias("key"), majority_label.alias("toxic")
    )
    labelled = labelled.select(
        "text", (xxhash64("key") / 2.0**64 + 0.5).alias("draw"), "toxic"
    )
    with (
        staged(
            map_batches(
                labelled, extract_words, "draw double, toxic int, words array<string>"
            )
        ) as examples,
        _select_significant_terms(examples) as significant,
    ):
        terms, sample = _sample_training_data(examples, significant, max_fit_entries)
    strengths, leak = _fit_noisy_or(
        *flatten(sample["terms"].combine_chunks()),
        sample["toxic"].to_numpy(),
        len(terms),
    )
    return ToxicityModel(char_model, terms, strengths, leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and ``n_toxic_terms``, without a shuffle.

    Scores depend only on the text. Texts without toxic terms, including null or empty ones, get the leak probability.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        model = broadcast_model.value
        term_ids, sizes = match_terms(
            distinct_words(restore_texts(as_strings(texts), model.characters)),
            model.terms,
        )
        strengths = model.strengths[term_ids]
        scores = _noisy_or(strengths, sizes, model.leak)
        return [
            scores,
            (scores >= threshold).astype(np.int32),
            arrays.run_sums(strengths >= _MIN_STRENGTH, sizes),
        ]

    return add_arrow_columns(
        docs, [text], score_batch, "score double, predicted int, n_toxic_terms long"
    )


@contextmanager
def _select_significant_terms(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield terms whose likelihood ratio against the base rate is significant given the number of terms tested."""
    base_rate = examples.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        yield examples.sparkSession.createDataFrame(
            [], "term string, texts long, evidence double"
        )
        return
    n_texts, n_toxic = col("texts"), col("toxic")

    def weighted_log_ratio(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (n_texts * rate))
        ).otherwise(0.0)

    log_likelihood_ratio = weighted_log_ratio(n_toxic, base_rate) + weighted_log_ratio(
        n_texts - n_toxic, 1 - base_rate
    )
    by_word = examples.select("toxic", explode("words").alias("term")).groupBy("term")
    with (
        staged(
            by_word.agg(count("*").alias("texts"), F.sum("toxic").alias("toxic"))
        ) as word_counts,
        staged(_count_stems(word_counts)) as stem_counts,
    ):
        counts = word_counts.unionByName(stem_counts)
        threshold = math.log1p(counts.count() / _EXPECTED_FALSE_POSITIVES)
        strength = (n_toxic / n_texts - base_rate) / (1 - base_rate)
        significant = counts.filter(
            (strength >= _MIN_STRENGTH) & (log_likelihood_ratio > threshold)
        )
        yield significant.select(
            "term", "texts", log_likelihood_ratio.alias("evidence")
        )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem. This scans only the vocabulary, which is far smaller than the texts."""
    by_stem = word_counts.withColumn(
        "term", explode(extract_stems(col("term")))
    ).groupBy("term")
    n_toxic_forms = count_if(col("toxic") > 0).alias("forms")
    counts = by_stem.agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"), n_toxic_forms
    )
    return counts.filter(col("forms") >= _MIN_FORMS).drop("forms")


def _sample_training_data(
    examples: DataFrame, significant: DataFrame, max_entries: int
) -> tuple[pa.Array, pa.Table]:
    """Collect the terms to fit, most significant first, and a sample of examples encoded as term indices.

    The fit assigns probability 0 to terms absent from the sample. When there are more than ``max_entries`` terms, the
    absent ones are not collected to the driver, which bounds the model by the sample size without changing any score.
    """
    n_terms, n_occurrences = significant.agg(count("*"), F.sum("texts")).first()
    n_entries = examples.count() + (n_occurrences or 0)
    sample = examples.filter(col("draw") <= max_entries / max(n_entries, 1))
    if n_terms > max_entries:
        words = sample.select(explode("words").alias("term")).distinct()
        observed = words.select(
            explode(array_append(extract_stems(col("term")), col("term"))).alias("term")
        )
        significant = significant.join(observed.distinct(), "term", "semi")
    terms = (
        significant.toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])["term"]
        .combine_chunks()
    )

    def index_terms(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(["draw", "toxic"]).append_column(
                "terms", as_lists(*match_terms(batch["words"], terms))
            )

    return terms, map_batches(
        sample, index_terms, "draw double, toxic int, terms array<int>"
    ).toArrow().sort_by("draw")


def _noisy_or(strengths: np.ndarray, sizes: np.ndarray, leak: float) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(arrays.run_sums(np.log1p(-strengths), sizes))


def _fit_noisy_or(
    term_ids: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit by expectation maximisation: compute each cause's responsibility for each toxic text, then average."""
    smoothed_counts = np.bincount(term_ids, minlength=n_terms) + _PRIOR_CLEAN_TEXTS
    strengths, leak = np.full(n_terms, 0.1), 0.01
    for _ in range(_EM_ITERATIONS):
        weights = toxic / np.maximum(_noisy_or(strengths[term_ids], sizes, leak), 1e-12)
        strengths = (
            strengths
            * np.bincount(term_ids, np.repeat(weights, sizes), n_terms)
            / smoothed_counts
        )
        leak *= weights.sum() / (len(toxic) + _PRIOR_CLEAN_TEXTS)
    return strengths, float(leak)
