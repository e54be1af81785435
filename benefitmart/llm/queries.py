"""Run the corpus operators with production settings on a directory of named datasets.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``; and ``pages``
has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    equal_null,
    lit,
    lower,
    lpad,
    when,
)

from benefitmart.llm import fertility, pages, sharding
from benefitmart.llm.language_id import identify_languages, train_text_model
from benefitmart.llm.licenses import scan_licenses
from benefitmart.llm.lm_scoring import score_texts, train_language_model
from benefitmart.llm.mixing import WILDCARD, Mixture, count_words, mix_sources
from benefitmart.llm.piece_encoding import decode_pieces, encode_pieces
from benefitmart.llm.simhash import find_near_duplicates
from benefitmart.llm.toxicity import score_toxicity, train_toxicity_model
from benefitmart.sources.datasets import Datasets
from benefitmart.workspace import materialize

SHARD_WEIGHTS = (1.0,) * 16

# Most tokens come from articles, with a fixed share of long texts for long-context training. English has three times
# the weight of any other language, and sources within a language are weighted equally so that none dominates.
TRAINING_MIXTURE = Mixture(
    weights={("short",): 1, ("article",): 6, ("long",): 3, (WILDCARD, "en"): 3},
    corpus_share=0.8,
    max_epochs=2,
)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot among 16 equal shards, and a shard among 17. Null text counts as empty."""
    content = coalesce("text", lit("")).cast("binary")
    digests = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(digests, "doc_id", SHARD_WEIGHTS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a Bloom filter model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", held_out(7).alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with BPE dropout and check that the piece ids round-trip to its text."""
    decoded = decode_pieces(
        encode_pieces(_read_documents(spark, data_dir).select("doc_id", "text"))
    )
    return decoded.select(
        "doc_id",
        "piece_ids",
        "n_pieces",
        equal_null("decoded", "text").alias("lossless"),
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's counts and tokeniser fertility, and check them against its language's accepted range."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    metrics = materialize(fertility.measure_texts(docs).drop("text"))
    flagged = fertility.apply_bands(metrics, fertility.compute_baselines(metrics)).drop(
        "text_hash"
    )
    lead_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(*lead_cols, *flagged.drop(*lead_cols).columns)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of web pages (``page_id``) and documents (``doc_id``). Documents use source as the host."""
    docs = _read_documents(spark, data_dir)
    html = col("html")
    web = (
        Datasets(spark, data_dir)
        .read("pages")
        .select(
            "page_id",
            pages.extract_visible_text(html).alias("text"),
            pages.extract_host(col("url")).alias("host"),
            pages.extract_declared_language(html).alias("declared"),
        )
    )
    texts = docs.select("doc_id", "text", col("source").alias("host")).unionByName(
        web, allowMissingColumns=True
    )
    identified = identify_languages(
        texts, train_text_model(docs), host=col("host"), declared=col("declared")
    )
    return identified.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "kept",
        "text_language",
        "host",
        "declared",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation, training on labels from three quarters of the corpus."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out(4).alias("held_out"), "score", "predicted", "n_toxic_terms"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its connected component of near duplicates."""
    fingerprint = lpad(lower(F.hex("simhash")), 16, "0").alias("fingerprint")
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the licences that it matches or declares."""
    return scan_licenses(_read_documents(spark, data_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row per sampled document and epoch."""
    text = col("text")
    sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        classify_domain(text).alias("domain"),
        "lang",
        "source",
        count_words(text).alias("n_tokens"),
    )
    levels = [col("domain"), col("lang"), col("source")]
    return mix_sources(materialize(sizes), TRAINING_MIXTURE, levels, col("n_tokens"))


def held_out(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold of ``n_folds`` stable folds. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout fold."""
    return Datasets(spark, data_dir).read("labels").filter(~held_out(4))


def classify_domain(text: Column) -> Column:
    """Bucket texts by length for the top level of the training mixture, since documents have no topic label."""
    length = coalesce(F.length(text), lit(0))
    return (
        when(length < 1_000, "short").when(length < 8_000, "article").otherwise("long")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Datasets(spark, data_dir).read("documents")
