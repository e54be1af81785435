"""Test I-Match fingerprints against independently computed document frequencies."""

import math
import random
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest

from benefitmart.llm.imatch import build_lexicon, fingerprint_texts, likeness
from tests.llm.corpora import collect_by_id, documents

TERMS = [f"term{index}" for index in range(4000)]
WEIGHTS = [1 / rank for rank in range(1, len(TERMS) + 1)]
CORPUS = [
    " ".join(random.Random(seed).choices(TERMS, WEIGHTS, k=300)) for seed in range(200)
]
DOCUMENT_FREQUENCIES = Counter(term for text in CORPUS for term in set(text.split()))
MID_IDF_TERMS = {
    term
    for term, n in DOCUMENT_FREQUENCIES.items()
    if 0.2 <= math.log(200 / n) / math.log(200) <= 0.8
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, CORPUS))


def compute_similarities(spark, lexicon, pairs):
    texts, others = zip(*pairs)
    pairs_df = fingerprint_texts(
        documents(spark, texts, source=others),
        lexicon,
        {"one": "text", "other": "source"},
    )
    return collect_by_id(
        pairs_df.withColumn("likeness", likeness(col("one"), col("other"))), "likeness"
    )


def test_first_digest_hashes_sorted_mid_idf_terms(spark, lexicon):
    def compute_digest(text):
        hashes = sorted(
            xxh3_64_intdigest(term.encode())
            for term in MID_IDF_TERMS.intersection(text.split())
        )
        return xxh3_64_hexdigest(struct.pack(f"<{len(hashes)}Q", *hashes))

    fingerprints = collect_by_id(
        fingerprint_texts(documents(spark, CORPUS), lexicon), "fingerprint"
    )
    assert lexicon.size == len(MID_IDF_TERMS)
    assert [fingerprint.split("-")[0] for fingerprint in fingerprints] == list(
        map(compute_digest, CORPUS)
    )


def test_fingerprints_match_with_and_without_lexicon_broadcast(spark, lexicon):
    docs = documents(spark, [*CORPUS[:20], *[None] * 20])
    shuffled = fingerprint_texts(docs, lexicon, max_broadcast_bytes=0)
    assert collect_by_id(shuffled, "fingerprint") == collect_by_id(
        fingerprint_texts(docs, lexicon), "fingerprint"
    )


def test_similarity_ignores_order_case_punctuation_stop_words_and_typos(spark, lexicon):
    variant = ", ".join(reversed(CORPUS[0].upper().split())) + " term0 term1 tpyo"
    pairs = [
        (CORPUS[0], variant),
        (None, " .. "),
        ("unknown words", "other unknowns"),
        (None, CORPUS[0]),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 0, 0]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def replace_words(doc_index, n_words):
        return " ".join(
            CORPUS[doc_index].split()[n_words:]
            + CORPUS[doc_index + 1].split()[:n_words]
        )

    scores = compute_similarities(
        spark,
        lexicon,
        [
            (CORPUS[n], replace_words(n, size))
            for size in (3, 100, 300)
            for n in range(50)
        ],
    )
    small_edit, medium_edit, full_edit = (
        sum(scores[start : start + 50]) / 50 for start in (0, 50, 100)
    )
    assert small_edit > 0.6 > medium_edit > 0.08 > 0.01 > full_edit


@pytest.mark.parametrize("n_terms", [20_000, 600_000])
def test_long_text_is_more_similar_to_edited_copy_than_to_unrelated_text(
    spark, n_terms
):
    def make_text(start):
        return " ".join(f"w{index}" for index in range(start, start + n_terms))

    original = make_text(0)
    edited = make_text(n_terms // 10)
    unrelated = make_text(n_terms)
    lexicon = build_lexicon(documents(spark, [original, unrelated]), band=(0, 1))
    edited_score, unrelated_score = compute_similarities(
        spark, lexicon, [(original, edited), (original, unrelated)]
    )
    assert edited_score > unrelated_score == 0
