"""Compare word and stem extraction in Spark and Arrow with a string-slicing reference."""

import pyarrow as pa
from pyspark.sql.functions import col

from benefitmart.llm.stems import (
    STEM_LENGTHS,
    distinct_words,
    match_terms,
    extract_stems,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

TEXTS = [
    *filter(None, EDGE_CASE_TEXTS),
    "",
    generate_text(1, language="de"),
    generate_text(2, language="fr"),
    "почему-нибудь 🧪🧪🧪🧪🧪",
]


def reference_stems(word):
    return [f"{word[:length]}*" for length in STEM_LENGTHS if len(word) >= length]


def test_long_words_remain_distinct_with_bounded_length():
    [words] = distinct_words(
        [f"One, one! {'a' * 999}b {'a' * 999}c {'a' * 999}b"]
    ).to_pylist()
    assert (words[0], len(words)) == ("one", 3)
    assert max(map(len, words)) <= 17


def test_spark_stems_match_reference(spark):
    vocabulary = spark.createDataFrame(
        pa.table({"word": distinct_words(TEXTS).flatten()})
    )
    actual = dict(vocabulary.select("word", extract_stems(col("word"))).collect())
    assert actual == {word: reference_stems(word) for word in actual}


def test_each_word_matches_itself_and_its_stems():
    words = distinct_words(TEXTS)[1:]
    terms_by_doc = [
        [term for word in doc_words for term in (word, *reference_stems(word))]
        for doc_words in words.to_pylist()
    ]
    terms = sorted(set().union(*terms_by_doc))[::2]
    expected = [
        [terms.index(term) for term in doc_terms if term in terms]
        for doc_terms in terms_by_doc
    ]
    term_ids, sizes = match_terms(words, pa.array(terms))
    assert term_ids.tolist() == [
        term_id for doc_term_ids in expected for term_id in doc_term_ids
    ]
    assert sizes.tolist() == [len(doc_term_ids) for doc_term_ids in expected]


def test_empty_words_or_terms_yield_no_matches():
    for texts, terms in ((["", " "], ["word"]), (["some word", ""], [])):
        term_ids, sizes = match_terms(
            distinct_words(texts), pa.array(terms, pa.string())
        )
        assert (term_ids.tolist(), sizes.tolist()) == ([], [0, 0])
