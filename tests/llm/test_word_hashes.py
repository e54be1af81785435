"""Compare batched word hashing with hashing each word from bytes.split() individually."""

from hypothesis import given, settings
from hypothesis import strategies as st

from benefitmart.llm.word_hashes import hash_split_words

WHITESPACE_BYTES = [b" ", b"\t", b"\n", b"\v", b"\f", b"\r"]
BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\x1f",
    b"\x85",
    b"\xa0",
    b"seven..",
    b"x" * 15,
    *WHITESPACE_BYTES,
]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join)))
def test_word_hash_is_independent_of_context(texts):
    hashes, sizes = hash_split_words(texts)
    assert sizes.tolist() == [len(text.split()) for text in texts]
    assert hashes.tolist() == [
        hash_split_words([word])[0].item() for text in texts for word in text.split()
    ]


def test_hash_depends_on_every_byte_and_word_length():
    zero_words = [bytes(length) for length in range(1, 70)]
    words = zero_words + [
        word[:position] + b"\x01" + word[position + 1 :]
        for word in zero_words
        for position in range(len(word))
    ]
    assert len(set(hash_split_words([b" ".join(words)])[0].tolist())) == len(words)
