"""Compare BPE-dropout encoding with SentencePiece and a naive reference, and check lossless round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from benefitmart.llm.arrays import UINT64_MASK, GOLDEN_GAMMA, mix64
from benefitmart.llm.piece_encoding import (
    PIECE_MODEL,
    decode_pieces,
    encode_pieces,
    load_piece_vocabulary,
    read_vocabulary_file,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TEXT_STRATEGY = (
    st.text(max_size=40)
    | st.text("the insta \n", max_size=60)
    | st.text("etan", min_size=100)
)
TEXT_LIST_STRATEGY = st.lists(TEXT_STRATEGY, max_size=4)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary_file(None, PIECE_MODEL))


def reference_bpe_encode(processor, text, dropout, key):
    """Repeatedly merge the highest-scoring pair not skipped by dropout, rescanning all pairs at each step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"), 1))
    while True:
        candidates = [
            (-processor.get_score(piece_id), index)
            for index, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right))
            and mix64((key + position * GOLDEN_GAMMA & UINT64_MASK) ^ piece_id)
            >= dropout * 2**64
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        index = min(candidates)[1]
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_ids_match_sentencepiece_without_dropout(library, texts):
    texts = [text.replace("▁", "") for text in texts]
    ids, sizes = load_piece_vocabulary().encode(texts)
    assert ids.tolist() == [
        piece_id for text in texts for piece_id in library.encode(text)
    ]
    assert sizes.tolist() == [len(library.encode(text)) for text in texts]


@given(TEXT_LIST_STRATEGY, st.floats(0, 1))
@settings(deadline=None)
def test_encoding_round_trips_at_any_dropout_rate(texts, dropout):
    keys = np.arange(len(texts), dtype=np.uint64)
    assert (
        load_piece_vocabulary().decode(
            *load_piece_vocabulary().encode(texts, dropout, keys)
        )
        == texts
    )


@pytest.mark.parametrize(
    "text", [generate_text(1, 25), "internationalisation" * 8, "a" + " " * 130 + "b"]
)
@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_encoder(library, text, dropout):
    ids, _ = load_piece_vocabulary().encode([text], dropout, np.array([77], np.uint64))
    assert ids.tolist() == reference_bpe_encode(library, text, dropout, 77)


def test_segmentation_varies_with_seed_and_key_but_not_partitioning(spark):
    docs = documents(spark, [generate_text(1)] * 6)
    baseline = collect_by_id(encode_pieces(docs), "piece_ids")
    assert collect_by_id(encode_pieces(docs.repartition(3)), "piece_ids") == baseline
    assert (
        len(
            {
                tuple(ids)
                for ids in baseline
                + collect_by_id(encode_pieces(docs, seed=1), "piece_ids")
            }
        )
        == 12
    )


def test_edge_cases_round_trip_through_decode_pieces_and_sentencepiece(spark, library):
    rows = collect_by_id(
        decode_pieces(encode_pieces(documents(spark, EDGE_CASE_TEXTS))),
        "piece_ids",
        "decoded",
    )
    assert [decoded for _, decoded in rows] == EDGE_CASE_TEXTS
    assert [ids for ids, _ in rows[:2]] == [None, []]
    assert [library.decode(ids) for ids, _ in rows[2:]] == EDGE_CASE_TEXTS[2:]


def test_decoding_tolerates_control_and_invalid_ids(spark):
    docs = documents(
        spark,
        ["", ""],
        piece_ids=pa.array([[1, 2], [None, -5, 10**6, 258]], pa.list_(pa.int32())),
    )
    assert collect_by_id(decode_pieces(docs), "decoded") == [
        "",
        "\N{REPLACEMENT CHARACTER}" * 4,
    ]
