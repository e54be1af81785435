"""Encode texts as SentencePiece ids with seeded BPE dropout, and decode them. Neither operation shuffles.

The model file is read on the driver and broadcast; its size depends only on the vocabulary.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from benefitmart.llm.batches import add_arrow_columns, as_lists, as_strings
from benefitmart.llm.merges import PieceVocabulary

PIECE_MODEL = "piece_bpe_32k.model"
_SLICE_BYTES = 1 << 17


def read_vocabulary_file(path: str | Path | None, default_name: str) -> bytes:
    """Read ``path``, falling back to the file ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a vocabulary's path, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def load_piece_vocabulary(model_path: str | Path | None = None) -> PieceVocabulary:
    """Load the vocabulary from a SentencePiece model file."""
    return _parse_vocabulary(read_vocabulary_file(model_path, PIECE_MODEL))


def encode_pieces(
    docs: DataFrame,
    dropout: float = 0.1,
    seed: int = 0,
    key: tuple[str, ...] = ("doc_id",),
    model_path: str | Path | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces``. Each candidate merge is skipped with probability ``dropout``.

    The ids depend only on the seed, the ``key`` columns and the text, so they are stable across retries and
    repartitioning. Change the seed, or add an epoch column to the key, to get other segmentations of the same document.
    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes to stay lossless.

    A null text yields null ids and an empty text an empty array; both have ``n_pieces`` 0. Null is a valid key.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must be between 0 and 1")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_piece_vocabulary(model_path)
    )

    def encode(texts: pa.Array, keys: pa.Array) -> list:
        ids, sizes = vocabulary.value.encode(
            as_strings(texts), dropout, keys.to_numpy().view(np.uint64)
        )
        return [as_lists(ids, sizes, texts.is_null()), sizes]

    key_hash = xxhash64(
        lit(seed).cast("long"), *(col(name).cast("string") for name in key)
    )
    return add_arrow_columns(
        docs,
        [text, key_hash],
        encode,
        "piece_ids array<int>, n_pieces long",
        _SLICE_BYTES,
    )


def decode_pieces(
    df: DataFrame, model_path: str | Path | None = None, ids: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column. A null array decodes to null.

    Control ids are skipped. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(
        load_piece_vocabulary(model_path)
    )

    def decode(id_lists: pa.Array) -> list:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = vocabulary.value.decode(
            id_lists.flatten().fill_null(-1).to_numpy(), sizes
        )
        return [
            pa.array(
                texts,
                pa.string(),
                mask=id_lists.is_null().to_numpy(zero_copy_only=False),
            )
        ]

    return add_arrow_columns(df, [ids], decode, "decoded string")


@lru_cache(maxsize=2)
def _parse_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)
