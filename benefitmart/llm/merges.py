"""SentencePiece BPE encoding with deterministic merge dropout (Provilkov et al., "BPE-Dropout", 2020).

A text starts as single characters. Each adjacent pair that forms a vocabulary piece is a merge candidate, and the
highest-scoring one is merged first, with ties going to the leftmost. A candidate is skipped if a hash of the text's
key, the position and the piece falls below the dropout rate. The SentencePiece library uses a random number generator
instead, so a retried task would produce different token ids.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from benefitmart.llm import arrays
from benefitmart.llm.arrays import UINT64_MASK, GOLDEN_GAMMA, mix64

_SPACE_MARK = "▁"
_NO_CANDIDATE = np.iinfo(np.int64).max
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_TOMBSTONE = -1
# Short segments are vectorised, with one merge per segment per step. A heap is faster for longer segments.
_MAX_VECTORIZED_CHARS = 96
_PROBE_TEXT = " Merges  of\tunseen words, ﬁne 2024 \U0001f9ea\nsegmentations "


class PieceVocabulary:
    """The pieces and merges of a serialised BPE model with byte fallback and no input normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.vocab_size()
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_token_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        # Store pieces with real spaces, so a literal space marker in the input falls back to bytes and round-trips.
        piece_ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in range(self.size)
            if not any(is_special(token_id) for is_special in special_token_checks)
        }
        bytes_by_id = {
            token_id: piece.encode() for piece, token_id in piece_ids.items()
        }
        bytes_by_id |= {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self.byte_ids.tolist())
        }
        bytes_by_id[self.unknown] = "\N{REPLACEMENT CHARACTER}".encode()
        self._surfaces = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self.size)],
            pa.large_binary(),
        )

        id_by_code_point = {
            ord(piece): token_id
            for piece, token_id in piece_ids.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(max(id_by_code_point) + 2, self.unknown, np.int64)
        self._character_ids[list(id_by_code_point)] = list(id_by_code_point.values())

        # Character pairs that are adjacent in some piece but do not merge directly map to `unknown`.
        self.merges = {
            piece_ids[left] * self.size
            + piece_ids[right]: piece_ids.get(left + right, self.unknown)
            for piece in piece_ids
            for left, right in [
                *pairwise(piece),
                *((piece[:i], piece[i:]) for i in range(1, len(piece))),
            ]
            if left in piece_ids and right in piece_ids
        }
        self.pairs = pd.Index(list(self.merges), dtype=np.int64)
        self.results = np.array([*self.merges.values(), self.unknown], np.int64)
        ranks = np.unique(
            [-processor.get_score(token_id) for token_id in range(self.size)],
            return_inverse=True,
        )[1]
        self.priorities = ranks.astype(np.int64) << _POSITION_BITS
        self.priorities[self.unknown] = _NO_CANDIDATE

        if self.unknown in self.byte_ids or self.encode([_PROBE_TEXT])[
            0
        ].tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "Lossless encoding needs a BPE model with byte fallback, a dummy prefix and no normaliser"
            )

    def encode(
        self, texts: Sequence[str], dropout: float = 0.0, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Dropout needs a uint64 per text in ``keys``."""
        # Prefix each text with a separator, which prevents merges across texts, and the model's dummy space.
        prefixed_texts = [f"\0 {text}" if text else "\0" for text in texts]
        sizes = arrays.lengths(prefixed_texts)
        separator_positions = arrays.offsets(sizes)
        code_points = arrays.to_code_points("".join([*prefixed_texts, "\0"]))
        symbols = self._character_ids.take(code_points, mode="clip")
        symbols[separator_positions] = self.unknown
        salts = None
        if dropout:
            salts = (
                np.repeat(keys, sizes)
                + arrays.concat_ranges(0, sizes).view(np.uint64) * GOLDEN_GAMMA
            )
        _MergeQueue(self, symbols, salts, min(int(dropout * 2**64), UINT64_MASK)).run()

        token_counts = (symbols != _TOMBSTONE).astype(np.int64)
        token_counts[separator_positions] = 0
        oov_positions = np.flatnonzero((symbols == self.unknown) & (token_counts > 0))
        token_counts[oov_positions] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_positions], side="right"
        )
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        fallback_bytes = arrays.from_code_points(code_points[oov_positions]).encode()
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, arrays.run_sums(token_counts[:-1], sizes)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Decode each sequence of ids to text. Control ids are dropped; unknown ids and invalid UTF-8 become U+FFFD."""
        token_bytes = self._surfaces.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        )
        _, offsets_buffer, data_buffer = token_bytes.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[arrays.offsets(sizes)].tolist()
        return [
            str(data_buffer[start:end], "utf-8", "replace").removeprefix(" ")
            for start, end in pairwise(bounds)
        ]


class _MergeQueue:
    """Merges ``symbols`` in place using a linked list. Each candidate is stored at its left symbol's position."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        symbols: np.ndarray,
        salts: np.ndarray | None,
        dropout_threshold: int,
    ):
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.salts = salts
        self.skip_below = dropout_threshold
        self.places = np.arange(len(symbols))
        self.following, self.preceding = self.places + 1, self.places - 1
        self.candidates = np.full(len(symbols), _NO_CANDIDATE)
        self.results = np.zeros(len(symbols), np.int64)

    def run(self) -> None:
        is_known_pair = (
            self._propose(slice(0, len(self.symbols) - 1), slice(1, None)) >= 0
        )
        # No piece spans a pair missing from the merge table, so splitting at those pairs gives independent segments.
        boundaries = np.flatnonzero(~is_known_pair) + 1
        segments = np.stack([boundaries[:-1], boundaries[1:]], axis=1)
        sizes = np.diff(boundaries)
        self._merge_in_lockstep(
            segments[(sizes > 1) & (sizes <= _MAX_VECTORIZED_CHARS)]
        )
        for start, end in segments[sizes > _MAX_VECTORIZED_CHARS].tolist():
            self._merge_with_heap(start, end)

    def _propose(
        self, left: np.ndarray | slice, right: np.ndarray | slice
    ) -> np.ndarray:
        """Record merge candidates for adjacent pairs, applying dropout. Return each pair's merge table index, or -1."""
        vocabulary = self.vocabulary
        pair_indices = vocabulary.pairs.get_indexer(
            self.symbols[left] * vocabulary.size + self.symbols[right]
        )
        merged_ids = vocabulary.results[pair_indices]
        candidates = vocabulary.priorities[merged_ids] | self.places[left]
        if self.salts is not None:
            candidates[
                mix64(self.salts[left] ^ merged_ids.view(np.uint64)) < self.skip_below
            ] = _NO_CANDIDATE
        self.candidates[left], self.results[left] = candidates, merged_ids
        return pair_indices

    def _merge_in_lockstep(self, segments: np.ndarray) -> None:
        while len(segments):
            best_candidates = np.minimum.reduceat(self.candidates, segments.ravel())[
                ::2
            ]
            active_indices = np.flatnonzero(best_candidates != _NO_CANDIDATE)
            segments = segments.take(active_indices, axis=0)
            left = best_candidates[active_indices] & _POSITION_MASK
            right = self.following[left]
            successor = self.following[right]
            self.symbols[left], self.symbols[right] = self.results[left], _TOMBSTONE
            self.candidates[right] = _NO_CANDIDATE
            self.following[left], self.preceding[successor] = successor, left
            self._propose(
                np.concatenate([self.preceding[left], left]),
                np.concatenate([left, successor]),
            )

    def _merge_with_heap(self, start: int, end: int) -> None:
        vocabulary, size = self.vocabulary, end - start
        symbols = [*self.symbols[start:end].tolist(), vocabulary.unknown]
        salts = None if self.salts is None else self.salts[start:end].tolist()
        following = list(range(1, size + 2))
        preceding = list(range(-1, size))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            merged_id = vocabulary.merges.get(
                symbols[left] * vocabulary.size + symbols[right], vocabulary.unknown
            )
            if merged_id != vocabulary.unknown and not (
                salts and mix64(salts[left] ^ merged_id) < self.skip_below
            ):
                heapq.heappush(
                    heap,
                    (
                        int(vocabulary.priorities[merged_id]),
                        left,
                        right,
                        following[right],
                        merged_id,
                    ),
                )

        for position in range(size - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, successor, merged_id = heapq.heappop(heap)
            if (
                symbols[left] != _TOMBSTONE
                and following[left] == right
                and following[right] == successor
            ):
                symbols[left], symbols[right] = merged_id, _TOMBSTONE
                following[left], preceding[successor] = successor, left
                push_candidate(preceding[left], left)
                push_candidate(left, successor)
        self.symbols[start:end] = symbols[:-1]
