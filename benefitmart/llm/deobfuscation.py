"""Normalise leetspeak, letter spacing and repeated characters with noisy-channel decoding.

Each input character has a few candidates: itself, a letter it may stand for, or deletion. These form a lattice,
and the Viterbi algorithm finds the path that minimises channel cost plus character model cost. As a result,
``h3ll0`` becomes ``hello`` only if the corpus has similar words, and ``mp3`` is unchanged. The model's history resets
at word boundaries, so only ambiguous words are decoded, vectorised across each batch.
"""

from array import array
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import DataFrame

from benefitmart.llm import arrays
from benefitmart.llm.batches import add_arrow_columns, as_strings
from benefitmart.llm.char_model import (
    BOUNDARY,
    HISTORY_BITS,
    SYMBOL_BITS,
    CharacterModel,
    symbol_table,
)

# Maps each leetspeak character to the letters it commonly replaces.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
}
# Characters inserted between letters to obfuscate a word.
SEPARATORS = ".-_*~/·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"

# Channel costs: the negative log-likelihood of each candidate, relative to keeping a letter unchanged.
_SUBSTITUTION_COST = 1.0
_KEEP_SIGN_AT_EDGE_COST = 1.0
_KEEP_DIGIT_AT_EDGE_COST = 3.0
_KEEP_LEET_IN_WORD_COST = 5.0
_BREAK_SPACED_WORD_COST = 4.0
_DROP_SEPARATOR_COST = 2.0
_DROP_FROM_PAIR_COST = 6.0
_DROP_FROM_RUN_COST = 0.5

_EMPTY_SYMBOL = -1
_MAX_GAP = 3
_LETTER, _DIGIT, _SIGN, _SEPARATOR, _SPACE = range(1, 6)


def deobfuscate(
    docs: DataFrame, model: CharacterModel, text: str = "text"
) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text. Null text becomes an empty string."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return add_arrow_columns(
        docs,
        [text],
        lambda texts: [restore_texts(as_strings(texts), model_bc.value)],
        "restored string",
    )


def restore_texts(texts: Sequence[str], model: CharacterModel) -> list[str]:
    """Return the most likely deobfuscated form of each text, in lowercase."""
    lines = [f"{text.lower()}\n" for text in texts]
    joined = "".join(lines)
    code_points = arrays.to_code_points(joined).copy()
    starts, lengths = _find_ambiguous_words(code_points)
    if len(starts):
        ambiguous_words = [
            joined[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        word_to_id = {}
        word_ids = [
            word_to_id.setdefault(word, len(word_to_id)) for word in ambiguous_words
        ]
        decoded, word_offsets = _viterbi_decode(list(word_to_id), model)
        code_points[arrays.concat_ranges(starts, lengths)] = decoded[
            arrays.concat_ranges(word_offsets[word_ids], lengths)
        ]
    text_offsets = arrays.offsets(arrays.lengths(lines))
    codes_per_text = (
        code_points[start : end - 1]
        for start, end in zip(text_offsets, text_offsets[1:])
    )
    return [
        arrays.from_code_points(codes[codes != _EMPTY_SYMBOL])
        for codes in codes_per_text
    ]


def build_lattice(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidate slots per character and their channel costs. Unused slots have infinite cost."""
    char_classes = _char_class_table()[code_points]
    wordlike = _is_wordlike(char_classes)
    is_interior = _before(wordlike) & _shift_left(wordlike)
    is_gap = _mark_letter_gaps(char_classes)
    is_repeat = wordlike & (code_points == np.roll(code_points, 1))

    candidates = np.full((len(code_points), 4), _EMPTY_SYMBOL, np.int32)
    costs = np.full((len(code_points), 4), np.inf)
    candidates[:, 0] = code_points
    is_leet = wordlike & (char_classes != _LETTER)
    is_sign = char_classes == _SIGN
    costs[:, 0] = np.select(
        [
            is_leet & is_interior & ~_shift_left(is_sign),
            char_classes == _DIGIT,
            is_sign & ~is_repeat,
            is_gap,
        ],
        [
            _KEEP_LEET_IN_WORD_COST,
            _KEEP_DIGIT_AT_EDGE_COST,
            _KEEP_SIGN_AT_EDGE_COST,
            _BREAK_SPACED_WORD_COST,
        ],
    )
    leet_positions = np.flatnonzero(is_leet)
    for leet_char, letters in LEET.items():
        positions = leet_positions[code_points[leet_positions] == ord(leet_char)]
        for slot, letter in enumerate(letters, 1):
            candidates[positions, slot], costs[positions, slot] = (
                ord(letter),
                _SUBSTITUTION_COST,
            )
    costs[:, 3] = np.select(
        [
            is_gap,
            (char_classes == _SEPARATOR) & is_interior,
            is_repeat & (_before(is_repeat) | _shift_left(is_repeat)),
            is_repeat,
        ],
        [0, _DROP_SEPARATOR_COST, _DROP_FROM_RUN_COST, _DROP_FROM_PAIR_COST],
        np.inf,
    )
    return candidates, costs


def _viterbi_decode(
    words: list[str], model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best candidate for each character, and each word's start offset in that array.

    A state is a word ID and the last four symbols emitted. A word's trailing newline merges its paths into one state.
    Words of any length are decoded in full, so each state's backpointer packs its predecessor and slot into one integer.
    """
    code_points = arrays.to_code_points("\n".join([*words, ""]))
    lengths = arrays.lengths(words)
    word_offsets = arrays.offsets(lengths + 1)[:-1]
    candidates, channel_costs = build_lattice(code_points)
    is_valid = np.isfinite(channel_costs)
    n_slots = channel_costs.shape[1]

    # Cache the costs, since a long run of repeated characters scores the same few n-grams at every step.
    @lru_cache(maxsize=16)
    def model_cost(ngrams: bytes) -> np.ndarray:
        return model.cost(np.frombuffer(ngrams, np.int64))

    word_id = np.arange(len(words))
    history = np.zeros(len(words), np.int64)
    cost = np.zeros(len(words))
    node = np.full(len(words), _EMPTY_SYMBOL, np.int64)
    backpointers = array("q")
    last_node = np.empty(len(words), np.int64)
    for step in range(lengths.max() + 1):
        path, slot = np.nonzero(is_valid.take(word_offsets[word_id] + step, axis=0))
        word_id, history = word_id[path], history[path]
        position = word_offsets[word_id] + step
        candidate = candidates[position, slot]
        ngram = history << SYMBOL_BITS | symbol_table()[candidate]
        is_emitted = candidate != _EMPTY_SYMBOL
        cost = (
            cost[path]
            + channel_costs[position, slot]
            + model_cost(ngram.tobytes()) * (is_emitted & (ngram != BOUNDARY))
        )
        in_word = ngram & (1 << SYMBOL_BITS) - 1 != BOUNDARY
        history = np.where(
            is_emitted, (ngram & (1 << HISTORY_BITS) - 1) * in_word, history
        )

        best = _best_path_per_state(word_id << HISTORY_BITS | history, cost)
        backpointers.frombytes((node[path[best]] * n_slots + slot[best]).tobytes())
        node = np.arange(len(backpointers) - len(best), len(backpointers))
        is_finished = lengths[word_id[best]] == step
        last_node[word_id[best[is_finished]]] = node[is_finished]
        best = best[~is_finished]
        node = node[~is_finished]
        word_id = word_id[best]
        history = history[best]
        cost = cost[best]

    decoded = np.empty(len(code_points), np.int32)
    backpointer_array = np.frombuffer(backpointers, np.int64)
    position, node = word_offsets + lengths, last_node
    while len(position):
        node, slot = np.divmod(backpointer_array[node], n_slots)
        decoded[position] = candidates[position, slot]
        position = position[node != _EMPTY_SYMBOL] - 1
        node = node[node != _EMPTY_SYMBOL]
    return decoded, word_offsets


def _best_path_per_state(states: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-cost path for each state, taking the first on ties."""
    order = np.argsort(states, kind="stable")
    states, cost = states[order], cost[order]
    starts = arrays.run_starts(states)
    min_indices = np.flatnonzero(
        cost
        == np.repeat(
            np.minimum.reduceat(cost, starts), np.diff(starts, append=len(cost))
        )
    )
    return order[min_indices[arrays.run_starts(states[min_indices])]]


def _find_ambiguous_words(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and length of each word with a letter and multiple decodings. Spaced letters form one word."""
    char_classes = _char_class_table()[code_points]
    wordlike = _is_wordlike(char_classes)
    is_gap = _mark_letter_gaps(char_classes)
    is_inner_separator = (
        (char_classes == _SEPARATOR) & _before(wordlike) & _shift_left(wordlike)
    )
    is_ambiguous = (
        is_gap
        | is_inner_separator
        | wordlike
        & ((char_classes != _LETTER) | (code_points == np.roll(code_points, 1)))
    )
    boundaries = np.flatnonzero(
        np.append(True, ~(wordlike | is_gap | is_inner_separator))
    )
    word_ids = np.searchsorted(boundaries, np.flatnonzero(is_ambiguous), side="right")
    word_ids = word_ids[arrays.run_starts(word_ids)]
    starts = boundaries[word_ids - 1]
    lengths = boundaries[word_ids] - boundaries[word_ids - 1] - 1
    has_letter = (
        arrays.run_sums(
            char_classes[arrays.concat_ranges(starts, lengths)] == _LETTER, lengths
        )
        > 0
    )
    return starts[has_letter], lengths[has_letter]


def _mark_letter_gaps(char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of the gaps in runs of three or more isolated characters, as in ``w o r d`` or ``w.o.r.d``."""
    is_letter_or_digit = (char_classes == _LETTER) | (char_classes == _DIGIT)
    isolated = np.flatnonzero(
        _is_wordlike(char_classes)
        & ~_before(is_letter_or_digit)
        & ~_shift_left(is_letter_or_digit)
    )
    starts = isolated[:-1] + 1
    lengths = np.diff(isolated) - 1
    lengths[lengths > _MAX_GAP] = 0
    gap_classes = char_classes[arrays.concat_ranges(starts, lengths)]
    is_gap = (lengths > 0) & (
        arrays.run_sums((gap_classes == _SPACE) | (gap_classes == _SEPARATOR), lengths)
        == lengths
    )
    is_gap &= _before(is_gap) | _shift_left(is_gap)
    gap_mask = np.zeros(len(char_classes), bool)
    gap_mask[arrays.concat_ranges(starts[is_gap], lengths[is_gap])] = True
    return gap_mask


def _is_wordlike(char_classes: np.ndarray) -> np.ndarray:
    return (char_classes >= _LETTER) & (char_classes <= _SIGN)


def _before(mask: np.ndarray) -> np.ndarray:
    return np.append(False, mask)[:-1]


def _shift_left(mask: np.ndarray) -> np.ndarray:
    return np.append(mask, False)[1:]


@cache
def _char_class_table() -> np.ndarray:
    table = np.array([0, _LETTER], np.uint8)[
        arrays.build_char_class_table([r"[\p{L}\p{M}]"])
    ]
    table[arrays.to_code_points("".join(LEET))] = _DIGIT
    # Unlike the other leetspeak characters, these often appear next to words in ordinary text.
    table[arrays.to_code_points("!|+(")] = _SIGN
    table[arrays.to_code_points(SEPARATORS)] = _SEPARATOR
    table[ord(" ")] = _SPACE
    return table
