r"""Vectorised pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are exactly the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class. The pattern's two lookaheads refine that class, and a small
finite automaton then finds the piece boundaries. Each class is a state transition function and composition is
associative, so one parallel prefix scan (Ladner and Fischer, 1980) computes the states of a whole batch without a loop.
"""

import sys
import unicodedata
from functools import cache

import numpy as np

# The code points with the Unicode property White_Space.
WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 16.0. Python 3.13 ships with Unicode 15.1.
RECENT_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
)
RECENT_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
# Suffixes that form a single piece with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. A whitespace run followed by more text ends in LAST_SPACE for U+0020 and LAST_BLANK otherwise.
# An apostrophe before a contraction of one or two letters is QUOTE_1 or QUOTE_2.
CLASSES = LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2 = (
    range(8)
)
# Automaton states. OWED_1 and OWED_2 track the number of letters remaining in a contraction.
STATES = (
    BETWEEN,
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    OWED_1,
    OWED_2,
) = range(8)


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether a piece starts here. Symbols >= `len(CLASSES)` mark the start of a text."""
    if symbol >= len(CLASSES):
        return _transition(BETWEEN, symbol - len(CLASSES))
    if state in (OWED_1, OWED_2) and symbol == LETTER:
        return (OWED_1 if state == OWED_2 else BETWEEN), False
    if symbol in (QUOTE_1, QUOTE_2) and state not in (IN_OTHERS, AFTER_SPACE):
        return (OWED_1 if symbol == QUOTE_1 else OWED_2), True
    if symbol in (LAST_SPACE, LAST_BLANK):
        return (AFTER_SPACE if symbol == LAST_SPACE else BETWEEN), True
    if symbol == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return next_state, state not in (next_state, AFTER_SPACE)


class Pretokenizer:
    """A finite automaton with precomputed lookup tables for character classes and all transition compositions."""

    def __init__(self):
        self.classes = _build_code_point_classes()
        transition_table = [
            [_transition(state, symbol) for state in STATES]
            for symbol in range(2 * len(CLASSES))
        ]
        transitions = [tuple(state for state, _ in row) for row in transition_table]
        functions = list(dict.fromkeys(transitions))
        for current in functions:
            functions += sorted(
                {_compose(current, transition) for transition in transitions}
                - set(functions)
            )
        function_ids = {function: index for index, function in enumerate(functions)}

        self.function_of = np.array(
            [function_ids[transition] for transition in transitions], np.uint8
        )
        self.composed = np.array(
            [[function_ids[_compose(f, g)] for g in functions] for f in functions],
            np.uint8,
        )
        self.opens_piece = np.array(
            [
                [row[function[BETWEEN]][1] for row in transition_table]
                for function in functions
            ]
        )

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each piece in concatenated UTF-8 texts, followed by the total byte length."""
        if not len(data):
            return np.zeros(1, np.int64)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        symbols = self._symbols(
            code_points, np.searchsorted(byte_offsets, text_offsets)
        )
        prefix_functions = self._scan(self.function_of[symbols])
        # The wraparound from np.roll is harmless: a text's first symbol ignores the previous state.
        return np.append(
            byte_offsets[self.opens_piece[np.roll(prefix_functions, 1), symbols]],
            len(data),
        )

    def _symbols(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Classify code points, apply lookaheads within each text, and mark the start of each text."""
        symbols = self.classes[code_points]
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[text_offsets] = True

        whitespace_ends = np.flatnonzero(
            (symbols[:-1] == BLANK) & (symbols[1:] != BLANK) & ~is_boundary[1:-1]
        )
        symbols[whitespace_ends] = np.where(
            code_points[whitespace_ends] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        quote_positions = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            match_positions = quote_positions
            for offset, letter in enumerate(contraction, 1):
                match_positions = match_positions[
                    ~is_boundary[match_positions + offset]
                ]
                match_positions = match_positions[
                    code_points[match_positions + offset] == ord(letter)
                ]
            symbols[match_positions] = QUOTE_1 if len(contraction) == 1 else QUOTE_2
        symbols[is_boundary[:-1]] += len(CLASSES)
        return symbols

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill even indices."""
        if len(functions) < 2:
            return functions
        scanned = functions.copy()
        scanned[1::2] = self._scan(self.composed[functions[:-1:2], functions[1::2]])
        scanned[2::2] = self.composed[scanned[1:-1:2], functions[2::2]]
        return scanned


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _build_code_point_classes() -> np.ndarray:
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    category_codes = np.frombuffer(categories.encode(), "S1")
    classes = np.select(
        [category_codes == b"L", category_codes == b"N"], [LETTER, NUMBER], OTHER
    ).astype(np.uint8)
    for ranges, char_class in (
        (WHITE_SPACE, BLANK),
        (RECENT_LETTERS, LETTER),
        (RECENT_NUMBERS, NUMBER),
    ):
        for first, _, last in (bounds.partition("-") for bounds in ranges.split()):
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes


@cache
def pretokenizer() -> Pretokenizer:
    """Return the cached per-process `Pretokenizer` instance."""
    return Pretokenizer()
