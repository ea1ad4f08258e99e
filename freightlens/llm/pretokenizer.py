r"""Vectorised pre-tokenization for byte-level BPE, without a regex engine.

BPE merges are applied within each pre-token. The pre-tokens are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class
defines a transition function of a small DFA. Function composition is associative, so a parallel
prefix scan computes the state before every code point in O(log n) array operations.
"""

import unicodedata

import numpy as np

# Character classes. The apostrophe classes start a one- or two-letter contraction suffix. The last
# whitespace before a word is LAST_SPACE if it is a space, else LAST_BLANK. END separates texts.
OTHER, LETTER, NUMBER, BLANK, END = range(5)
SHORT_APOSTROPHE, LONG_APOSTROPHE, LAST_SPACE, LAST_BLANK = range(5, 9)

# DFA states. States 0-3 represent a run of the character class with the same ID.
CLOSED, AFTER_SPACE, ONE_MORE_LETTER, TWO_MORE_LETTERS = range(4, 8)

_CLASSES, _STATES = range(9), range(8)
_CONTRACTIONS = {
    SHORT_APOSTROPHE: ("s", "t", "m", "d"),
    LONG_APOSTROPHE: ("re", "ve", "ll"),
}

# Unicode has letters and numbers in its first four planes only.
_ASSIGNED_PLANES = 4

# Hexadecimal code point ranges for Unicode's White_Space property and for the letters and numbers
# added in Unicode 16, which are missing from unicodedata before Python 3.14.
_CODE_POINT_RANGES = {
    BLANK: "9-d 20 85 a0 1680 2000-200a 2028-2029 202f 205f 3000",
    LETTER: "1c89-1c8a a7cb-a7cd a7da-a7dc 105c0-105f3 10d4a-10d65 10d6f-10d85 10ec2-10ec4 "
    "11380-11389 1138b 1138e 11390-113b5 113b7 113d1 113d3 11bc0-11be0 13460-143fa 16100-1611d "
    "16d40-16d6c 18cff 1e5d0-1e5ed 1e5f0",
    NUMBER: "10d40-10d49 116d0-116e3 11bf0-11bf9 16130-16139 16d70-16d79 1ccf0-1ccf9 1e5f1-1e5fa",
}


class PreTokenizer:
    """A table-driven DFA pre-tokenizer whose transition functions are encoded as integer IDs."""

    def __init__(self) -> None:
        self._classes = _build_code_point_classes()
        transitions = np.array(
            [
                [_transition(state, char_class) for char_class in _CLASSES]
                for state in _STATES
            ]
        )
        self._opens_piece = transitions[:, :, 1].astype(bool)

        # List each class's transition function first, then add their closure under composition.
        functions = [
            tuple(next_states) for next_states in transitions[:, :, 0].T.tolist()
        ]
        for first in functions:
            composed = {
                _compose_transitions(first, functions[char_class])
                for char_class in _CLASSES
            }
            functions.extend(sorted(composed - set(functions)))
        self._compose = np.array(
            [
                [functions.index(_compose_transitions(a, b)) for b in functions]
                for a in functions
            ],
            np.uint8,
        )
        self._state_after = np.array(
            [function[CLOSED] for function in functions], np.uint8
        )

    def piece_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token in concatenated valid UTF-8 texts."""
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        text_bounds = np.searchsorted(byte_offsets, text_offsets)
        classes = np.insert(self._classes[code_points], text_bounds, END)
        _apply_lookahead(classes, np.insert(code_points, text_bounds, 0))
        states = self._state_after[self._scan(classes)]
        is_start = self._opens_piece[states[:-1], classes[1:]]
        return byte_offsets[is_start[classes[1:] != END]]

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compose every prefix by recursively scanning pairs, then filling in the even indices."""
        if len(function_ids) < 2:
            return function_ids
        prefixes = function_ids.copy()
        prefixes[1::2] = self._scan(
            self._compose[function_ids[:-1:2], function_ids[1::2]]
        )
        prefixes[2::2] = self._compose[prefixes[1:-1:2], function_ids[2::2]]
        return prefixes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new pre-token."""
    if char_class == LETTER and state == TWO_MORE_LETTERS:
        return ONE_MORE_LETTER, False
    if char_class == LETTER and state == ONE_MORE_LETTER:
        return CLOSED, False
    if char_class in (OTHER, LETTER, NUMBER):
        return char_class, state not in (char_class, AFTER_SPACE)
    if char_class in _CONTRACTIONS and state in (OTHER, AFTER_SPACE):
        return OTHER, False
    if char_class in _CONTRACTIONS:
        return (
            ONE_MORE_LETTER if char_class == SHORT_APOSTROPHE else TWO_MORE_LETTERS
        ), True
    if char_class == BLANK:
        return BLANK, state != BLANK
    return AFTER_SPACE if char_class == LAST_SPACE else CLOSED, True


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _apply_lookahead(classes: np.ndarray, code_points: np.ndarray) -> None:
    """Reclassify whitespace and apostrophes in place based on the characters that follow."""
    last_whitespace = np.flatnonzero((classes[:-1] == BLANK) & (classes[1:] < BLANK))
    classes[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for char_class, suffixes in _CONTRACTIONS.items():
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = char_class


def _build_code_point_classes() -> np.ndarray:
    class_by_category = {"L": LETTER, "N": NUMBER}
    categories = map(unicodedata.category, map(chr, range(_ASSIGNED_PLANES << 16)))
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[: _ASSIGNED_PLANES << 16] = [
        class_by_category.get(category[0], OTHER) for category in categories
    ]
    for char_class, ranges in _CODE_POINT_RANGES.items():
        for first, _, last in (
            hex_range.partition("-") for hex_range in ranges.split()
        ):
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes
