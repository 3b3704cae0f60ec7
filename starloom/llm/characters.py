"""Vectorized tokenization of text batches: word offsets, character classes and hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

# Character class bit flags. Whitespace has no bits set.
LOWER, UPPER, DIGIT, SENTENCE_END, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))
LETTER = LOWER | UPPER
VISIBLE = LETTER | DIGIT | SENTENCE_END | PUNCTUATION | SYMBOL

_SENTENCE_ENDS = ".!?…。！？।؟"
_SYMBOLIC_PUNCTUATION = "#%&*@/\\_{}•·§¶"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return 0
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character in _SENTENCE_ENDS:
        return SENTENCE_END
    return (
        PUNCTUATION
        if category[0] == "P" and character not in _SYMBOLIC_PUNCTUATION
        else SYMBOL
    )


# Both tables are indexed by UTF-16 code unit. Hashing lowercases each character and maps it to a byte.
_CHAR_CLASSES = np.array(
    [_classify_character(chr(unit)) for unit in range(1 << 16)], np.uint8
)
_CASE_FOLD_TABLE = np.array(
    [1 + ord(chr(unit).lower()[0]) % 255 for unit in range(1 << 16)], np.uint8
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """Tokenizes texts into runs of characters whose class matches ``class_mask``.

    Per-word attributes and method results are arrays in input order;
    ``text`` holds the index of each word's source text.
    """

    def __init__(self, texts: Sequence[str], class_mask: int) -> None:
        encoded = [f"{text}\n".encode("utf-16-le") for text in texts]
        padding = (" " * 8).encode("utf-16-le")
        code_units = np.frombuffer(b"".join([*encoded, padding]), "<u2")
        self._kinds = _CHAR_CLASSES.take(code_units)
        self._eight_from = np.ndarray(
            len(code_units) - 7, "<u8", _CASE_FOLD_TABLE.take(code_units), strides=(1,)
        )

        boundaries = np.flatnonzero(
            np.diff(self._kinds & class_mask > 0, prepend=False)
        )
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.lengths = self._ends - self._starts
        text_ends = np.cumsum([len(text) // 2 for text in encoded], dtype=np.int64)
        self.per_text = np.diff(np.searchsorted(self._starts, text_ends), prepend=0)
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight characters, ignoring case."""
        affix_lengths = np.minimum(self.lengths, 8)
        prefix = self._eight_from[self._starts] & _LOW_BYTE_MASKS[affix_lengths]
        suffix = (
            self._eight_from[self._ends - affix_lengths]
            & _LOW_BYTE_MASKS[affix_lengths]
        )
        return mix64(mix64(prefix) + suffix + self.lengths.astype(np.uint64))

    def stem_hashes(self, prefix_lengths: Sequence[int]) -> list[np.ndarray]:
        """Hash each word's prefix at each of the given lengths, which must be at most eight."""
        prefix = (
            self._eight_from[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        return [mix64(prefix & _LOW_BYTE_MASKS[length]) for length in prefix_lengths]

    def kinds(self) -> np.ndarray:
        """Return a bitmask of the character classes in each word."""
        boundaries = np.column_stack([self._starts, self._ends]).ravel()
        return np.bitwise_or.reduceat(self._kinds, boundaries)[::2]

    def kind_at(self, index: int) -> np.ndarray:
        """Return each word's character class at a Python-style ``index``, or 0 if out of range."""
        char_classes = self._kinds[(self._starts if index >= 0 else self._ends) + index]
        return np.where(self.lengths > max(index, -index - 1), char_classes, 0)

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values within each text, returning 0 for texts with no words."""
        return np.bincount(self.text, values, len(self.per_text)) / np.maximum(
            self.per_text, 1
        )
