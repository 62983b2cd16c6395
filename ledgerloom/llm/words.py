"""Tokenize a batch of texts into hashed words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# Tokenization uses about 40 bytes of memory per character, so tasks process text in batches of this size.
TEXT_BYTES_PER_BATCH = 1 << 19


class Words(NamedTuple):
    """Columnar representation of the words in a batch of texts, in input order."""

    counts: np.ndarray  # number of words per text
    starts: np.ndarray  # offset of each word in its text, in code points
    lengths: np.ndarray
    firsts: np.ndarray  # offset of each word in ``letters``
    letters: np.ndarray  # normalized code points of all words, each incremented by one
    sums: np.ndarray  # prefix sums of the hashes of (character, position in word)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return self.sums[self.firsts + lengths] - self.sums[self.firsts]


def unspaced(character: str) -> str:
    """Treat ASCII whitespace as a separator, and lowercase only A to Z."""
    if character in " \t\n\v\f\r":
        return ""
    return character.lower() if character.isascii() else character


def alphanumeric(character: str) -> str:
    """Lowercase Unicode letters and digits, and treat any other character as a separator."""
    return character.lower()[0] if character.isalnum() else ""


def alphabetic(character: str) -> str:
    """Lowercase Unicode letters, and treat any other character as a separator."""
    return character.lower()[0] if character.isalpha() else ""


def split_words(texts: Sequence[bytes], normalize: Callable[[str], str]) -> Words:
    """Tokenize UTF-8 texts. ``normalize`` returns a character's normalized form, or an empty string for a separator."""
    decoded = [text.decode("utf-8", "surrogateescape") for text in texts]
    code_points = np.frombuffer(
        "\n".join([*decoded, ""]).encode("utf-32-le", "surrogatepass"), np.uint32
    )
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [
        ord(char) + 1 if char else 0 for char in map(normalize, map(chr, alphabet))
    ]
    normalized = lookup_table.take(code_points)
    is_word_char = normalized != 0
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    word_chars = normalized[is_word_char]
    prefix_sums = np.zeros(len(word_chars) + 1, np.uint64)
    np.cumsum(mix64(concat_ranges(0, lengths) << 21 | word_chars), out=prefix_sums[1:])
    text_offsets = lengths_to_offsets([len(text) + 1 for text in decoded])
    counts = np.diff(np.searchsorted(starts, text_offsets))
    return Words(
        counts,
        starts - np.repeat(text_offsets[:-1], counts),
        lengths,
        lengths_to_offsets(lengths)[:-1],
        word_chars,
        prefix_sums,
    )
