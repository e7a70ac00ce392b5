"""Per-document text metrics for quality rules and weak labellers."""

from __future__ import annotations

import operator
import string
from collections import Counter
from functools import cached_property

_SYMBOL_CHARS = b"#*$%&|<>"
_WHITESPACE = string.whitespace.encode()
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()

# In UTF-8, a non-ASCII character is one leading byte followed by continuation bytes.
_CONTINUATION = bytes(range(0x80, 0xC0))
_LEADING = bytes(range(0xC0, 0x100))

_PHRASE_WORDS = 5


class TextMetrics:
    """Lazily computed metrics for one text. Words are split on ASCII whitespace."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def word_counts(self) -> Counter[bytes]:
        return Counter(self.words)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words."""
        return len(self.data) - self.count(_WHITESPACE + _CONTINUATION)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(_SYMBOL_CHARS)

    @cached_property
    def n_letters(self) -> int:
        """Number of letters. Every non-ASCII character counts as one, to avoid penalising non-Latin scripts."""
        return self.count(_UPPER + _LOWER + _LEADING)

    @cached_property
    def n_capitals(self) -> int:
        return self.count(_UPPER)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_top_word(self) -> int:
        """Number of occurrences of the most frequent word."""
        return max(self.word_counts.values(), default=0)

    @cached_property
    def n_echoes(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any repeated 5-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_PHRASE_WORDS))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        ngram_counts = Counter(ngrams)
        total = 0
        covered_end = 0
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                total += start + _PHRASE_WORDS - max(start, covered_end)
                covered_end = start + _PHRASE_WORDS
        return total

    def count(self, byte_values: bytes) -> int:
        """Count the bytes of the text that appear in `byte_values`."""
        return len(self.data) - len(self.data.translate(None, byte_values))
