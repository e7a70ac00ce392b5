"""Candidate segment generation and span-level feature extraction for PII detection.

Every entity either contains an anchor (a digit, a literal or obfuscated at sign, a given name or a run of capitalised
words) or follows a title or name cue. Text further from every anchor than the maximum entity length cannot be part of
an entity, so only the passages around anchors are tokenized.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from frayscan.llm.semi_crf import N_BUCKETS, Lattice
from frayscan.llm.words import combine_hashes, ngram_hashes

MAX_ENTITY_TOKENS = 15
MAX_ENTITY_CHARS = 64

# Common given names and titles in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice Andrea Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elena Elizabeth Emily Emma "
    "Francisco Hans Isabel James Jane Javier Jean Jennifer John Jose Juan Julia Klaus Laura Linda Lucia Luis Maria "
    "Marie Mary Michael Michel Monika Nicolas Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan "
    "Susan Thomas Ursula William Wolfgang"
).split()
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Sr Sra".split()
NAME_CUES = ("by", "By", "from", "From", "dear", "Dear", "name is")

# These patterns must work in both Python and RE2, whose shared syntax has no Unicode uppercase character class.
_UPPERCASE_PATTERN = f"[{''.join(filter(str.isupper, map(chr, range(0x2000))))}]"
_WORD_TAIL_PATTERN = f"[A-Za-z\u00c0-\u1fff'’-]{{0,{MAX_ENTITY_CHARS}}}"
ANCHOR_PATTERN = (
    rf"[0-9@]|[\[(][aA][tT][\])]| dot |\b(?:{'|'.join(GIVEN_NAMES + TITLES)})\b"
    rf"|(?:\b(?:{'|'.join(NAME_CUES)}):?[ \t\r\n]+|{_UPPERCASE_PATTERN}{_WORD_TAIL_PATTERN} +)+{_UPPERCASE_PATTERN}"
)

_ANCHOR_REGEX = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN_REGEX = re.compile(r"[^\W_]+|\S")
_GIVEN_NAME_SET = frozenset(GIVEN_NAMES)
_CONTEXT_CHARS = 24
_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


class Passage(NamedTuple):
    """Token offsets and anchor flags for a contiguous region of text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    is_anchor: np.ndarray

    def part(self, token_slice: slice) -> Passage:
        return Passage(
            self.text,
            self.starts[token_slice],
            self.ends[token_slice],
            self.is_anchor[token_slice],
        )


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_DOUBLED_DIGITS)))


def extract_passages(text: str) -> Iterator[Passage]:
    anchors = np.array(
        [anchor.span() for anchor in _ANCHOR_REGEX.finditer(text)], np.int64
    ).reshape(-1, 2)
    margin = MAX_ENTITY_CHARS + _CONTEXT_CHARS
    for cluster in np.split(
        anchors, np.flatnonzero(anchors[1:, 0] - anchors[:-1, 1] > 2 * margin) + 1
    ):
        if len(cluster):
            tokens = _TOKEN_REGEX.finditer(
                text, max(cluster[0, 0] - margin, 0), cluster[-1, 1] + margin
            )
            starts, ends = np.array([token.span() for token in tokens]).T
            n_started = np.searchsorted(cluster[:, 0], ends)
            n_ended = np.searchsorted(cluster[:, 1], starts, "right")
            yield Passage(text, starts, ends, n_started > n_ended)


def build_lattice(passages: list[Passage]) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the lattice for the passages, and the start and end text offsets of the token preceding each node."""

    def concat_field(field: str) -> np.ndarray:
        return np.concatenate(
            [part for passage in passages for part in ([0], getattr(passage, field))]
            or [[0]]
        )

    starts = concat_field("starts")
    ends = concat_field("ends")
    n_anchors = np.cumsum(concat_field("is_anchor"))
    depths = np.concatenate(
        [np.arange(len(passage.starts) + 1) for passage in passages] or [[0]]
    )
    last, length = np.nonzero(depths[:, None] > np.arange(MAX_ENTITY_TOKENS))
    first = last - length
    is_candidate = (n_anchors[last] > n_anchors[first - 1]) & (
        ends[last] - starts[first] <= MAX_ENTITY_CHARS
    )
    # Also accept short segments just after an anchor, since a title anchors the name that follows it.
    is_candidate |= (
        n_anchors[first - 1] > n_anchors[np.maximum(first - 3, first - depths[first])]
    ) & (length < 3)
    first = first[is_candidate]
    last = last[is_candidate]

    token_features = [
        row
        for passage in passages
        for row in (_EMPTY_TOKEN_FEATURES, *_extract_token_features(passage))
    ] + [_EMPTY_TOKEN_FEATURES] * 2
    features = _span_features(np.array(token_features, np.int64), first, last)
    return Lattice(depths, last, last - first + 1, features), starts, ends


class _TokenFeatures(NamedTuple):
    word: int = 0
    shape: int = 0
    outline: int = 0
    gap: int = 2
    n_digits: int = 0
    luhn_as_is: int = 0
    luhn_shifted: int = 0
    is_word: int = 0
    is_at: int = 0
    is_beyond_byte: int = 0
    is_capitalised: int = 0


_EMPTY_TOKEN_FEATURES = _TokenFeatures()


def _extract_token_features(passage: Passage) -> Iterator[_TokenFeatures]:
    starts = passage.starts.tolist()
    for start, end in zip(starts, passage.ends.tolist()):
        prev_char = passage.text[start - 1] if start > starts[0] else "\n"
        yield _describe(
            passage.text[start : min(end, start + MAX_ENTITY_CHARS)],
            prev_char.isspace() + (prev_char == "\n"),
        )


@lru_cache(maxsize=1 << 16)
def _describe(token: str, gap: int) -> _TokenFeatures:
    """Compute token features. `outline` is the coarse word shape; `shape` also encodes digit count and given names."""
    digits = token if token.isascii() and token.isdigit() else ""
    if digits:
        outline, shape = "0", str(len(digits))
    elif token.isalpha():
        outline = "a" if token.islower() else "A" if token.isupper() else "Aa"
        shape = (
            "name"
            if token in _GIVEN_NAME_SET
            else token if token in TITLES or token in ("at", "dot") else outline
        )
    else:
        outline = shape = "a0" if token.isalnum() else token
    hashes = (
        zlib.crc32(value.encode())
        for value in (shape if digits else token.lower(), shape, outline)
    )
    checksums = luhn_sum(digits), luhn_sum(digits + "0")
    flags = (
        token.isalpha(),
        token.lower() in ("@", "at"),
        int(digits or 0) > 255,
        token[0].isupper(),
    )
    return _TokenFeatures(*hashes, gap, len(digits), *checksums, *flags)


def _span_features(
    token_features: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the hashed feature buckets of each segment from token `first` to token `last`, inclusive."""
    token = _TokenFeatures(*token_features.T)
    length = last - first + 1

    def span_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values)
        return prefix_sums[last] - prefix_sums[first - 1]

    def span_hash(token_classes: np.ndarray) -> np.ndarray:
        """Hash each segment's sequence of token classes and the gaps between them."""
        tail_hashes = np.zeros((MAX_ENTITY_TOKENS, len(token_classes)), np.uint64)
        for n, hashes in enumerate(
            ngram_hashes(
                (3 * token_classes + token.gap).view(np.uint64), MAX_ENTITY_TOKENS - 1
            ),
            1,
        ):
            tail_hashes[n, : len(hashes)] = hashes
        return tail_hashes[length - 1, first + 1].view(np.int64) + token_classes[first]

    n_digits = np.minimum(span_sum(token.n_digits), 24)
    n_words = span_sum(token.is_word)
    n_ats = span_sum(token.is_at)
    n_gaps = span_sum(token.gap > 0) - (token.gap[first] > 0)
    n_line_breaks = span_sum(token.gap > 1) - (token.gap[first] > 1)
    is_odd = np.cumsum(token.n_digits) % 2 == 1
    luhn_sums = [
        span_sum(np.where(is_odd == parity, token.luhn_as_is, token.luhn_shifted))
        for parity in (False, True)
    ]
    passes_luhn = np.where(is_odd[last], luhn_sums[1], luhn_sums[0]) % 10 == 0
    shape = span_hash(token.shape)
    outline = span_hash(token.outline)
    # The cue is the preceding word, skipping one non-word token such as a colon or full stop.
    cue = token.word[
        np.where(
            token.is_word[first - 1] | (token.word[first - 1] == 0),
            first - 1,
            first - 2,
        )
    ]

    features = (
        (length,),
        (shape,),
        (outline,),
        (outline, span_sum(token.is_beyond_byte) > 0),
        (n_digits, np.minimum(n_words, 3)),
        (n_digits, n_words > 0, passes_luhn),
        (n_ats, np.minimum(n_gaps, 6)),
        (n_line_breaks > 0,),
        (token.shape[first],),
        (token.word[last],),
        (token.word[first + (length > 1)], token.outline[first]),
        (token.shape[last], token.shape[last - (length > 1)], token.gap[last]),
        (cue,),
        (cue, token.outline[first]),
        (cue, span_sum(token.is_capitalised) == length, length > 1),
        (token.shape[first - 1], token.gap[first] > 0, token.outline[first]),
        (token.outline[last], token.gap[last + 1] > 0, token.shape[last + 1]),
        (token.gap[last + 1] > 0, token.outline[last + 1], token.gap[last + 2] > 0),
    )
    buckets = np.empty((len(first), len(features)), np.int32)
    for feature_index, parts in enumerate(features):
        hashes = np.full(len(first), feature_index + 1, np.uint64)
        for part in parts:
            hashes = combine_hashes(hashes, part.astype(np.uint64))
        buckets[:, feature_index] = hashes % np.uint64(N_BUCKETS)
    return buckets
