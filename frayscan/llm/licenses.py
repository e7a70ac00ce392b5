"""Detect licence notices using conditional compression.

A block of text around a licensing keyword (a cue) is compressed once without a dictionary and once with each template
as a Zstandard raw dictionary. A template quoted in the block greatly reduces the compressed size, even if the block is
rewrapped or slightly reworded. Templates are ranked by that reduction and verified with a word-level diff, since
compression cannot tell that "version 2" or "not" matters more than any other word. The compressor can also miss a
match, so a low reduction never excludes a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.batches import map_texts
from frayscan.llm.license_templates import TEMPLATES, LICENSE_MODIFIER_WORDS, Template
from frayscan.llm.spans import batch_contains_pattern

# Every template must match this pattern, and its syntax must be valid in both Python and RE2.
CUE_PATTERN = r"(?i)licen[cs]e|rights\W+reserved|redistribut|permission|public\W+domain|creative\W+commons|\bcc\W*(?:by\b|0)"

_NOTICES_SCHEMA = (
    "notices array<struct<license string, start int, end int, reduction double,"
    " missing array<string>, added array<string>>>"
)
_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_ARTICLES = frozenset(("a", "an", "the"))
_MAX_TEMPLATE_CHARS = 8 << 20

_MAX_INSERTION_LENGTH = 12


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    reduction: float
    missing: list[str]
    added: list[str]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_difference: float = 0.2,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Add `notices`, in order of appearance, and `licenses`, their sorted distinct identifiers.

    Each notice has a `license`, `start` and `end` offsets in code points, and a `reduction`: the bytes saved by the
    template, as a fraction of the bytes it saves on its own text. It also lists the template words that are `missing`
    and the extra words `added`, which together are at most `max_difference` of the template's word count. Case,
    punctuation and articles are ignored.

    Each row's full text is scanned independently. A null or empty text has no notices.
    """
    templates = tuple(templates)
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError("the templates are too large to send to every task")
    if not all(re.search(cues, template.text) for template in templates):
        raise ValueError("every template must contain one of the cues")

    def scan_batch(texts: list[bytes]) -> Iterator[tuple]:
        scanner = _load_scanner(templates, max_difference, cues)
        for text, has_cue in zip(texts, batch_contains_pattern(texts, cues)):
            yield (scanner.notices(text.decode(errors="replace")) if has_cue else [],)

    scanned = map_texts(docs, scan_batch, _NOTICES_SCHEMA)
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("notices.license"))
    )


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and word-level comparison."""

    def __init__(self, template: Template) -> None:
        self.license = template.license
        self.words = _normalise(template.text)[0]
        numbers = (word for word in self.words if any(map(str.isdigit, word)))
        self.decisive = {
            *_normalise(template.decisive)[0],
            *numbers,
            *LICENSE_MODIFIER_WORDS,
        }
        self.required = self.decisive.intersection(self.words)
        content = _encode_words(self.words)
        self._compressor = _compressor(content)
        self._own_saving = max(
            len(_compressor(b"").compress(content))
            - len(self._compressor.compress(content)),
            1,
        )

    def reduction(self, block: bytes, baseline_size: int) -> float:
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._own_saving

    def compare(self, words: Sequence[str], reduction: float) -> Notice | None:
        """Return the template's best alignment in `words`, as word indices, with the missing and added words."""
        matcher = SequenceMatcher(None, words, self.words, autojunk=False)
        anchor = matcher.find_longest_match()
        if not anchor.size:
            return None
        # The notice must lie within the template's length of the longest match, plus some slack for insertions.
        slack = _MAX_INSERTION_LENGTH + len(self.words) // 5
        offset = max(anchor.a - anchor.b - slack, 0)
        matcher.set_seq1(words[offset : anchor.a - anchor.b + len(self.words) + slack])
        matches = matcher.get_matching_blocks()[:-1]
        aligned_pairs = [
            (offset + match.a + i, match.b + i)
            for match in matches
            for i in range(match.size)
        ]
        block_indices, template_indices = map(set, zip(*aligned_pairs))
        start = aligned_pairs[0][0]
        end = aligned_pairs[-1][0] + 1
        missing = [
            word for i, word in enumerate(self.words) if i not in template_indices
        ]
        added = [words[i] for i in range(start, end) if i not in block_indices]
        return Notice(self.license, start, end, round(reduction, 3), missing, added)


class _LicenseScanner:
    def __init__(
        self, templates: tuple[Template, ...], max_difference: float, cues: str
    ) -> None:
        self._references = list(map(_CompiledTemplate, templates))
        self._plain = _compressor(b"")
        self._max_difference = max_difference
        self._cues = re.compile(cues)
        self._margin = 2 * max(
            (len(template.text) for template in templates), default=0
        )
        # Bucket templates by length so that those of similar length share the same block.
        self._by_reach: dict[int, list[_CompiledTemplate]] = {}
        for template in self._references:
            radius = 1 << (len(template.words) * 5 // 4).bit_length()
            self._by_reach.setdefault(max(radius, 8), []).append(template)

    def notices(self, text: str) -> list[Notice]:
        """Find the notices in `text` by scanning a block centred on each cue that no earlier notice covers."""
        notices, last_end = [], 0
        for cue in self._cues.finditer(text):
            if cue.start() >= last_end:
                words, spans = _normalise(
                    text,
                    max(cue.start() - self._margin, last_end),
                    cue.end() + self._margin,
                )
                if notice := self._best_notice(
                    words, sum(end <= cue.start() for _, end in spans)
                ):
                    last_end = spans[notice.end - 1][1]
                    notices.append(
                        notice._replace(start=spans[notice.start][0], end=last_end)
                    )
        return notices

    def _best_notice(self, words: list[str], cue_index: int) -> Notice | None:
        """Return the verified match with the best word-match score among those overlapping the earliest-ending one."""
        candidates = []
        for radius, templates in self._by_reach.items():
            start = max(cue_index - radius, 0)
            block = _encode_words(words[start : cue_index + radius])
            baseline_size, block_words = len(self._plain.compress(block)), set(
                words[start : cue_index + radius]
            )
            eligible = (t for t in templates if self._could_confirm(block_words, t))
            candidates += [
                (t.reduction(block, baseline_size), t, start, cue_index + radius)
                for t in eligible
            ]

        verified = []
        for reduction, template, start, end in sorted(
            candidates, key=lambda entry: -entry[0]
        ):
            if (
                notice := template.compare(words[start:end], reduction)
            ) and self._confirms(notice, template):
                match_score = (
                    len(template.words) - 2 * len(notice.missing) - len(notice.added)
                )
                verified.append(
                    (
                        match_score,
                        notice._replace(
                            start=start + notice.start, end=start + notice.end
                        ),
                    )
                )
        earliest_end = min((notice.end for _, notice in verified), default=0)
        overlapping = [entry for entry in verified if entry[1].start < earliest_end]
        return max(overlapping, key=lambda entry: entry[0], default=(0, None))[1]

    def _could_confirm(
        self, block_words: set[str], template: _CompiledTemplate
    ) -> bool:
        """Check whether the block contains enough of the template's words to match.

        A word absent from the block is missing in every alignment, so this only rejects what `_confirms` would.
        """
        max_missing = self._max_difference * len(template.words)
        return (
            template.required <= block_words
            and sum(word not in block_words for word in template.words) <= max_missing
        )

    def _confirms(self, notice: Notice, template: _CompiledTemplate) -> bool:
        is_close = len(notice.missing) + len(
            notice.added
        ) <= self._max_difference * len(template.words)
        return (
            is_close
            and template.decisive.isdisjoint(notice.missing)
            and LICENSE_MODIFIER_WORDS.isdisjoint(notice.added)
        )


@lru_cache(maxsize=1)
def _load_scanner(
    templates: tuple[Template, ...], max_difference: float, cues: str
) -> _LicenseScanner:
    return _LicenseScanner(templates, max_difference, cues)


def _normalise(
    text: str, start: int = 0, end: int | None = None
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalised words, excluding articles, and their character spans."""
    matches = _WORD_PATTERN.finditer(text, start, len(text) if end is None else end)
    tokens = [
        (word, match.span())
        for match in matches
        if (word := match[0].lower()) not in _ARTICLES
    ]
    return [
        word.replace("licence", "license").removesuffix(".0") for word, _ in tokens
    ], [span for _, span in tokens]


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that leaves literals uncompressed, so size reflects matches rather than letter frequency."""
    dict_data = (
        zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
        if dictionary
        else None
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=12,
        write_content_size=False,
    )
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)
