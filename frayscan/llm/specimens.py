"""Synthetic examples generated from format templates, for training the scanners when no labelled data is available.

Real PII and live credentials must not be stored as training data, so the default models are trained on synthetic
examples in the same formats. Their filler words are sampled from the corpus being scanned.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.tables import sample_texts

_ALPHABETS = {
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64url": string.digits + string.ascii_letters + "-_",
}

# Common English words that supplement the vocabulary sampled from the corpus.
_COMMON_WORDS = (
    "the of and to in is for with on at by from as about after please account address application available "
    "configuration customer development document environment information international manager message number office "
    "report request response service settings support system team today update version website"
).split()

_PLACEHOLDER_PATTERN = re.compile(
    r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}|\{([^{}]*\|[^{}]*)\}"
)
_MAX_WORDS_PER_DOCUMENT = 10


class TemplateFiller:
    """Fills template placeholders with random values.

    `{hex:8}` and `{digit:2-4}` produce characters from an alphabet, `{number:1-31}` an integer in that range and `{a|b}`
    one of the given strings. `{word}` picks an entry from a named list; `{Word}` capitalises it and `{WORD}` uppercases it.
    """

    def __init__(self, seed: int, word_lists: Mapping[str, Sequence[str]]) -> None:
        self.random = Random(seed)
        self._lists = word_lists

    def fill(self, templates: Sequence[str]) -> str:
        return _PLACEHOLDER_PATTERN.sub(self._fill_slot, self.random.choice(templates))

    def _fill_slot(self, placeholder: re.Match) -> str:
        name, lower_bound, upper_bound, options = placeholder.groups()
        if options is not None:
            return self.random.choice(options.split("|"))
        if lower_bound is None:
            entry = self.random.choice(self._lists[name.lower()])
            return (
                entry.upper()
                if name.isupper()
                else entry.capitalize() if name.istitle() else entry
            )
        n = self.random.randint(int(lower_bound), int(upper_bound or lower_bound))
        return (
            str(n)
            if name == "number"
            else "".join(self.random.choices(_ALPHABETS[name], k=n))
        )


def sample_vocabulary(docs: DataFrame, sample_size: int = 500) -> list[str]:
    """Return common English words plus up to ten lowercase words from each of about `sample_size` documents."""
    words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"(?<!\S)\p{Ll}{1,40}(?!\S)"), 0)
    )
    shuffled_words = F.array_sort(
        F.transform(
            words, lambda word: F.struct(F.xxhash64("draw", word), word.alias("word"))
        )
    )
    words_df = sample_texts(docs, sample_size).select(
        F.explode(F.slice(shuffled_words["word"], 1, _MAX_WORDS_PER_DOCUMENT))
    )
    return _COMMON_WORDS * 20 + sorted(word for (word,) in words_df.collect())
