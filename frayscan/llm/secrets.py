"""Secret detection using three strict regex patterns plus grammars inferred from labelled examples.

A probabilistic automaton is trained for each secret format and each non-secret token format. Every long token in the
corpus is a candidate, and is flagged if it is much more likely under some secret format than under any non-secret one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.automata import Automaton, infer_automata
from frayscan.llm.batches import map_texts
from frayscan.llm.spans import SPANS_SCHEMA, Span, merge_spans, batch_contains_pattern
from frayscan.llm.tables import ScratchStore

NON_SECRET_PREFIX = "ordinary"

_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
PATTERN_KINDS = tuple(_PATTERNS)

_MIN_VALUE_LENGTH = 6
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_.=-]{20,}"
_CANDIDATE_VALUE_PATTERN = re.compile(r"[^=]+={0,2}")

# The automata operate on character classes: digits, and hex and non-hex letters in each case. Punctuation is unchanged.
_CHAR_CLASS_TABLE = str.maketrans(
    string.digits + string.ascii_letters,
    "0" * 10 + "a" * 6 + "z" * 20 + "A" * 6 + "Z" * 20,
)

_PREFIX_LENGTH_RANGE = (3, 16)
_HEAD_SHARE, _HEAD_EXAMPLES = 0.1, 5
_MAX_EXAMPLE_LENGTH = 512


@dataclass(frozen=True)
class SecretModel:
    """Secret and non-secret automata. `heads` lists the fixed format prefixes, longest first; each is one symbol."""

    heads: Sequence[str]
    formats: Mapping[str, Automaton]
    ordinary: Sequence[Automaton]

    def judge(self, candidate: str, min_log_odds: float) -> tuple[str, float] | None:
        """Return the most likely format and its log odds over the best non-secret grammar, or None if below `min_log_odds`."""
        symbols = _token_to_symbols(candidate, self.heads)
        baseline = float("-inf")
        for automaton in self.ordinary:
            baseline = max(baseline, automaton.log_likelihood(symbols, baseline))
        threshold = baseline + min_log_odds
        format_scores = (
            (automaton.log_likelihood(symbols, threshold), name)
            for name, automaton in self.formats.items()
        )
        best = max(
            (entry for entry in format_scores if entry[0] >= threshold), default=None
        )
        return best and (best[1], best[0] - baseline)


def train_secret_model(
    examples: DataFrame, max_examples: int = 20_000, significance: float = 0.001
) -> SecretModel:
    """Infer a grammar per `format` from its `value` examples. Formats named `ordinary...` are the negative examples.

    At most `max_examples` distinct rows are used, sampled by hash. Rows with a null or with more than 512 characters
    are dropped. A smaller `significance` merges more states.
    """

    def encode_texts(texts: list[bytes]) -> Iterator[tuple]:
        return ((_token_to_symbols(text.decode(), prefixes),) for text in texts)

    valid_df = examples.select(
        F.col("format").alias("label"), F.col("value").alias("text")
    ).dropna()
    valid_df = valid_df.filter(F.length("text") <= _MAX_EXAMPLE_LENGTH).distinct()
    with ScratchStore(examples.sparkSession, "secret-model") as scratch:
        sample_df = scratch.store(
            valid_df.orderBy(F.xxhash64("label", "text")).limit(max_examples)
        )
        prefixes = _find_common_prefixes(sample_df)
        automata = infer_automata(
            map_texts(sample_df, encode_texts, "symbols array<string>"), significance
        )
    non_secret_automata = [
        automata.pop(name)
        for name in list(automata)
        if name.startswith(NON_SECRET_PREFIX)
    ]
    if automata and not non_secret_automata:
        raise ValueError(
            f"some examples must have a format that starts with {NON_SECRET_PREFIX!r}"
        )
    return SecretModel(prefixes, automata, non_secret_automata)


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_odds: float = 10.0
) -> DataFrame:
    """Add `spans`, sorted by start: all regex matches, plus model detections not contained in a regex match.

    The patterns match password, secret, token or API key assignments, cloud access keys and long hexadecimal strings.
    A model candidate is a run of 20 or more token characters; its kind is the predicted format and its score is the log
    odds. Offsets are in code points. Each row is scanned independently and in full; null or empty text has no spans.
    """

    def find_model_spans(text: str) -> Iterator[Span]:
        for candidate in re.finditer(_CANDIDATE_PATTERN, text):
            for value in _CANDIDATE_VALUE_PATTERN.finditer(text, *candidate.span()):
                token = value[0].rstrip(".")
                if re.match(_CANDIDATE_PATTERN, token) and (
                    prediction := model.judge(token, min_log_odds)
                ):
                    yield Span(
                        prediction[0],
                        value.start(),
                        value.start() + len(token),
                        False,
                        round(prediction[1], 3),
                    )

    def scan_texts(texts: list[bytes]) -> Iterator[tuple]:
        match_flags = batch_contains_pattern(texts, "|".join(_PATTERNS.values()))
        for raw_text, has_match, has_candidate in zip(
            texts, match_flags, batch_contains_pattern(texts, _CANDIDATE_PATTERN)
        ):
            text = (
                raw_text.decode(errors="replace") if has_match or has_candidate else ""
            )
            pattern_spans = match_patterns(text) if has_match else ()
            model_spans = find_model_spans(text) if has_candidate else ()
            yield (merge_spans(pattern_spans, model_spans, PATTERN_KINDS),)

    return map_texts(docs, scan_texts, SPANS_SCHEMA)


def match_patterns(text: str) -> Iterator[Span]:
    for kind, pattern in _PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            Span(kind, *match.span())
            for match in matches
            if len(match[1]) >= _MIN_VALUE_LENGTH
        )


def _token_to_symbols(token: str, prefixes: Sequence[str]) -> list[str]:
    prefix = next((prefix for prefix in prefixes if token.startswith(prefix)), "")
    return [prefix] * bool(prefix) + list(
        token[len(prefix) :].translate(_CHAR_CLASS_TABLE)
    )


def _find_common_prefixes(examples: DataFrame) -> list[str]:
    """Return the longest prefixes shared by at least 10% of a format's examples, excluding those extended by chance."""
    secrets_df = examples.filter(~F.col("label").startswith(NON_SECRET_PREFIX))
    lengths = F.sequence(*map(F.lit, _PREFIX_LENGTH_RANGE))
    prefixes = F.array_distinct(
        F.transform(lengths, lambda length: F.left("text", length))
    )
    counts_df = (
        secrets_df.select("label", F.explode(prefixes).alias("head"))
        .groupBy("label", "head")
        .count()
    )
    totals_df = secrets_df.groupBy("label").agg(F.count("*").alias("total"))
    is_common = F.col("count") >= F.greatest(
        F.col("total") * _HEAD_SHARE, F.lit(_HEAD_EXAMPLES)
    )
    counts = {
        (label, prefix): n
        for label, prefix, n, _ in counts_df.join(totals_df, "label")
        .filter(is_common)
        .collect()
    }
    fixed_prefixes = {
        prefix
        for (label, prefix), n in counts.items()
        if 2 * n > counts.get((label, prefix[:-1]), n)
    }
    longest = [
        prefix
        for prefix in fixed_prefixes
        if not any(
            other != prefix and other.startswith(prefix) for other in fixed_prefixes
        )
    ]
    return sorted(longest, key=lambda prefix: (-len(prefix), prefix))
