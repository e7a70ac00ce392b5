"""Typed text spans reported by the PII and secret scanners, with helpers to merge, format and redact them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from frayscan.llm.tables import let

SPANS_SCHEMA = "spans array<struct<kind string, start int, end int, by_pattern boolean, score double>>"


class Span(NamedTuple):
    """The code point range [`start`, `end`), detected either by a regex pattern or by a model with the given `score`."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True
    score: float | None = None


def merge_spans(
    pattern_spans: Iterable[Span], model_spans: Iterable[Span], kinds: Sequence[str]
) -> list[Span]:
    """Return all `pattern_spans` plus the `model_spans` not contained in one, sorted by start, then by `kinds` order."""
    kind_order = {kind: index for index, kind in enumerate(kinds)}
    spans = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = [0, *accumulate((span.end for span in spans), max)]
    spans += [
        span
        for span in model_spans
        if max_ends[bisect_left(starts, span.start + 1)] < span.end
    ]
    return sorted(
        spans,
        key=lambda span: (
            span.start,
            kind_order.get(span.kind, len(kind_order)),
            span.end,
        ),
    )


def batch_contains_pattern(texts: list[bytes], pattern: str) -> list[bool]:
    """Return whether each text contains `pattern`. This linear-time prefilter lets most texts skip Python's slower `re`."""
    return pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), pattern
    ).to_pylist()


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated list of `kind:start:end`."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[kind]`. Spans must be sorted by start; overlapping ones share one placeholder."""
    initial_state = F.struct(F.lit(0).alias("done"), F.lit("").alias("output"))

    def redact_characters(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(state: Column, span: Column) -> Column:
            placeholder = F.format_string("[%s]", span["kind"])
            redacted = F.concat(
                state["output"], substring(state["done"], span["start"]), placeholder
            )
            output = F.when(span["start"] >= state["done"], redacted).otherwise(
                state["output"]
            )
            return F.struct(
                F.greatest(state["done"], span["end"]).alias("done"),
                output.alias("output"),
            )

        def append_remainder(state: Column) -> Column:
            return F.concat(
                state["output"], substring(state["done"], F.size(characters))
            )

        return F.aggregate(spans, initial_state, redact_span, append_remainder)

    return F.when(
        F.size(spans) > 0, let(F.split(text, ""), redact_characters)
    ).otherwise(text)
