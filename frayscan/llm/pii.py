"""PII detection with four strict regex patterns and a semi-Markov conditional random field (CRF).

Regex matches are always reported, regardless of the model. The CRF scores whole candidate segments and predicts
boundaries and entity kinds jointly, which adds what the patterns miss: obfuscated email addresses, national phone
formats, mistyped card numbers, account and social security numbers, birth dates, street addresses and names.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.batches import map_texts
from frayscan.llm.learning import fit_weights
from frayscan.llm.pii_features import (
    ANCHOR_PATTERN,
    Passage,
    build_lattice,
    luhn_sum,
    extract_passages,
)
from frayscan.llm.semi_crf import N_BUCKETS, Lattice, Segment, SemiCrf
from frayscan.llm.spans import SPANS_SCHEMA, Span, merge_spans, batch_contains_pattern
from frayscan.llm.tables import ScratchStore

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "ssn", "iban", "birthdate", "address", "person")

# These patterns are written to avoid catastrophic backtracking on any input.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The lattice size is approximate. Long passages are decoded in parts whose overlap is several entities long.
_LATTICE_TOKENS = 16_384
_PART_TOKENS = 1024
_OVERLAP_TOKENS = 64

_LEARNING_RATE = 0.5


def train_pii_model(
    examples: DataFrame, max_examples: int = 100_000, epochs: int = 3
) -> SemiCrf:
    """Train the CRF on rows of short `text` and labelled `spans`, each with a `kind` from `KINDS`, `start` and `end`.

    At most `max_examples` rows are used, sampled by hash. Spans that do not align with token boundaries or are not
    candidate segments are ignored. Empty input produces a model that detects nothing.
    """

    def compute_gradient(weights: np.ndarray, rows: list[dict]) -> np.ndarray:
        return SemiCrf(weights).gradient(*_encode_examples(rows))

    n_labels = len(KINDS) + 1
    with ScratchStore(examples.sparkSession, "pii-model") as scratch:
        train_df = scratch.store(
            examples.select("text", "spans")
            .orderBy(F.xxhash64("text"))
            .limit(max_examples)
        )
        return SemiCrf(
            fit_weights(
                train_df,
                compute_gradient,
                (N_BUCKETS + n_labels, n_labels),
                epochs,
                _LEARNING_RATE,
            )
        )


def find_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add `spans`, sorted by start: all regex matches, plus the entities from `model` not contained in a match.

    Offsets are in code points and can be applied with `spans.redact`. The full text of each row is scanned
    independently; null or empty text has no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: list[bytes]) -> Iterator[tuple]:
        candidate_rows = np.flatnonzero(
            batch_contains_pattern(texts, ANCHOR_PATTERN)
        ).tolist()
        candidate_texts = {
            row: texts[row].decode(errors="replace") for row in candidate_rows
        }
        entities = _decode_entities(broadcast_model.value, candidate_texts)
        for row in range(len(texts)):
            yield (
                (
                    merge_spans(
                        match_patterns(candidate_texts[row]), entities[row], KINDS
                    )
                    if row in candidate_texts
                    else []
                ),
            )

    return map_texts(docs, scan_batch, SPANS_SCHEMA)


def match_patterns(text: str) -> Iterator[Span]:
    """Yield spans for email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield Span("email", start, domain.end())
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if (
            14 <= len(digits := _extract_digits(match)) <= 19
            and luhn_sum(digits) % 10 == 0
        ):
            yield Span("card", *match.span())
    yield from (
        Span("phone", *match.span())
        for match in _PHONE_PATTERN.finditer(text)
        if 10 <= len(_extract_digits(match)) <= 15
    )


def _extract_digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))


def _encode_examples(examples: list[dict]) -> tuple[Lattice, list[Segment]]:
    passages, entities, n_nodes = [], [], 0
    for example in examples:
        for passage in extract_passages(example["text"] or ""):
            token_by_start, token_by_end = (
                dict(zip(offsets.tolist(), count()))
                for offsets in (passage.starts, passage.ends)
            )
            for span in example["spans"] or ():
                if span["start"] in token_by_start and span["end"] in token_by_end:
                    first = token_by_start[span["start"]]
                    last = token_by_end[span["end"]]
                    entities.append(
                        (
                            n_nodes + last + 1,
                            last - first + 1,
                            KINDS.index(span["kind"]) + 1,
                        )
                    )
            passages.append(passage)
            n_nodes += len(passage.starts) + 1
    return build_lattice(passages)[0], entities


def _decode_entities(model: SemiCrf, texts: dict[int, str]) -> dict[int, list[Span]]:
    entities = defaultdict(list)
    for batch in _batch_passages(texts):
        lattice, starts, ends = build_lattice([passage for _, passage, _ in batch])
        passage_indices = np.cumsum(lattice.depths == 0) - 1
        for (node, length, label), score in model.decode(lattice):
            row, _, valid_starts = batch[passage_indices[node]]
            if int(lattice.depths[node]) - length in valid_starts:
                span = Span(
                    KINDS[label - 1],
                    int(starts[node - length + 1]),
                    int(ends[node]),
                    False,
                    round(score, 3),
                )
                entities[row].append(span)
    return entities


def _batch_passages(
    texts: dict[int, str],
) -> Iterator[list[tuple[int, Passage, range]]]:
    """Yield batches of `(row index, passage part, valid entity start tokens)`; the token range excludes the overlap."""
    batch, n_tokens = [], 0
    for row, text in texts.items():
        for passage in extract_passages(text):
            for start in range(0, len(passage.starts), _PART_TOKENS):
                left_overlap = min(start, _OVERLAP_TOKENS)
                part = passage.part(
                    slice(start - left_overlap, start + _PART_TOKENS + _OVERLAP_TOKENS)
                )
                batch.append(
                    (row, part, range(left_overlap, left_overlap + _PART_TOKENS))
                )
                if (n_tokens := n_tokens + len(part.starts)) >= _LATTICE_TOKENS:
                    yield batch
                    batch, n_tokens = [], 0
    yield batch
