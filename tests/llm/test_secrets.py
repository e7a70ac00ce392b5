"""Tests for grammar inference by state merging and for detecting unseen tokens. All credentials are synthetic."""

import hashlib
import re
from math import exp
from random import Random

import pytest
from pyspark.sql import functions as F

from frayscan.llm import queries, secrets
from frayscan.llm.automata import infer_automata
from frayscan.llm.secret_examples import generate_synthetic_credentials
from frayscan.llm.specimens import TemplateFiller
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_text,
    documents,
    are_input_columns_preserved,
)
from tests.support.rows import collect_rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_matches(text):
    matches = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


@pytest.fixture(scope="module")
def examples(sample_docs):
    return (
        generate_synthetic_credentials(sample_docs, 150)
        .withColumn("is_held_out", F.crc32("value") % 5 == 0)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def model(examples):
    return secrets.train_secret_model(examples.filter("NOT is_held_out"))


def test_state_merging_recovers_small_automaton(spark):
    rng = Random(0)
    sequences = [
        ("x", list("a" + "bc" * int(rng.expovariate(0.69315)) + "d"))
        for _ in range(3000)
    ]
    [automaton] = infer_automata(
        spark.createDataFrame(sequences, "label string, symbols array<string>"), 0.001
    ).values()
    assert len(automaton.moves) == 4
    assert exp(automaton.log_likelihood("abcbcd")) == pytest.approx(1 / 8, abs=0.01)
    assert automaton.log_likelihood("a" + "bc" * 16 + "d") > automaton.log_likelihood(
        "acbd"
    )


def test_detects_held_out_credentials_and_ignores_non_secrets(examples, model):
    rows = [
        row
        for row in collect_rows(examples.filter("is_held_out"))
        if len(row["value"]) >= 20
    ]
    predictions = [
        (row["format"], (model.judge(row["value"], 10.0) or [None])[0]) for row in rows
    ]
    non_secret_predictions = [
        predicted
        for label, predicted in predictions
        if label.startswith(secrets.NON_SECRET_PREFIX)
    ]
    credential_hits = [
        predicted == label
        for label, predicted in predictions
        if not label.startswith(secrets.NON_SECRET_PREFIX)
    ]
    assert sum(credential_hits) >= 0.97 * len(credential_hits) > 300
    assert (
        non_secret_predictions.count(None) >= 0.99 * len(non_secret_predictions) > 100
    )


def test_find_secrets_returns_expected_spans(spark, model):
    token = TemplateFiller(1, {}).fill(["ghp_{base62:36}"])
    cases = {
        f"é😀 use {token}.": [("github", 7, 47)],
        f"export AUTHORIZATION={token}": [("github", 21, 61)],
        f"Token: {token}": [("assign", 0, 47)],
        "see internationalization_settings in src/main/resources/application.yaml": [],
        f"{LONG_TEXT} {token}": [("github", len(LONG_TEXT) + 1, len(LONG_TEXT) + 41)],
    }
    spans_by_text = collect_by_text(
        secrets.find_secrets(documents(spark, list(enumerate(cases))), model), "spans"
    )
    assert [
        [(s["kind"], s["start"], s["end"]) for s in spans_by_text[text]]
        for text in cases
    ] == list(cases.values())


def test_pattern_spans_match_reference_on_random_texts(spark, model):
    fragments = [
        "Token",
        "api_Key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "x",
        "é",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=15)) for _ in range(2000)]
    for text, spans in collect_by_text(
        secrets.find_secrets(documents(spark, list(enumerate(texts))), model), "spans"
    ).items():
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans if s["by_pattern"]
        ] == reference_matches(text)


def test_secret_scan_query_matches_reference(spark, sample, sample_texts):
    rows = collect_rows(queries.secret_scan(spark, sample.dir))
    assert len(rows) == len(sample_texts) and any(row["spans"] for row in rows)
    for row in rows:
        matches = reference_matches(sample_texts[row["doc_id"]])
        assert row["spans"] == ",".join(":".join(map(str, match)) for match in matches)
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(m[0] == kind for m in matches) for kind in PATTERNS
        ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    rows = collect_rows(secrets.find_secrets(odd_docs, model))
    assert [row["spans"] for row in rows] == [[]] * len(
        EDGE_CASE_ROWS
    ) and are_input_columns_preserved(rows, replaced=["spans"])
    assert secrets.find_secrets(no_docs, model).collect() == []
    assert (
        generate_synthetic_credentials(no_docs, 1).filter("value IS NOT NULL").count()
        > 0
    )
