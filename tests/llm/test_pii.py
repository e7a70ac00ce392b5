"""Test that the semi-Markov CRF is exact on small lattices and accurate on unseen text. All PII here is synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frayscan.llm import pii, queries
from frayscan.llm.pii_examples import generate_synthetic_examples
from frayscan.llm.semi_crf import N_BUCKETS, Lattice, SemiCrf
from frayscan.llm.spans import redact
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_text,
    documents,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.rows import collect_rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits)) % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def examples(sample_docs):
    return (
        generate_synthetic_examples(sample_docs, 7000)
        .withColumn("is_held_out", F.crc32("text") % 7 == 0)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def model(examples):
    return pii.train_pii_model(examples.filter("NOT is_held_out"))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.._-+ (é019", "25", "000", "b.c", "1.2.", "4111 1111 ", "+4912345"]
        ),
        max_size=25,
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in pii.match_patterns(text)] == reference_matches(text)


def test_decoding_and_gradient_match_brute_force_enumeration():
    rng, n_tokens = np.random.default_rng(3), 5
    candidates = [
        (end, length)
        for end in range(1, n_tokens + 1)
        for length in (1, 2, 3)
        if length <= end
    ]
    lattice = Lattice(
        np.arange(n_tokens + 1),
        *np.array(candidates).T,
        np.arange(len(candidates))[:, None],
    )
    crf = SemiCrf(rng.normal(size=(N_BUCKETS + 3, 3)))

    def enumerate_labellings(end):
        if not end:
            yield []
        for length, label in [
            (1, 0),
            *((length, label) for length in (1, 2, 3) for label in (1, 2)),
        ]:
            if length <= end:
                yield from (
                    [*prefix, (end, length, label)]
                    for prefix in enumerate_labellings(end - length)
                )

    def get_weight_indices(segments):
        labels = [0, *(label for _, _, label in segments), 0]
        transitions = [
            (N_BUCKETS + prev_label, next_label)
            for prev_label, next_label in zip(labels, labels[1:])
        ]
        return transitions + [
            (candidates.index((end, length)), label)
            for end, length, label in segments
            if label
        ]

    labellings = list(enumerate_labellings(n_tokens))
    potentials = np.exp(
        [
            sum(crf.weights[idx] for idx in get_weight_indices(segments))
            for segments in labellings
        ]
    )
    best_labelling = labellings[potentials.argmax()]
    entities = [segment for segment in best_labelling if segment[2]]
    assert sorted(segment for segment, _ in crf.decode(lattice)) == entities != []

    expected = np.zeros_like(crf.weights)
    for segments, weight in [
        *zip(labellings, potentials / potentials.sum()),
        (best_labelling, -1),
    ]:
        for idx in get_weight_indices(segments):
            expected[idx] += weight
    assert np.allclose(crf.gradient(lattice, entities), expected, atol=1e-5)


def test_held_out_precision_and_recall(examples, model):
    rows = collect_rows(
        pii.find_pii(
            examples.filter("is_held_out").withColumnRenamed("spans", "true"), model
        )
    )
    true_spans, predicted_spans = (
        {
            (n, span["kind"], span["start"], span["end"])
            for n, row in enumerate(rows)
            for span in row[column]
        }
        for column in ("true", "spans")
    )
    assert (
        len(true_spans & predicted_spans)
        >= 0.95 * max(len(true_spans), len(predicted_spans))
        > 500
    )


def test_redacts_handwritten_examples(spark, model):
    cases = {
        "Write to jo.doe [at] example [dot] org today.": "Write to [email] today.",
        "😀 Call (202) 555-0143, or +44 20 7946 0000.": "😀 Call [phone], or [phone].",
        "Maria Testerson, born 3/7/1981, lives at 12 Elm Street.": "[person], born [birthdate], lives at [address].",
        "Ask Dr. Exampleton about SSN 000-12-3456 soon": "Ask Dr. [person] about SSN [ssn] soon",
        "paid with 4111 1111 1111 1112 from 192.0.2.1": "paid with [card] from [ip]",
        "Version 2.0 shipped on 3/7/2021 in 1,250,000 lines.": "Version 2.0 shipped on 3/7/2021 in 1,250,000 lines.",
    }
    scanned_df = pii.find_pii(documents(spark, list(enumerate(cases))), model)
    assert (
        collect_by_text(
            scanned_df.withColumn("redacted", redact(F.col("text"), F.col("spans"))),
            "redacted",
        )
        == cases
    )


def test_detects_unseen_names_after_context_cue(spark, model):
    names = ["Priya Raman", "JOHN SMITH", "Łukasz Öztürk", "Ngozi T. Exampleton"]
    cues = ["Dear", "written by", "a letter from"]
    cases = {
        f"{cue} {name}, with thanks": f"{cue} [person], with thanks"
        for cue in cues
        for name in names
    }
    cases |= {
        text: text
        for text in ["see the Annual Report for more", "PLEASE READ THIS FIRST"]
    }
    scanned_df = pii.find_pii(documents(spark, list(enumerate(cases))), model)
    assert (
        collect_by_text(
            scanned_df.withColumn("redacted", redact(F.col("text"), F.col("spans"))),
            "redacted",
        )
        == cases
    )


def test_model_trained_on_custom_labels_detects_names_without_known_cue(spark):
    names = [generate_text(n, 2).title() for n in range(200)]
    rows = [
        (f"the patient {name} is well", [("person", 12, 12 + len(name))])
        for name in names
    ]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    docs = documents(spark, [(1, "the patient Priya Raman is well")])
    [row] = collect_rows(pii.find_pii(docs, pii.train_pii_model(labelled_df)))
    assert [(span["kind"], span["start"], span["end"]) for span in row["spans"]] == [
        ("person", 12, 23)
    ]


def test_query_matches_reference(spark, sample, sample_texts):
    rows = collect_rows(queries.personal_data(spark, sample.dir))
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row["doc_id"]]
        matches = sorted(reference_matches(text), key=lambda match: match[1])
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(m[0] == kind for m in matches) for kind in PATTERNS
        ]
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        assert bool(row["spans"]) == bool(
            matches or re.search("[0-9]{16} | [0-9]{16}|555-", text)
        )


def test_edge_case_rows(spark, odd_docs, no_docs, model):
    rows = collect_rows(pii.find_pii(odd_docs, model))
    assert [row["spans"] for row in rows] == [[]] * len(
        EDGE_CASE_ROWS
    ) and are_input_columns_preserved(rows, replaced=["spans"])
    assert pii.find_pii(no_docs, model).collect() == []

    expected_counts = {
        LONG_TEXT + " a@b.example": 1,
        "call 202-555-0143 now, " * 1000: 1000,
        "7" * 50_000 + ".1.1.1": 0,
    }
    spans_by_text = collect_by_text(
        pii.find_pii(documents(spark, list(enumerate(expected_counts))), model), "spans"
    )
    assert {
        text: len(spans) for text, spans in spans_by_text.items()
    } == expected_counts
