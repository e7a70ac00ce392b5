"""Test that the rule cascade gives the same result as evaluating every rule, and orders rules to minimise cost."""

import re
import time
from collections import Counter

from frayscan.llm import queries
from frayscan.llm.measures import TextMetrics
from frayscan.llm.quality_rules import RULES, RuleProfile, Rule, apply_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.rows import select_fields, collect_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    values = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return dict(zip(METRIC_COLUMNS, (*values, len(repeated_positions))))


def test_query_matches_reference_metrics_and_labels(
    spark, sample, sample_texts, is_good
):
    rows = collect_rows(queries.quality_rules(spark, sample.dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    for row in rows:
        text = sample_texts[row["doc_id"]]
        assert select_fields(row, *METRIC_COLUMNS) == reference_metrics(text)
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (
            not row["base_failed"]
            and not any(r.rejects(TextMetrics(text.encode())) for r in RULES)
        )
    labelled_rows = [
        row for row in rows if row["doc_id"] in is_good and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == is_good[row["doc_id"]] for row in labelled_rows
    ) >= 0.99 * len(labelled_rows)


def test_each_rule_rejects_low_quality_text_and_accepts_prose():
    # Synthetic text, deliberately corrupted to trigger each rule.
    words = generate_text(1, 40).split()
    invalid_text_by_rule = {
        "too_short": "a few words",
        "repeated_phrases": " ".join(words + words[:10]),
        "repeated_lines": "\n".join([" ".join(words)] + ["ok"] * 4),
        "stuttering": " ".join(word for word in words for _ in range(2)),
        "dominant_word": " buy ".join(words),
        "symbols": "## ".join(words),
        "few_letters": " ".join(map(str, range(100, 140))),
        "shouting": " ".join(words).upper(),
        "word_length": " ".join(word * 8 for word in words),
    }
    for rule in RULES:
        assert rule.rejects(TextMetrics(invalid_text_by_rule[rule.name].encode()))
        assert not rule.rejects(TextMetrics(generate_text(2, 40).encode()))


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    rejection_counts = {frozenset({0, 1}): 50, frozenset({2}): 10, frozenset(): 40}
    assert RuleProfile([10, 11, 100, 5], rejection_counts).best_order() == [0, 2, 3, 1]


def test_expensive_rule_runs_only_on_rows_passing_cheap_rule(spark):
    call_count = spark.sparkContext.accumulator(0)

    def expensive_predicate(metrics):
        call_count.add(1)
        time.sleep(0.005)
        return metrics.n_words != 3

    rules = [
        Rule("costly", expensive_predicate),
        Rule("cheap", lambda metrics: len(metrics.data) < 2),
    ]
    docs = documents(spark, [(n, "a b c" if n % 10 == 0 else "a") for n in range(1000)])
    result_df = apply_rules(docs, rules, sample_size=100)
    call_count.value = 0
    assert Counter(row["rejected_by"] for row in collect_rows(result_df)) == {
        "cheap": 900,
        None: 100,
    }
    assert call_count.value == 100


def test_edge_case_rows(odd_docs, no_docs):
    rows = collect_rows(apply_rules(odd_docs, report=METRIC_COLUMNS))
    assert len(rows) == len(EDGE_CASE_ROWS) and are_input_columns_preserved(
        rows, replaced=["kept"]
    )
    for row in rows:
        assert select_fields(row, *METRIC_COLUMNS) == reference_metrics(row["text"])
        assert row["kept"] == (row["n_words"] >= 60)
    assert apply_rules(no_docs).collect() == []
