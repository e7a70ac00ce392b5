"""Test that benchmark passages are detected regardless of position or formatting, using JVM-only execution."""

import re
from random import Random

import pytest

from frayscan.llm import decontamination, queries, queries_sql
from frayscan.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.rows import assert_same_rows, select_fields, collect_rows


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def assert_contamination_marked(rows, items, window_size):
    item_ids_by_window = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for pos in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_window.setdefault(
                tuple(words[pos : pos + window_size]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for row in rows:
        words, hit_positions, item_ids = tokenize_words(row["text"]), set(), set()
        for pos, window in (
            (pos, tuple(words[pos : pos + n]))
            for pos in range(len(words))
            for n in lengths
        ):
            if window in item_ids_by_window:
                hit_positions.update(range(pos, pos + len(window)))
                item_ids |= item_ids_by_window[window] - {None}
        expected = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "item_ids": sorted(item_ids),
            "contaminated": bool(hit_positions),
        }
        assert select_fields(row, *expected) == expected
        assert [
            pos
            for span in row["hit_ranges"]
            for pos in range(span["start"], span["end"])
        ] == sorted(hit_positions)
        assert tokenize_words(row["clean_text"]) == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert hit_positions or row["clean_text"] == row["text"]


def test_query_matches_reference_sql(spark, sample):
    expected = sample.sql(queries_sql.CONTAMINATION_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_decontamination(spark, sample.dir), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_random_texts_and_items_of_varying_length(spark, max_broadcast_bytes):
    rng = Random(0)
    words = "a A b c é É 1".split()
    separators = [" ", ", ", "\n", "_"]

    def random_text(n_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    items = [(n, random_text(2 + n % 7)) for n in range(12)] + [
        (None, random_text(3)),
        (3, random_text(3)),
        (20, None),
        (21, "?!"),
    ]
    docs = documents(
        spark, [(n, "(" + random_text(rng.randint(0, 60))) for n in range(80)]
    )
    rows = collect_rows(
        mark_contamination(
            docs, documents(spark, items, "item_id"), 4, max_broadcast_bytes
        )
    )
    assert len(rows) == 80
    assert_contamination_marked(rows, items, 4)


def test_edge_case_rows(spark, odd_docs, no_docs):
    items = [
        (1, generate_text(5, 12)),
        (2, LONG_TEXT[-900:]),
        (3, "X!"),
        (4, generate_text(8, 60)),
    ]
    benchmark = documents(spark, items, "item_id")
    rows = collect_rows(mark_contamination(odd_docs, benchmark))
    assert len(rows) == len(EDGE_CASE_ROWS) and are_input_columns_preserved(rows)
    assert_contamination_marked(rows, items, 10)
    clean_rows = [
        select_fields(row, *odd_docs.columns) for row in rows if not row["contaminated"]
    ]
    assert len(clean_rows) == len(rows) - 5
    assert_same_rows(drop_contaminated(odd_docs, benchmark), clean_rows)
    assert mark_contamination(no_docs, benchmark).collect() == []
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    docs = documents(spark, [(1, "a b")])
    lengths = spark.sql("SELECT id AS opening, array(2) AS lengths FROM range(2)").hint(
        "broadcast"
    )
    decontamination._probe_windows(
        docs, 10, lengths, spark.range(2).toDF("hash").hint("broadcast")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Exchange hashpartitioning")
    )
