"""Test the suffix array and line deduplication against brute-force reference implementations."""

from os.path import commonprefix
from random import Random

import pytest

from frayscan.llm import queries
from frayscan.llm.line_dedup import drop_repeated_lines
from frayscan.llm.suffix_array import find_longest_previous_factors, build_suffix_array
from frayscan.llm.tables import ScratchStore
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.rows import collect_rows


def reference_dedup(texts, min_lines=1, min_chars=0):
    """Deduplicate lines by matching each suffix, in document order, against a trie of all earlier suffixes."""
    trie, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (line_no, trimmed)
            for line_no, line in enumerate(lines)
            if (trimmed := line.strip(" \t\r\v\f"))
        ]
        for start in range(len(non_blank_lines)):
            node, run = trie, []
            for line_no, line in non_blank_lines[start:]:
                run += [(line_no, line)] * (line in node)
                node = node.setdefault(line, {})
            if (
                run
                and len(run) >= min_lines
                and sum(len(line) for _, line in run) >= min_chars
            ):
                removed.update(range(run[0][0], run[-1][0] + 1))
        results[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ), len(removed)
    return results


def collect_dedup_results(df):
    return {
        row["doc_id"]: (row["text"], row["n_removed_lines"]) for row in collect_rows(df)
    }


def test_suffix_array_lcp_and_longest_previous_factors(spark):
    rng = Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(20)] + [
        [0] * 20,
        [0, 1] * 9,
    ]
    suffixes = sorted(
        (symbols[pos:], n, pos)
        for n, symbols in enumerate(sequences)
        for pos in range(len(symbols))
    )
    with ScratchStore(spark, "test") as scratch:
        sequences_df = spark.createDataFrame(
            list(enumerate(sequences)), "sequence long, symbols array<long>"
        )
        suffix_array_df = build_suffix_array(scratch.store(sequences_df), scratch)
        entries = [tuple(row) for row in suffix_array_df.orderBy("place").collect()]
        matches = sorted(
            map(
                tuple,
                find_longest_previous_factors(
                    suffix_array_df, scratch, block_size=8
                ).collect(),
            )
        )

    lcps = [0] + [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert entries == [
        (rank, n, pos, lcps[rank]) for rank, (_, n, pos) in enumerate(suffixes)
    ]
    assert matches == sorted(
        (
            *location,
            max(
                (
                    len(commonprefix([symbols, other]))
                    for other, *other_location in suffixes
                    if other_location < location
                ),
                default=0,
            ),
        )
        for symbols, *location in suffixes
    )


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "max_broadcast_bytes"), [(3, 0, 1 << 20), (1, 12, 0)]
)
def test_random_documents(spark, min_lines, min_chars, max_broadcast_bytes):
    rng = Random(min_lines)
    lines = ["a", "bb", " bb\r", "cccc", "", "a much longer line"]
    texts = {
        n: "\n".join(
            rng.choice([*lines, f"only {n} {i}"]) for i in range(rng.randint(0, 25))
        )
        for n in range(60)
    }
    texts |= {100 + n: texts[3] for n in range(30)}
    deduped_df = drop_repeated_lines(
        documents(spark, texts.items()), min_lines, min_chars, max_broadcast_bytes
    )
    assert collect_dedup_results(deduped_df) == reference_dedup(
        texts, min_lines, min_chars
    )


def test_keeps_only_first_occurrence_of_short_lines(spark):
    texts = {1: "Home\nfirst\n-", 2: "Home\nsecond\n-", 3: "third\nok\nfourth\n ok"}
    deduped_df = drop_repeated_lines(documents(spark, texts.items()))
    assert collect_dedup_results(deduped_df) == {
        1: (texts[1], 0),
        2: ("second", 2),
        3: ("third\nok\nfourth", 1),
    }


def test_query_matches_reference(spark, sample, sample_texts):
    expected = reference_dedup(sample_texts)
    assert collect_dedup_results(queries.line_dedup(spark, sample.dir)) == expected
    assert 0 < sum(n_removed > 0 for _, n_removed in expected.values()) < len(expected)


def test_edge_case_rows(odd_docs):
    rows = collect_rows(drop_repeated_lines(odd_docs))
    assert are_input_columns_preserved(rows)
    expected = [
        (None, "") if row == (None, generate_text(6, 60)) else row
        for row in EDGE_CASE_ROWS
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row["repeated_runs"] for row in rows if row["n_removed_lines"]] == [
        [{"start": 0, "end": 1}]
    ]


def test_empty_input(no_docs):
    assert drop_repeated_lines(no_docs).collect() == []
