"""Test that Bloom filter scores approximate exact-count scores, with both broadcast and shuffle lookups."""

import zlib
from collections import Counter
from math import log10, sqrt

import numpy as np
import pytest

from frayscan.llm import language_model, log_bloom, queries
from frayscan.llm.language_model import score_texts, train_ngram_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_text,
    are_input_columns_preserved,
    split_words,
)
from tests.support.rows import assert_same_rows, select_fields, collect_rows

BOUNDARY_TOKEN = None


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram for text in texts for ngrams in self.endings(text) for ngram in ngrams
        )
        self.n_tokens = sum(n for ngram, n in self.counts.items() if len(ngram) == 1)
        self.mass = self.n_tokens + 0.5 * (
            sum(len(ngram) == 1 for ngram in self.counts) + 1
        )

    def endings(self, text):
        tokens = (BOUNDARY_TOKEN, *split_words(text), BOUNDARY_TOKEN)
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def quantised(self, ngram):
        level = self.counts[ngram].bit_length()
        return sqrt(2 ** (level - 1) * (2**level - 1))

    def scores(self, text):
        unigram_counts, score = [], 0
        for unigram, *higher_order_ngrams in self.endings(text):
            unigram_counts.append(self.counts[unigram])
            prob = min((self.quantised(unigram) + 0.5) / self.mass, 1)
            for ngram in higher_order_ngrams:
                context_count = self.quantised(ngram[:-1])
                prob = (self.quantised(ngram) + (300 + context_count) * prob) / (
                    300 + 2 * context_count
                )
            score += log10(prob)
        unigram_score = sum(
            log10((count + 0.5) / self.mass) for count in unigram_counts
        )
        return (
            {
                "n_tokens": len(unigram_counts),
                "n_known": sum(map(bool, unigram_counts)),
            },
            unigram_score,
            score,
        )


def test_log_bloom_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(1 << 63, size=40_000, dtype=np.uint64)
    counts = rng.zipf(2, 40_000)
    counts[20_000:] = 0
    levels = log_bloom.quantise(counts)
    assert levels.tolist() == [count.bit_length() for count in counts.tolist()]
    n_blocks = log_bloom.required_blocks(levels)
    bits = np.zeros(n_blocks * log_bloom.BLOCK_BYTES, np.uint8)
    blocks = rng.integers(n_blocks, size=len(keys))
    log_bloom.insert(bits, blocks, keys, levels)
    level_errors = log_bloom.read_levels(bits, blocks, keys) - levels
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.03


def test_query_matches_reference_and_beats_baseline_on_held_out_text(
    spark, sample, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids], 2
    )
    rows = collect_rows(queries.language_model_scores(spark, sample.dir))
    total_error = 0
    assert len(rows) == len(sample_texts)
    for row in rows:
        counts, unigram_score, score = reference.scores(sample_texts[row["doc_id"]])
        expected = counts | {
            "held_out": row["doc_id"] in held_out_ids,
            "train_tokens": reference.n_tokens,
        }
        assert select_fields(row, *expected) == expected and row[
            "base_score"
        ] == pytest.approx(unigram_score, rel=1e-12)
        total_error += abs(row["score"] - score)
    assert total_error / sum(row["n_tokens"] for row in rows) < 0.02
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_edge_case_rows_with_broadcast_and_shuffle_over_many_shards(
    odd_docs, monkeypatch
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 100_000)
    model = train_ngram_model(odd_docs, order=3)
    reference = ReferenceModel([text for _, text in EDGE_CASE_ROWS], 3)
    assert model.n_tokens == reference.n_tokens and len(model.block_starts) > 10
    rows = collect_rows(score_texts(odd_docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS) and are_input_columns_preserved(rows)
    for row in rows:
        counts, unigram_score, score = reference.scores(row["text"])
        assert select_fields(row, *counts) == counts and row[
            "unigram_score"
        ] == pytest.approx(unigram_score)
        assert row["score"] == pytest.approx(score, rel=0.02, abs=0.5)
    assert_same_rows(score_texts(odd_docs, model, max_broadcast_bytes=0), rows)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_model_trained_on_empty_input_has_no_known_tokens(
    no_docs, odd_docs, max_broadcast_bytes
):
    model = train_ngram_model(no_docs)
    assert (
        score_texts(no_docs, model, max_broadcast_bytes=max_broadcast_bytes).collect()
        == []
    )
    scored_df = score_texts(
        odd_docs.filter("doc_id < 8"), model, max_broadcast_bytes=max_broadcast_bytes
    )
    assert set(collect_by_text(scored_df, "n_known").values()) == {0}
