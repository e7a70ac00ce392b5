"""Test that the label model recovers known accuracies and the classifier agrees with held-out labels."""

import numpy as np
import pytest

from frayscan.llm import queries
from frayscan.llm.quality_classifier import score_quality, train_quality_model
from frayscan.llm.weak_labels import ABSTAIN, LabelModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_text,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.rows import collect_rows


def test_expectation_maximisation_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    true_labels = rng.random(50_000) < 0.7
    noisy_labels = true_labels[:, None] == (
        rng.random((len(true_labels), 5)) < accuracies
    )
    votes = np.where(rng.random(noisy_labels.shape) < 0.2, ABSTAIN, 2 * noisy_labels)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares[1] == pytest.approx(0.7, abs=0.02)
    majority_vote_accuracy = np.mean((votes.mean(axis=1) >= 1) == true_labels)
    assert (
        np.mean((model.chance_of_good(votes) > 0.5) == true_labels)
        > majority_vote_accuracy + 0.05
    )


def test_query_agrees_with_held_out_labels(spark, sample, sample_texts, is_good):
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(queries.quality_classifier(spark, sample.dir))
    }
    assert predictions.keys() == sample_texts.keys()
    for label in (False, True):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in is_good
                    if is_good[doc_id] == label
                ]
            )
            >= 0.95
        )


def test_edge_case_rows_and_partition_invariance(odd_docs):
    model = train_quality_model(odd_docs, epochs=1)
    assert np.array_equal(
        train_quality_model(odd_docs.coalesce(1), epochs=1).weights, model.weights
    )
    rows = collect_rows(score_quality(odd_docs, model))
    assert len(rows) == len(EDGE_CASE_ROWS) and are_input_columns_preserved(
        rows, replaced=["kept"]
    )
    quality = collect_by_text(rows, "quality")
    assert (
        quality[None] == quality[""] == 0
        and quality[generate_text(5, 60)] > quality["x"]
    )


def test_empty_input(no_docs, odd_docs):
    model = train_quality_model(no_docs, epochs=1)
    assert score_quality(no_docs, model).collect() == []
    assert set(collect_by_text(score_quality(odd_docs, model), "quality").values()) == {
        0,
        0.5,
    }
