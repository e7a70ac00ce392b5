"""Test that the Jaccard join finds exactly the same pairs as a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frayscan.llm import queries
from frayscan.llm.components import connected_components
from frayscan.llm.count_trees import CountForest
from frayscan.llm.jaccard_join import drop_near_duplicates, jaccard_join
from frayscan.llm.tables import ScratchStore
from frayscan.llm.tiling import CELL_KEYS, replicate_to_cells, spanning_links
from frayscan.session import default_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    are_input_columns_preserved,
    generate_text,
    split_words,
)
from tests.support.rows import assert_same_rows, collect_rows


def reference_jaccard_join(rows, n, percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[pos : pos + n])
                for pos in range(max(len(words) - n + 1, bool(words)))
            }
        )
    components = [{row_idx} for row_idx in range(len(rows))]
    n_links = Counter()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                n_links.update((a, b))
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[row_idx]),
            "n_links": n_links[row_idx],
        }
        | {
            "component_id": min(
                (rows[member][0] for member in components[row_idx]), key=id_order
            )
        }
        for row_idx, (doc_id, _) in enumerate(rows)
    ]


def generate_variants(seed, n_words, n_variants, max_edits):
    """Generate variants by editing earlier texts, so that many pairs are near the threshold and links form chains."""
    rng = Random(seed)
    texts = [generate_text(seed, n_words).split()]
    for _ in range(n_variants):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng.random(), rng.randint(1, 2)
            ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_count_forest_returns_exactly_the_pairs_meeting_threshold():
    rng = np.random.default_rng(0)
    points = (
        rng.poisson(3, (12, 16))[rng.integers(12, size=300)]
        + rng.poisson(0.3, (300, 16))
    ).astype("u2")
    tree_ids = np.searchsorted([0, 1, 100], np.arange(300), "right") - 1
    batches = CountForest(points, np.array([0, 1, 100])).join(
        np.array([0, 1, 2]), np.array([0, 2, 2]), Fraction(9, 10)
    )
    actual = sorted(
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    )
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if tree_ids[a] > 0 and tree_ids[b] == 2
        if 10 * np.minimum(points[a], points[b]).sum()
        >= 9 * np.maximum(points[a], points[b]).sum()
    ]
    assert actual == expected != []


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_of_chain_and_star_graphs(spark, in_one_task):
    chain = Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": in_one_task}
    with default_settings(spark, settings), ScratchStore(spark, "test") as scratch:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 140), 200], 100
    )


@pytest.mark.parametrize(
    ("n", "percent", "tile_size"), [(3, 90, 16), (5, 80, 1024), (1, 50, 8)]
)
def test_near_duplicate_clusters_match_reference(spark, n, percent, tile_size):
    texts = (
        generate_variants(1, 120, 90, 2)
        + generate_variants(2, 260, 20, 5)
        + generate_variants(3, 6, 15, 1)
        + generate_variants(4, 1160, 8, 25)
    )
    threshold_words = generate_text(5, 99 + n).split()
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[: percent + n - 1]).replace("ba", "BA"),
    ]
    rows = list(zip(Random(0).sample(range(1000), len(texts)), texts))
    assert_same_rows(
        jaccard_join(documents(spark, rows), n, percent / 100, tile_size),
        reference_jaccard_join(rows, n, percent),
    )


def test_dedup_keeps_lowest_id_per_component_across_tiles(spark):
    texts = generate_variants(6, 60, 120, 2) + generate_variants(7, 200, 60, 1)
    rows = list(zip(Random(1).sample(range(1000), len(texts)), texts))
    deduped_df = drop_near_duplicates(documents(spark, rows), tile_size=8)
    component_ids = {row["component_id"] for row in reference_jaccard_join(rows, 5, 80)}
    assert (
        sorted(row["doc_id"] for row in collect_rows(deduped_df))
        == sorted(component_ids)
        and 2 < len(component_ids) < 100
    )


def test_row_replication_is_linear_in_group_size(spark):
    members = spark.range(2_000).selectExpr(
        "0L AS block", "id AS node", "0L AS pivot", "100L AS n_tiles"
    )
    replicated_counts = []

    def find_links(tiled_df):
        cells = replicate_to_cells(tiled_df)
        replicated_counts.append(cells.count())
        cluster_window = Window.partitionBy(
            *CELL_KEYS, F.col("node") < 1_998
        )  # The last two nodes match only each other.
        return cells.select("node", F.min("node").over(cluster_window).alias("other"))

    with ScratchStore(spark, "test") as scratch:
        roots = dict(
            connected_components(
                spanning_links(members, find_links, scratch), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1_998), 0) | {1_998: 1_998, 1_999: 1_998}
    assert sum(replicated_counts) < 3 * 2_000


def test_query_matches_reference(spark, sample, sample_texts):
    assert_same_rows(
        queries.ngram_jaccard_join(spark, sample.dir),
        reference_jaccard_join(list(sample_texts.items()), 3, 90),
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        jaccard_join(odd_docs), reference_jaccard_join(EDGE_CASE_ROWS, 5, 80)
    )


def test_dedup_keeps_one_row_per_component(odd_docs):
    rows = collect_rows(drop_near_duplicates(odd_docs))
    assert are_input_columns_preserved(rows) and list(rows[0]) == odd_docs.columns
    dropped = Counter(EDGE_CASE_ROWS) - Counter(
        (row["doc_id"], row["text"]) for row in rows
    )
    assert (
        dropped == {(5, generate_text(5, 60)): 1, (None, generate_text(6, 60)): 1}
        and len(rows) == len(EDGE_CASE_ROWS) - 2
    )


def test_empty_input(no_docs):
    assert jaccard_join(no_docs).collect() == []
