"""Exact Jaccard similarity self-join of documents, using R-trees over the count vectors of their shingle sets.

1. Documents with identical shingle sets are deduplicated into a single node.
2. A single tree over the whole corpus would prune poorly in so many dimensions. Nodes are therefore assigned to blocks
   by their rarest shingles (prefix filtering), which guarantees that every similar pair shares a block. Each block is
   indexed and self-joined. Only count vectors are shuffled, and the candidate pairs are emitted as clusters.
3. Each cluster is indexed and joined again, this time with the full shingle sets, to verify each candidate pair once.
4. Connected components are computed over the verified links.

Large blocks and clusters are split into tiles. Each pair of tiles, called a cell, is a bounded unit of work that any
task can process. A cell emits one row per node rather than one per pair. Unless link counts are required, nodes already
known to be in the same component are not compared again; see `tiling`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.batches import group_starts, groups, rebatch_by_group
from frayscan.llm.components import connected_components, union_links
from frayscan.llm.count_trees import CountForest, Pairs
from frayscan.llm.shingles import (
    COUNT_DTYPE,
    SimilarityConfig,
    build_count_vector,
    with_shingle_profiles,
    with_shingles,
)
from frayscan.llm.tables import (
    ScratchStore,
    document_key,
    with_join_hint,
    get_unused_column_name,
    with_group_aggregate,
)
from frayscan.llm.tiling import (
    CELL_KEYS,
    SearchFn,
    all_links,
    replicate_to_cells,
    spanning_links,
)
from frayscan.operators.ordering import get_last_n_per_key

_SHINGLES_PER_TILE_SLOT = 256
_BITSET_WORDS_PER_STEP = 1 << 20


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Text is split on ASCII whitespace with ASCII letters lowercased, and shingles are compared by 64-bit hash. Two rows
    are linked if the Jaccard similarity of their shingle sets is at least `threshold`; there are no false negatives.
    `component_id` is the smallest id in the row's connected component, and is null only if all of those ids are null.

    Text with fewer than `shingle_words` words forms a single shingle. Text that is null or has no words is never
    linked. Duplicate rows are linked like any other exact copies. `tile_size` limits the sets a task indexes per tree.
    """
    components = _assign_components(
        docs, shingle_words, threshold, tile_size, all_links
    )
    return components.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_size: int = 1024,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each `jaccard_join` component unchanged.

    Ties on id, including duplicate rows, are broken by a hash. Rows without words are never grouped and are all kept.
    Links are not counted, so the cost of a large group of near-duplicates is linear in its size.
    """
    linked = _assign_components(
        docs, shingle_words, threshold, tile_size, spanning_links
    ).filter(F.col("n_links") > 0)
    key_name = get_unused_column_name(docs)
    key = F.col(key_name)
    tied_keys = (
        linked.filter(F.col("key") == F.col("first"))
        .groupBy("key")
        .count()
        .filter(F.col("count") > 1)
    )
    tied_keys = tied_keys.select(F.col("key").alias(key_name)).checkpoint()
    dup_keys = (
        tied_keys.union(linked.filter(F.col("key") != F.col("first")).select("key"))
        .distinct()
        .checkpoint()
    )

    tied_docs = docs.join(with_join_hint(tied_keys), document_key() == key)
    tiebreaker = get_unused_column_name(tied_docs)
    tied_docs = tied_docs.withColumn(
        tiebreaker, F.xxhash64(F.struct("*").cast("string"))
    )
    unique_docs = docs.join(
        with_join_hint(dup_keys), document_key() == key, "left_anti"
    )
    return unique_docs.union(
        get_last_n_per_key(tied_docs, [key_name], [tiebreaker]).drop(
            key_name, tiebreaker
        )
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_size: int,
    search: SearchFn,
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, `n_links` (as found by `search`) and `first` (its component's min key)."""
    similarity = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(document_key().alias("key"), "text")
    with ScratchStore(docs.sparkSession, "jaccard-join") as scratch:
        with_ids = (
            with_shingle_profiles(texts, similarity)
            .drop("text")
            .withColumn("node", F.monotonically_increasing_id())
        )
        profiles = scratch.store(with_ids)
        by_fingerprint = profiles.filter(F.col("n_shingles") > 0).groupBy(
            "fingerprint", "n_shingles"
        )
        nodes = scratch.store(
            by_fingerprint.agg(
                F.min("node").alias("node"),
                F.min("key").alias("key"),
                F.count("*").alias("n_copies"),
            )
        )
        distinct_profiles = profiles.join(
            with_join_hint(nodes.select("node")), "node", "left_semi"
        )
        clusters = _find_candidate_clusters(
            distinct_profiles, similarity, tile_size, scratch
        )
        members = scratch.store(_tile_clusters(nodes.join(clusters, "node"), tile_size))
        verified = search(
            members, partial(_verify_candidates, texts, similarity), scratch
        )

        link_counts = verified.groupBy("node").agg(
            F.sum("n_partners").alias("n_partners")
        )
        linked = scratch.store(
            nodes.join(link_counts, "node").join(
                connected_components(verified, scratch), "node"
            )
        )
        labeled = with_group_aggregate(
            linked, "root", F.min("key").alias("first")
        ).select("node", "first", "n_partners")
        node_results = nodes.join(labeled, "node", "left").select(
            "fingerprint",
            F.coalesce("first", "key").alias("first"),
            (F.coalesce("n_partners", F.lit(0)) + F.col("n_copies") - 1).alias(
                "n_links"
            ),
        )
        doc_results = profiles.select("key", "n_shingles", "fingerprint").join(
            node_results, "fingerprint", "left"
        )
        defaults = {
            "first": F.coalesce("first", "key"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
        return doc_results.withColumns(defaults).drop("fingerprint").checkpoint()


def _find_candidate_clusters(
    profiles: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Return the connected components (`node`, `root`) of the pairs that share a block and pass the overlap bound."""
    points = profiles.select("node", "prefix", F.explode("vectors").alias("vector"))
    points = points.withColumn("width", F.length("vector"))
    postings = points.select("node", "width", F.explode("prefix").alias("shingle"))
    postings = postings.select(
        "node", "width", F.xxhash64("width", "shingle").alias("block")
    )

    # Near-duplicates share many blocks, so deduplicate blocks that have identical members.
    block_aggs = (
        F.count("*").alias("n_nodes"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("all"),
    )
    shared_blocks = (
        postings.groupBy("block").agg(*block_aggs).filter(F.col("n_nodes") > 1)
    )
    blocks = shared_blocks.groupBy("n_nodes", "pivot", "all").agg(
        F.min("block").alias("block")
    )
    blocks = blocks.select(
        "block", "pivot", F.ceil(F.col("n_nodes") / tile_size).alias("n_tiles")
    )
    members = scratch.store(
        postings.join(with_join_hint(scratch.store(blocks)), "block")
    )

    def find_links(seated: DataFrame) -> DataFrame:
        cells = replicate_to_cells(
            seated.join(points.drop("prefix").hint("merge"), ["node", "width"]),
            "width",
            "vector",
        )
        sorted_cells = cells.sortWithinPartitions("width", *CELL_KEYS, "tile", "node")
        return sorted_cells.mapInArrow(
            partial(_link_candidates, similarity), "node long, other long"
        )

    return connected_components(spanning_links(members, find_links, scratch), scratch)


def _tile_clusters(clustered_nodes: DataFrame, tile_size: int) -> DataFrame:
    """Convert each cluster to a block with enough tiles to limit both the set count and shingle count per tile."""
    tiles_needed = (
        F.greatest(F.count("*"), F.sum("n_shingles") / _SHINGLES_PER_TILE_SLOT)
        / tile_size
    )
    tiled = with_group_aggregate(
        clustered_nodes,
        "root",
        F.least(F.ceil(tiles_needed), F.count("*")).alias("n_tiles"),
    )
    root = F.col("root")
    return tiled.select(
        "key", "node", "n_copies", "n_tiles", root.alias("block"), root.alias("pivot")
    )


def _verify_candidates(
    texts: DataFrame, similarity: SimilarityConfig, seated: DataFrame
) -> DataFrame:
    """Verify candidate pairs against their shingle sets, returning one row per cell and linked `node`.

    `other` is a node in the same component, and `n_partners` is the number of input rows linked to `node` in that cell.
    """
    members = with_shingles(
        texts.join(with_join_hint(seated), "key").drop("key").distinct(), similarity
    )
    cells = replicate_to_cells(members, "n_copies", "shingles").sortWithinPartitions(
        *CELL_KEYS, "tile"
    )
    return cells.mapInArrow(
        partial(_link_verified, similarity), "node long, other long, n_partners long"
    )


def _find_candidate_pairs(
    cells: pa.Table, points: np.ndarray, threshold: Fraction
) -> Iterator[Pairs]:
    """Index each tile, then self-join it (diagonal cells) or join it with the other tile in its cell."""
    offsets = group_starts(cells, [*CELL_KEYS, "tile"])
    diagonal = np.flatnonzero(
        (cells["tile"].to_numpy() == cells["facing"].to_numpy())[offsets]
    )
    second = np.flatnonzero(~np.isin(offsets, group_starts(cells, CELL_KEYS)))
    return CountForest(points, offsets).join(
        np.append(diagonal, second - 1), np.append(diagonal, second), threshold
    )


def _link_candidates(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, CELL_KEYS):
        for cells in groups(table, ["width"]):
            points = np.frombuffer(
                b"".join(cells["vector"].to_pylist()), COUNT_DTYPE
            ).reshape(len(cells), -1)
            nodes = cells["node"].to_numpy()
            roots = np.arange(len(cells))
            for left, right in _find_candidate_pairs(
                cells, points, similarity.threshold
            ):
                union_links(roots, left, right)
            yield pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
                nodes != nodes[roots]
            )


def _link_verified(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, CELL_KEYS):
        yield pa.concat_batches(
            [_verify_cell(cell, similarity) for cell in groups(table, CELL_KEYS)]
        )


def _verify_cell(cell: pa.Table, similarity: SimilarityConfig) -> pa.RecordBatch:
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in cell["shingles"].to_pylist()
    ]
    sizes = np.array(list(map(len, sets)))
    n_copies = cell["n_copies"].to_numpy()
    threshold = similarity.threshold
    n_groups = similarity.n_groups(int(sizes.max()))
    points = np.stack([build_count_vector(shingles, n_groups) for shingles in sets])
    bitsets = _build_bitsets(sets, sizes)

    nodes, row_to_node = np.unique(cell["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    n_partners = np.zeros(len(nodes), np.int64)
    for left, right in _find_candidate_pairs(cell, points, threshold):
        overlap = _count_overlaps(bitsets, left, right)
        is_match = (
            overlap * threshold.denominator
            >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
        )
        left, right = left[is_match], right[is_match]
        union_links(roots, row_to_node[left], row_to_node[right])
        np.add.at(
            n_partners,
            row_to_node[np.append(left, right)],
            n_copies[np.append(right, left)],
        )
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "n_partners": n_partners}
    ).filter(n_partners > 0)


def _build_bitsets(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, shingle_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts > 1
    shingle_to_bit = np.cumsum(shingle_counts > 1)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    bits = shingle_to_bit[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(sets), shingle_to_bit[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (set_ids, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitsets


def _count_overlaps(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    overlaps = np.empty(len(left), np.int64)
    chunk_size = max(_BITSET_WORDS_PER_STEP // bitsets.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        overlaps[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return overlaps
