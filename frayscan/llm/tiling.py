"""Tiled self-join that splits the pairwise comparisons in a large block of nodes into bounded units of work.

`members` is a materialized DataFrame of `block`, `node`, `pivot` (the block's smallest node) and `n_tiles` (the number
of tiles the block needs). Each member is assigned a tile and a range of tiles to be compared against. A cell is a tile
paired with itself or with another tile.

A link function takes the assigned members, calls `replicate_to_cells`, and returns for each linked `node` in a cell
its connected component's representative there, as `other`. In a diagonal cell (a tile paired with itself), the
representative must be the component's smallest node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscan.llm.tables import ScratchStore, with_group_aggregate

CELL_KEYS = ["block", "cell"]

LinkFn = Callable[[DataFrame], DataFrame]
SearchFn = Callable[[DataFrame, LinkFn, ScratchStore], DataFrame]


def all_links(members: DataFrame, link: LinkFn, scratch: ScratchStore) -> DataFrame:
    """Find links by comparing every pair of members of a block in exactly one cell."""
    n_tiles = F.col("n_tiles")
    return scratch.store(
        link(
            _with_tile_assignment(
                members, _hash_to_tile(n_tiles), F.lit(0), n_tiles - 1
            )
        )
    )


def spanning_links(
    members: DataFrame, link: LinkFn, scratch: ScratchStore
) -> DataFrame:
    """Find links with the same connected components as `all_links`, in time linear in a near-duplicate cluster's size.

    The first pass compares each tile only with itself, with the pivot replicated to every tile. Members connected to the
    pivot are then known to be in one component and are not compared with each other again. Only the unconnected members
    (`is_loose`) are compared with the whole block in the second pass.
    """
    n_tiles = F.col("n_tiles")
    is_pivot = F.col("node") == F.col("pivot")
    own_tile = F.when(~is_pivot, _hash_to_tile(n_tiles))
    local_links_df = scratch.store(
        link(
            _with_tile_assignment(
                members,
                own_tile,
                F.coalesce(own_tile, F.lit(0)),
                F.coalesce(own_tile, n_tiles - 1),
            )
        )
    )
    multi_tile_df = members.filter(n_tiles > 1)
    if multi_tile_df.isEmpty():
        return local_links_df

    is_unconnected = F.col("is_loose")
    unconnected_ratio = F.col("loose_share")
    connected_df = local_links_df.select(
        "node", F.col("other").alias("pivot"), F.lit(False).alias("is_loose")
    ).distinct()
    flagged_df = multi_tile_df.join(connected_df, ["node", "pivot"], "left").withColumn(
        "is_loose", F.coalesce(is_unconnected, ~is_pivot)
    )
    with_ratio_df = with_group_aggregate(
        flagged_df, "block", F.avg(is_unconnected.cast("int")).alias("loose_share")
    )
    unresolved_df = scratch.store(with_ratio_df.filter(unconnected_ratio > 0))
    if unresolved_df.isEmpty():
        return local_links_df

    n_unconnected_tiles = F.ceil(unconnected_ratio * n_tiles)
    n_connected_tiles = F.ceil((1 - unconnected_ratio) * n_tiles)
    tile = F.when(is_unconnected, _hash_to_tile(n_unconnected_tiles)).otherwise(
        n_unconnected_tiles + _hash_to_tile(n_connected_tiles)
    )
    n_paired_tiles = n_unconnected_tiles + F.when(
        is_unconnected, n_connected_tiles
    ).otherwise(0)
    return local_links_df.union(
        scratch.store(
            link(
                _with_tile_assignment(unresolved_df, tile, F.lit(0), n_paired_tiles - 1)
            )
        )
    )


def replicate_to_cells(assigned_df: DataFrame, *payload_cols: str) -> DataFrame:
    """Replicate each member to one cell per paired tile (`facing`). A member with a null `tile` goes to the diagonal cells."""
    paired_tile = F.col("facing")
    tile = F.coalesce("tile", paired_tile)
    cell = F.shiftleft(F.greatest(tile, paired_tile), 32) + F.least(tile, paired_tile)
    exploded_df = assigned_df.withColumn(
        "facing", F.explode(F.sequence("first_faced", "last_faced"))
    )
    return exploded_df.select(
        "block",
        cell.alias("cell"),
        tile.alias("tile"),
        paired_tile,
        "node",
        *payload_cols,
    ).repartition(*CELL_KEYS)


def _with_tile_assignment(
    members: DataFrame,
    tile: Column,
    first_paired_tile: Column,
    last_paired_tile: Column,
) -> DataFrame:
    return members.withColumns(
        {"tile": tile, "first_faced": first_paired_tile, "last_faced": last_paired_tile}
    )


def _hash_to_tile(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_tiles)
