"""Distributed suffix array construction over multiple symbol sequences, and repeated substring detection.

Each input row has a numeric `sequence` id and `symbols`, an array of non-negative integers. A suffix stops at the end
of its sequence, and one suffix is earlier than another if its (`sequence`, `offset`) is smaller.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from frayscan.llm.tables import ScratchStore
from frayscan.operators.ordering import with_global_index

_END_SENTINEL = -1
_SWEEP_SCHEMA = (
    "place long, sequence long, offset int, lcp int, repeated int, is_open boolean"
)


def build_suffix_array(sequences: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return each suffix's sorted index (`place`) and longest common prefix length (`lcp`) with the previous entry.

    If two adjacent entries are preceded by the same symbol, their LCP is that of the preceding suffixes minus one. Only
    the remaining pairs are compared, for O(n log n) symbol comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    indexed_df = with_global_index(
        _rank_by_prefix_doubling(sequences, scratch),
        ["rank", "sequence", "offset"],
        "place",
    )
    previous_df = indexed_df.select(
        (F.col("place") + 1).alias("place"),
        F.struct(*indexed_df.columns).alias("other"),
    )
    # Two suffixes with equal ranks in k rounds have an LCP below 2^k.
    n_equal_ranks = F.size(
        F.filter(
            F.zip_with("ranks", "other.ranks", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    upper_bound = F.least(
        "remaining", "other.remaining", F.pow(2, n_equal_ranks) - 1
    ).cast("int")
    skip_comparison = F.isnull("other") | (
        F.col("preceding") == F.col("other.preceding")
    )
    pairs_df = indexed_df.join(previous_df, "place", "left").select(
        "place",
        F.struct("sequence", "offset").alias("own"),
        F.coalesce("other.sequence", "sequence").alias("sequence"),
        F.coalesce("other.offset", "offset").alias("offset"),
        F.when(skip_comparison, 0).otherwise(upper_bound).alias("reach"),
    )

    prefix = F.slice("symbols", F.col("offset") + 1, F.col("reach"))
    symbols_df = sequences.select("sequence", "symbols").hint("merge")
    prefixes_df = pairs_df.join(symbols_df, "sequence").select(
        "place", "own.*", "reach", prefix.alias("theirs")
    )
    match_flags = F.concat(
        F.zip_with(prefix, "theirs", lambda a, b: a == b), F.array(F.lit(False))
    )
    match_end = F.col("offset") + F.array_position(match_flags, False).cast("int") - 1
    matches_df = prefixes_df.join(symbols_df, "sequence").select(
        "place", "sequence", "offset", match_end.alias("match_end")
    )
    lcp = F.max("match_end").over(_sequence_window()) - F.col("offset")
    return scratch.store(
        matches_df.select("place", "sequence", "offset", lcp.alias("lcp"))
    )


def find_longest_previous_factors(
    suffixes: DataFrame, scratch: ScratchStore, block_size: int = 1 << 15
) -> DataFrame:
    """Compute `repeated` for each suffix array entry: the length of its longest prefix that also starts earlier.

    This is the depth of the deepest LCP interval containing both the suffix and an earlier one. The array is processed
    in blocks regardless of interval width. A suffix is resolved once its block has earlier suffixes on both sides of it.
    The few unresolved ones (`is_open`) from every `block_size` blocks are processed together in the next pass, until a
    single block spans the array.
    """
    n_suffixes, block_span = suffixes.count(), 1
    unresolved_df, resolved_dfs = suffixes.withColumn("repeated", F.lit(0)), []
    while block_span < n_suffixes:
        block_span *= block_size
        blocks = unresolved_df.withColumn(
            "block", F.expr(f"place div {block_span}")
        ).groupBy("block")
        swept_df = scratch.store(blocks.applyInArrow(_sweep_block, _SWEEP_SCHEMA))
        resolved_dfs.append(swept_df.filter(~F.col("is_open")))
        unresolved_df = swept_df.filter("is_open")
    return reduce(
        DataFrame.union,
        (
            df.select("sequence", "offset", "repeated")
            for df in [*resolved_dfs, unresolved_df]
        ),
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")


def _rank_by_prefix_doubling(sequences: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Rank suffixes by their first 1, 2, 4, ... symbols until only identical ones tie; `ranks` records every round.

    Only distinct rank pairs are sorted, so a prefix shared by many suffixes contributes a single row to the sort.
    """
    suffixes_df = sequences.select(
        "sequence", "symbols", F.posexplode("symbols").alias("offset", "rank")
    ).select(
        "sequence",
        "offset",
        (F.size("symbols") - F.col("offset")).alias("remaining"),
        F.get("symbols", F.col("offset") - 1).alias("preceding"),
        "rank",
        F.array("rank").alias("ranks"),
    )
    prefix_length = 1
    while True:
        rank_pairs_df = suffixes_df.withColumn(
            "second",
            F.lead("rank", prefix_length, _END_SENTINEL).over(_sequence_window()),
        )
        prefix_length *= 2
        may_split = (F.count("*") > 1) & (F.max("remaining") > prefix_length)
        distinct_pairs_df = (
            rank_pairs_df.groupBy("rank", "second")
            .agg(may_split.alias("may_split"))
            .orderBy("rank", "second")
        )
        joined_df = rank_pairs_df.join(
            distinct_pairs_df.withColumn("doubled", F.monotonically_increasing_id()),
            ["rank", "second"],
        )
        ranked_df = joined_df.withColumns(
            {
                "rank": F.col("doubled"),
                "ranks": F.array_append("ranks", F.col("doubled")),
            }
        )
        materialized_df = scratch.store(ranked_df.drop("second", "doubled"))
        suffixes_df = materialized_df.drop("may_split")
        if materialized_df.filter("may_split").isEmpty():
            return suffixes_df


def _sweep_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    positions = np.argsort(
        np.lexsort((block["offset"].to_numpy(), block["sequence"].to_numpy()))
    )
    lcp = block["lcp"].to_numpy().copy()
    left_lcp = _compute_lcp_with_previous_smaller(positions.tolist(), lcp.tolist())
    right_lcp = _compute_lcp_with_previous_smaller(
        positions[::-1].tolist(), [0, *lcp[:0:-1].tolist()]
    )[::-1]

    is_open = (positions == np.minimum.accumulate(positions)) | (
        positions == np.minimum.accumulate(positions[::-1])[::-1]
    )
    open_indexes = np.flatnonzero(is_open)
    lcp[open_indexes[1:]] = np.minimum.reduceat(
        lcp, open_indexes[:-1] + 1
    )  # Unresolved suffixes are adjacent in the next pass.
    repeated = np.max(
        [block["repeated"].to_numpy(), left_lcp, right_lcp], axis=0
    ).astype(np.int32)
    columns = {name: block[name] for name in ("place", "sequence", "offset")}
    return pa.table({**columns, "lcp": lcp, "repeated": repeated, "is_open": is_open})


def _compute_lcp_with_previous_smaller(
    positions: Iterable[int], lcps: Iterable[int]
) -> list[int]:
    """Return each entry's LCP with the nearest previous entry that has a smaller position, or 0 if there is none."""
    min_lcps, stack = [], []
    for position, lcp in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        min_lcps.append(lcp if stack else 0)
        stack.append((position, lcp))
    return min_lcps
