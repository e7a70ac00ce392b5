"""Bin packing of document pieces (token chunks) into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so the whole corpus is packed as a single problem over its length histogram,
which has at most `capacity` entries. The Martello and Toth (1990) reduction first fixes the sequences of one to three
pieces that are guaranteed to appear in some optimal packing; best-fit decreasing packs the remainder. The resulting
plan is a list of patterns with counts, and each piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscan.llm.tables import ScratchStore, with_join_hint, get_unused_column_name
from frayscan.operators.ordering import with_global_index

_SLOT_SCHEMA = (
    "length long, first long, end long, repeats long, sequence long, offset long"
)

# A dominance test considers at most one piece plus three others.
_MAX_TESTED_SET_SIZE = 4


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences, with `room` free tokens and `(length, repeats)` piece groups in `runs`."""

    room: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> PackingPattern:
        return PackingPattern(
            self.room - length * repeats, (*self.runs, (length, repeats)), count
        )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add a zero-based `sequence_id` and `offset` to the output of `tokenize_into_chunks`.

    Pieces are contiguous within each sequence, and those of equal length are assigned in `doc_id`, `piece` order. Every
    row gets its own position, including duplicate rows and rows with a null id. Empty input produces no sequences.
    Raises `ValueError` if any `length` is outside the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    index_col = get_unused_column_name(pieces)
    with ScratchStore(spark, "packing") as scratch:
        stored_df = scratch.store(pieces)
        clamped_length = F.least(F.greatest("length", F.lit(0)), F.lit(capacity + 1))
        histogram = dict(stored_df.groupBy(clamped_length).count().collect())
        if histogram.keys() & {0, capacity + 1}:
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        indexed_df = with_global_index(
            stored_df, ["length", "doc_id", "piece"], index_col
        )

    fixed, remaining = reduce_by_dominance(histogram, capacity)
    slots_df = spark.createDataFrame(
        list(_assign_slots(fixed + pack_best_fit(remaining, capacity), histogram)),
        _SLOT_SCHEMA,
    ).checkpoint()
    slot_col = get_unused_column_name(indexed_df)
    slot = F.col(slot_col)
    rank = F.col(index_col) - F.col(slot_col)["first"]
    join_condition = (
        (F.col("length") == slot["length"])
        & (rank >= 0)
        & (F.col(index_col) < slot["end"])
    )
    joined_df = indexed_df.join(
        with_join_hint(slots_df.select(F.struct("*").alias(slot_col))), join_condition
    )
    placement_columns = {
        "sequence_id": slot["sequence"] + F.call_function("div", rank, slot["repeats"]),
        "offset": slot["offset"] + rank % slot["repeats"] * slot["length"],
    }
    return joined_df.withColumns(placement_columns).drop(index_col, slot_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and the `doc_id`, `offset` and `length` of its `pieces`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Return the patterns that can be fixed without losing optimality, and the histogram of remaining pieces.

    Removing pieces can only eliminate alternatives, so a dominant set is fixed as many times as the piece counts allow.
    Lengths with no dominant set are retried until a pass makes no progress.
    """
    fixed, remaining, n_fixed_before = [], Counter(histogram), None
    while len(fixed) != n_fixed_before:
        n_fixed_before = len(fixed)
        available = _available_lengths(remaining)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                members := _find_dominant_set(length, available, capacity)
            ):
                runs = Counter(members)
                count = min(
                    remaining[member] // repeats for member, repeats in runs.items()
                )
                fixed.append(
                    PackingPattern(capacity - sum(members), tuple(runs.items()), count)
                )
                remaining -= Counter(
                    {member: repeats * count for member, repeats in runs.items()}
                )
                available = _available_lengths(remaining)
    return fixed, remaining


def pack_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, updating identical sequences in bulk."""
    patterns: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            best_index = bisect_left(patterns, (length,))
            best_fit = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else PackingPattern(capacity, (), n_remaining)
            )
            # A sequence is still the best fit after receiving a piece, so add as many pieces as will fit.
            repeats = min(best_fit.room // length, n_remaining)
            count = min(best_fit.count, n_remaining // repeats)
            insort(patterns, best_fit.extended(length, repeats, count))
            if best_fit.runs and count < best_fit.count:
                insort(patterns, best_fit._replace(count=best_fit.count - count))
            n_remaining -= repeats * count
    return patterns


def _available_lengths(histogram: Mapping[int, int]) -> list[int]:
    return [
        length
        for length, n in sorted(histogram.items())
        for _ in range(min(n, _MAX_TESTED_SET_SIZE))
    ]


def _find_dominant_set(
    length: int, available: list[int], capacity: int
) -> tuple[int, ...]:
    """Return a set that dominates all feasible sets containing a piece of `length`, or `()` if none can be proven."""
    free_space = capacity - length
    candidates = available[: bisect_right(available, free_space)]
    if length <= free_space:
        candidates.remove(length)
    if not candidates:
        return (length,)
    largest = candidates[-1]
    if largest == free_space:
        return length, largest
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return ()

    def has_pair_exceeding_largest(index: int) -> bool:
        pair_index = bisect_right(candidates, free_space - candidates[index]) - 1
        return (
            pair_index > index and candidates[index] + candidates[pair_index] > largest
        )

    if not any(
        map(
            has_pair_exceeding_largest, range(bisect_right(candidates, free_space // 2))
        )
    ):
        return length, largest
    n_fitting_with_largest = bisect_right(
        candidates, free_space - largest, hi=len(candidates) - 1
    )
    if not n_fitting_with_largest:
        return ()
    second = candidates[n_fitting_with_largest - 1]
    next_two = candidates[bisect_right(candidates, second) :][:2]
    return (
        (length, largest, second)
        if len(next_two) < 2 or sum(next_two) > free_space
        else ()
    )


def _assign_slots(
    patterns: list[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each run of each pattern, with the index range of the length-sorted pieces that fill it."""
    lengths = sorted(histogram)
    next_index = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_index = next_index[length]
            next_index[length] += repeats * pattern.count
            yield length, first_index, next_index[length], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += pattern.count
