"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so unique lines split each document into segments of duplicated lines.
Identical segments enter the suffix array as one sequence, so boilerplate and duplicate documents do not inflate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscan.llm.suffix_array import find_longest_previous_factors, build_suffix_array
from frayscan.llm.tables import (
    MAX_BROADCAST_BYTES,
    ScratchStore,
    count_covered_indexes,
    document_key,
    with_join_hint,
    join_document_results,
    remove_ranges,
)
from frayscan.operators.ordering import with_global_index

_LINE_PADDING = " \t\r\v\f"


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from `text` every run of lines that also starts earlier in the same document or in one with a smaller id.

    By default every duplicate line is removed, however short. Runs with fewer than `min_lines` lines or `min_chars`
    characters are kept. Lines are compared after trimming whitespace. Blank lines neither count towards nor interrupt
    a run, and are removed with any run that encloses them. The first occurrence of every line is kept.

    Adds `repeated_runs`, the maximal removed runs as [`start`, `end`) ranges of the original line numbers, and
    `n_removed_lines`. No rows are dropped, even if their text becomes empty. A null or empty text is unchanged. Rows
    with the same id and text are treated as one document and get the same result; other id ties are broken by hash.
    """
    with ScratchStore(docs.sparkSession, "line-dedup") as scratch:
        segments = scratch.store(
            _find_duplicate_segments(scratch.store(_explode_lines(docs)), scratch)
        )
        runs = _find_repeated_runs(segments, scratch)
        first = F.col("lines")[F.col("start")]
        last = F.col("lines")[F.col("end") - 1]
        is_long_enough = (F.col("end") - F.col("start") >= min_lines) & (
            last["chars_to"] - first["chars_from"] >= min_chars
        )
        line_range = F.struct(
            first["number"].alias("start"), (last["number"] + 1).alias("end")
        )
        runs_by_doc = (
            runs.filter(is_long_enough)
            .select("key", line_range.alias("run"))
            .groupBy("key")
        )
        runs_by_doc = runs_by_doc.agg(
            F.sort_array(F.collect_list("run")).alias("repeated_runs")
        ).checkpoint()

    text = F.col("text")
    repeated_runs = F.col("repeated_runs")
    deduplicated_text = F.array_join(
        remove_ranges(F.split(text, "\n"), repeated_runs), "\n"
    )
    return join_document_results(docs, runs_by_doc, max_broadcast_bytes).withColumns(
        {
            "text": F.when(repeated_runs.isNull(), text).otherwise(deduplicated_text),
            "n_removed_lines": F.coalesce(
                count_covered_indexes(repeated_runs), F.lit(0)
            ),
            "repeated_runs": F.coalesce(repeated_runs, F.array()),
        }
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a 128-bit hash. `number` counts all lines; `index` skips blank ones."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        hashes = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
        return F.struct(
            line_number.alias("number"), F.length(line).alias("chars"), *hashes
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_LINE_PADDING))
    )
    lines = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    texts = docs.select(document_key().alias("key"), "text")
    return texts.select("key", F.posexplode(lines).alias("index", "line")).select(
        "key", "index", "line.*"
    )


def _find_duplicate_segments(lines: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return each contiguous segment of duplicated lines, with their ids as `symbols` and positions as `lines`."""
    duplicate_hashes = lines.groupBy("high", "low").count().filter(F.col("count") > 1)
    line_ids = scratch.store(
        duplicate_hashes.select(
            "high", "low", F.monotonically_increasing_id().alias("symbol")
        )
    )
    doc_window = Window.partitionBy("key").orderBy("index")
    chars_to = F.sum("chars").over(doc_window)
    position = F.struct(
        "number",
        (chars_to - F.col("chars")).alias("chars_from"),
        chars_to.alias("chars_to"),
    )
    duplicate_lines = lines.join(with_join_hint(line_ids), ["high", "low"]).drop(
        "high", "low"
    )
    segment_lines = duplicate_lines.distinct().select(
        "key",
        (F.col("index") - F.row_number().over(doc_window)).alias("stretch"),
        F.struct(position.alias("place"), "symbol").alias("member"),
    )
    segments = segment_lines.groupBy("key", "stretch").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    return segments.select(
        "key",
        "stretch",
        F.col("members.symbol").alias("symbols"),
        F.col("members.place").alias("lines"),
    )


def _find_repeated_runs(segments: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return the maximal [`start`, `end`) ranges of each segment's `lines` that also start earlier in the corpus."""
    first_occurrences = segments.groupBy("symbols").agg(
        F.min(F.struct("key", "stretch")).alias("first")
    )
    sequences = with_global_index(
        first_occurrences.select("first.*", "symbols"), ["key", "stretch"], "sequence"
    )
    matches = find_longest_previous_factors(
        build_suffix_array(sequences, scratch), scratch
    ).filter(F.col("repeated") > 0)
    matches_by_end = matches.groupBy(
        "sequence", (F.col("offset") + F.col("repeated")).alias("end")
    )
    maximal_runs = matches_by_end.agg(F.min("offset").alias("start")).groupBy(
        "sequence"
    )
    runs = sequences.join(
        maximal_runs.agg(F.collect_list(F.struct("start", "end")).alias("runs")),
        "sequence",
        "left",
    )

    # Any segment after the first occurrence of its sequence is a duplicate in its entirety.
    full_range = F.array(
        F.struct(F.lit(0).alias("start"), F.size("lines").alias("end"))
    )
    segments_with_runs = segments.join(runs.drop("symbols"), ["key", "stretch"], "left")
    return segments_with_runs.select(
        "key",
        "lines",
        F.inline(F.when(F.isnull("sequence"), full_range).otherwise(F.col("runs"))),
    )
