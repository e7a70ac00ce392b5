"""Detect benchmark contamination in training documents using only built-in DataFrame functions.

The benchmark's word windows (n-grams) are hashed and broadcast. Every document window is looked up in that hash set
map-side, so only matches are shuffled. Each match is then verified against the benchmark word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscan.llm.tables import (
    ScratchStore,
    count_covered_indexes,
    document_key,
    with_join_hint,
    get_unused_column_name,
    join_document_results,
    remove_ranges,
)

# Words are delimited by non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"

# Fits about nine million window hashes. Above this limit, the corpus windows must be shuffled.
_MAX_BROADCAST_BYTES = 512 << 20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. Matching ignores
    punctuation, whitespace and ASCII case. Adds the following columns:

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matching window.
    - `contaminated`: whether any window matched.
    - `hit_ranges`: the matched words as disjoint index ranges [`start`, `end`).
    - `item_ids`: the sorted, distinct ids of matched items. Items with a null id still match but are not listed.
    - `clean_text`: the text with matched words and their trailing separators removed.

    Null or empty text, in a document or an item, has no words and is left unchanged. Duplicate rows get identical
    results. Tables larger than `max_broadcast_bytes` fall back to a shuffle join, which produces the same output.
    """
    matches = _find_contaminated_passages(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    annotated = join_document_results(docs, matches, max_broadcast_bytes).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_ranges", "item_ids")}
    )
    text, ranges = F.col("text"), F.col("hit_ranges")
    clean_words = remove_ranges(
        F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0), ranges
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^{_GAP}", 0), F.array_join(clean_words, "")
    )
    return annotated.withColumns(
        {
            "n_words": F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast(
                "long"
            ),
            "n_hit": count_covered_indexes(ranges),
            "contaminated": F.size(ranges) > 0,
            "clean_text": F.when(F.size(ranges) > 0, clean_text).otherwise(text),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag as contaminated and return the rest unchanged."""
    key_name = get_unused_column_name(docs)
    keys = _find_contaminated_passages(
        docs, benchmark, window_words, max_broadcast_bytes
    ).select(F.col("key").alias(key_name))
    return docs.join(
        with_join_hint(keys, max_broadcast_bytes),
        document_key() == F.col(key_name),
        "left_anti",
    )


def _find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """Return `key`, `hit_ranges` and `item_ids` for each contaminated document."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    with ScratchStore(docs.sparkSession, "decontamination") as scratch:
        windows = scratch.store(_item_windows(benchmark, window_words))
        by_first_word = windows.groupBy(F.xxhash64(F.col("window")[0]).alias("opening"))
        lengths = scratch.store(
            by_first_word.agg(F.collect_set(F.size("window")).alias("lengths"))
        )
        hashes = scratch.store(
            windows.select(F.xxhash64("window").alias("hash")).distinct()
        )
        candidates = _probe_windows(
            docs,
            window_words,
            with_join_hint(lengths, max_bytes),
            with_join_hint(hashes, max_bytes),
        )
        return _merge_hits(
            candidates.join(with_join_hint(windows, max_bytes), "window")
        ).checkpoint()


def _tokenize_words() -> Column:
    lowercased = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize_words()).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    exploded = items.withColumn("start", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("words", F.col("start"), window_words).alias("window")
    ).distinct()


def _probe_windows(
    docs: DataFrame, window_words: int, lengths: DataFrame, hashes: DataFrame
) -> DataFrame:
    """Return the document windows whose hash is in `hashes`.

    At each word, only the lengths of benchmark windows that start with that word are checked.
    """
    tokenized = docs.select(document_key().alias("key"), _tokenize_words())
    # Use posexplode_outer so Spark does not infer an empty-array filter, which would tokenize every text twice.
    tokens = tokenized.select("*", F.posexplode_outer("words").alias("start", "word"))
    spans = tokens.select(
        "key",
        "start",
        "word",
        F.slice("words", F.col("start") + 1, window_words).alias("ahead"),
    )
    candidates = spans.join(lengths, F.xxhash64("word") == F.col("opening")).withColumn(
        "length", F.explode("lengths")
    )
    windows = candidates.select(
        "key", "start", F.slice("ahead", 1, F.col("length")).alias("window")
    )
    return windows.join(hashes, F.xxhash64("window") == F.col("hash"), "left_semi")


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into disjoint ranges for each document."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    passages = (
        hits.select(
            "key", "item_id", "start", (F.col("start") + F.size("window")).alias("end")
        )
        .withColumn(
            "opens_at",
            F.when(
                F.coalesce(prev_max_end, F.lit(-1)) < F.col("start"), F.col("start")
            ),
        )
        .withColumn("start", F.max("opens_at").over(window_spec))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"), F.collect_set("item_id").alias("item_ids"))
    )
    return passages.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_ranges"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
