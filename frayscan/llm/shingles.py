"""Word shingle sets for documents, and the compact profiles used to find candidate pairs in a set similarity join."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from frayscan.llm.batches import map_texts, text_bytes, iter_text_chunks
from frayscan.llm.words import Words, ngram_hashes, sorted_distinct

COUNT_DTYPE = np.dtype("<u2")

_MIN_GROUPS, _MAX_GROUPS = 64, 8192

# The frequency sketch has a fixed size (8 MB when broadcast). It is split into slices that tasks sum in parallel.
_SKETCH_CELLS = 1 << 22
_SKETCH_SLICES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criterion: Jaccard similarity of at least `threshold` over shingles of `shingle_words` words."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's sorted shingle hashes. A text shorter than a shingle has one, or none if it has no words."""
        words = Words(texts)
        ngrams = ngram_hashes(words.hashes(), self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            n = max(min(end - start, self.shingle_words), 1)
            yield sorted_distinct(ngrams[n - 1][start : end - n + 1])

    def n_groups(self, size: int) -> int:
        """Return a count vector width at which unrelated sets differ by over twice the maximum for similar sets."""
        max_diff_ratio = (1 - float(self.threshold)) / (1 + float(self.threshold))
        target_groups = ceil(size * max(20 * max_diff_ratio**2, 1 / 64))
        return min(max(1 << (target_groups - 1).bit_length(), _MIN_GROUPS), _MAX_GROUPS)

    def vector_widths(self, size: int) -> list[int]:
        """Return all widths up to that of the largest possible match, as pairs are compared at the larger set's width."""
        widths = [self.n_groups(size)]
        max_width = self.n_groups(size // self.threshold)
        while widths[-1] < max_width:
            widths.append(2 * widths[-1])
        return widths

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length. Under any global ordering, the prefixes of similar sets share a shingle."""
        return size - ceil(size * self.threshold) + 1


def build_count_vector(shingles: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(
        (shingles % np.uint64(n_groups)).view(np.int64), minlength=n_groups
    ).astype(COUNT_DTYPE)


def with_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add a `shingles` column with the sorted 64-bit shingle hashes, packed as bytes."""
    return map_texts(
        docs,
        lambda texts: ((s.tobytes(),) for s in similarity.sets(texts)),
        "shingles binary",
    )


def with_shingle_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each shingle set's `n_shingles`, 128-bit `fingerprint`, count `vectors` and `prefix` (its rarest shingles)."""
    frequency_ranks = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_ranks(docs, similarity.shingle_words)
    )

    def build_profiles(texts: list[bytes]) -> Iterator[tuple]:
        for shingles in similarity.sets(texts):
            size = len(shingles)
            ranks = frequency_ranks.value[_get_sketch_cells(shingles)].astype(np.uint64)
            rarest_first = np.sort(ranks << np.uint64(48) | shingles >> np.uint64(16))
            prefix = sorted_distinct(
                rarest_first[: similarity.prefix_length(size)]
            ).view(np.int64)
            vectors = [
                build_count_vector(shingles, width).tobytes()
                for width in similarity.vector_widths(size)
            ]
            yield size, xxhash.xxh3_128_digest(shingles), vectors, prefix

    return map_texts(
        docs,
        build_profiles,
        "n_shingles long, fingerprint binary, vectors array<binary>, prefix array<long>",
    )


def _get_sketch_cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(_SKETCH_CELLS)).view(np.int64)


def _compute_frequency_ranks(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Count the corpus's shingles per sketch cell and rank the counts. The ranking affects performance, never results."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SKETCH_CELLS, np.uint32)
        for texts in iter_text_chunks(batches):
            np.add.at(
                counts,
                _get_sketch_cells(
                    ngram_hashes(Words(texts).hashes(), shingle_words)[-1]
                ),
                np.uint32(1),
            )
        yield from _pack_sketch_slices(enumerate(np.split(counts, _SKETCH_SLICES)))

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] += _unpack_sketch_slice(counts.as_py())
        yield from _pack_sketch_slices(totals.items())

    schema = "slice long, counts binary"
    slices_df = (
        docs.select(text_bytes())
        .mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(sum_slices, schema)
    )
    sketch = np.zeros((_SKETCH_SLICES, _SKETCH_CELLS // _SKETCH_SLICES), np.int64)
    for slice_id, counts in slices_df.collect():
        sketch[slice_id] = _unpack_sketch_slice(counts)
    distinct_counts = sorted_distinct(sketch.ravel())[: (1 << 16) - 1]
    return np.concatenate(
        [
            np.searchsorted(distinct_counts, slice_counts).astype(np.uint16)
            for slice_counts in sketch
        ]
    )


def _pack_sketch_slices(
    slices: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Serialize each non-zero slice using the smallest dtype that fits its counts."""
    for slice_id, counts in slices:
        if max_count := counts.max():
            yield pa.record_batch(
                {
                    "slice": [slice_id],
                    "counts": [counts.astype(np.min_scalar_type(max_count)).tobytes()],
                }
            )


def _unpack_sketch_slice(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        packed, f"u{len(packed) * _SKETCH_SLICES // _SKETCH_CELLS}"
    ).astype(np.int64)
