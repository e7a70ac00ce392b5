"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Every n-gram of every training document is counted, with no frequency cutoff. The hash space is partitioned into shards
in proportion to the corpus size, and the task that aggregates a shard's counts builds its part of the filter. The parts
are broadcast as one filter, so texts are scored without a shuffle. If the filter is too large to broadcast, the
distinct n-grams of each chunk of texts are shuffled to the shards instead, which produces the same scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frayscan.llm import log_bloom
from frayscan.llm.batches import map_texts, text_bytes, iter_text_chunks
from frayscan.llm.log_bloom import BLOCK_BYTES
from frayscan.llm.tables import (
    document_key,
    configure_text_session,
    join_document_results,
)
from frayscan.llm.words import Words, ngram_hashes, sorted_distinct

_SCORES_SCHEMA = "n_tokens long, score double, n_known long, unigram_score double"
_LOOKUP_RESULTS_SCHEMA = "chunk long, shard long, replies binary"
_BOUNDARY_TOKEN = np.uint64(0x5EA1ED)

_TEXT_BYTES_PER_SHARD = 8 << 20
_MAX_SHARDS = 1 << 22
_KEYS_PER_PARTIAL_COUNT = 2 << 20

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram language model.

    `shards` has one row per `shard`, with its filter `bits`, sorted word hashes (`words`) and exact `word_counts`.
    """

    order: int
    shards: DataFrame
    block_starts: np.ndarray
    n_tokens: int
    n_distinct_tokens: int

    @property
    def n_bytes(self) -> int:
        return int(self.block_starts[-1]) * BLOCK_BYTES + 16 * self.n_distinct_tokens


def train_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Train a model by counting the n-grams of all rows, including duplicates.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token. A null or empty
    text has only the end token. Tokens are identified by 64-bit hashes. An empty input produces an empty model.
    """
    configure_text_session(docs.sparkSession)
    texts = docs.select(text_bytes().alias("text"))
    n_shards = min(_estimate_n_partitions(texts), _MAX_SHARDS)
    partial_counts = texts.mapInArrow(
        partial(_preaggregate_ngrams, order, n_shards),
        "shard long, n long, keys binary, counts binary",
    )
    schema = "shard long, bits binary, words binary, word_counts binary, n_tokens long"
    shards = (
        partial_counts.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_build_shards, schema)
        .checkpoint()
    )

    sizes = np.zeros((n_shards, 3), np.int64)
    for shard, *size in shards.select(
        "shard", F.length("bits"), F.length("words"), "n_tokens"
    ).collect():
        sizes[shard] = size
    block_starts = np.cumsum([0, *np.maximum(sizes[:, 0] // BLOCK_BYTES, 1)])
    return NgramModel(
        order, shards, block_starts, int(sizes[:, 2].sum()), int(sizes[:, 1].sum()) // 8
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    prior_weight: float = 300.0,
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Add `n_tokens` and `score`, the log10 probability of the whole text under the counts in the filter.

    Each order is interpolated with the next lower order: p(w | h) = (c(hw) + s p') / (c(h) + s), where s is
    `prior_weight` plus c(h), which also dampens quantisation error. Unigrams use add-0.5 smoothing.

    As a baseline, `unigram_score` is the log10 probability under exact word counts alone, and `n_known` counts the
    tokens seen in training. Rows are scored independently, and a null or empty text is scored as just the end token.
    """
    scorer = _Scorer(
        model.order, model.n_tokens + 0.5 * (model.n_distinct_tokens + 1), prior_weight
    )
    if model.n_bytes > max_broadcast_bytes:
        return _score_by_shuffle(docs, model, scorer)
    tables_bc = docs.sparkSession.sparkContext.broadcast(_ShardTables.gather(model))
    return map_texts(
        docs,
        lambda texts: scorer.score(
            texts, tables_bc.value.levels, tables_bc.value.counts
        ),
        _SCORES_SCHEMA,
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    unigram_mass: float
    prior_weight: float

    def score(
        self, texts: list[bytes], lookup_levels: Lookup, lookup_counts: Lookup
    ) -> Iterator[tuple]:
        tokens, context_lengths, starts = _tokenize(texts)
        distinct, inverse = np.unique(tokens, return_inverse=True)
        exact_counts = lookup_counts(distinct)[inverse]
        levels = lookup_levels(distinct)[inverse]
        count_by_level = log_bloom.expected_counts(np.arange(log_bloom.MAX_LEVEL + 1))
        probs = np.minimum((count_by_level[levels] + 0.5) / self.unigram_mass, 1)
        for n_context, ngrams in enumerate(ngram_hashes(tokens, self.order)[1:], 1):
            distinct, inverse = np.unique(ngrams, return_inverse=True)
            context_counts = count_by_level[levels[:-1]]
            # An n-gram cannot be more frequent than its prefix or suffix; capping it corrects many false positives.
            levels = np.minimum(
                lookup_levels(distinct)[inverse], np.minimum(levels[:-1], levels[1:])
            )
            prior = self.prior_weight + context_counts
            lower_order_probs = probs[n_context:]
            smoothed = (count_by_level[levels] + prior * lower_order_probs) / (
                context_counts + prior
            )
            probs[n_context:] = np.where(
                context_lengths[n_context:] >= n_context, smoothed, lower_order_probs
            )

        terms = (
            context_lengths > 0,
            np.log10(probs),
            exact_counts > 0,
            np.log10((exact_counts + 0.5) / self.unigram_mass),
        )
        return zip(*(np.add.reduceat(term, starts).tolist() for term in terms))


@dataclass(frozen=True)
class _ShardTables:
    """In-memory Bloom filter and word counts for one or more shards."""

    block_starts: np.ndarray
    bits: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def gather(cls, model: NgramModel) -> _ShardTables:
        """Collect the shards one partition at a time, so the driver holds only one copy of the filter."""
        bits = np.zeros(model.block_starts[-1] * BLOCK_BYTES, np.uint8)
        vocabularies = {}
        for row in model.shards.toLocalIterator():
            bits[model.block_starts[row.shard] * BLOCK_BYTES :][: len(row.bits)] = (
                np.frombuffer(row.bits, np.uint8)
            )
            vocabularies[row.shard] = row.words, row.word_counts
        words, counts = (
            b"".join(vocabularies[shard][column] for shard in sorted(vocabularies))
            for column in (0, 1)
        )
        return cls.unpack(model.block_starts, bits.data, words, counts)

    @classmethod
    def unpack(
        cls, block_starts: Sequence[int], bits: bytes, words: bytes, word_counts: bytes
    ) -> _ShardTables:
        counts = _downcast_counts(np.frombuffer(word_counts, np.int64))
        return cls(
            np.asarray(block_starts),
            np.frombuffer(bits, np.uint8),
            np.frombuffer(words, np.uint64),
            counts,
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        return log_bloom.read_levels(
            self.bits, _block_numbers(keys, self.block_starts), keys
        )

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return _look_up(self.words, self.word_counts, keys)


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token hashes, the context length of each token, and the start offset of each text.

    Each text's end token also serves as the start token of the next text. An extra one precedes the first text.
    """
    words = Words(texts)
    tokens = np.insert(words.hashes(), words.bounds, _BOUNDARY_TOKEN)
    starts = words.bounds[:-1] + np.arange(len(texts)) + 1
    context_lengths = np.arange(2, len(tokens) + 1) - np.repeat(
        starts, np.diff(words.bounds) + 1
    )
    return tokens, np.append(0, context_lengths), starts


def _hash_ngrams(texts: list[bytes], order: int) -> Iterator[np.ndarray]:
    """For each n up to `order`, yield the hashes of all n-grams that do not cross a text boundary."""
    tokens, context_lengths, _ = _tokenize(texts)
    for n_context, ngrams in enumerate(ngram_hashes(tokens, order)):
        yield ngrams[context_lengths[n_context:] >= max(n_context, 1)]


def _estimate_n_partitions(texts: DataFrame) -> int:
    return (
        texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_SHARD + 1


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[slice]]:
    """Return the shards that the keys map to, and the slice of `sorted_keys` for each shard."""
    shards = _shard_numbers(sorted_keys, n_shards)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], [
        slice(start, end) for start, end in pairwise([*starts, len(shards)])
    ]


def _shard_numbers(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (keys >> np.uint64(32)).view(np.int64) * n_shards >> 32


def _block_in_shard(keys: np.ndarray, n_blocks: np.ndarray | int) -> np.ndarray:
    return keys.astype(np.uint32).astype(np.int64) * n_blocks >> 32


def _block_numbers(keys: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    shards = _shard_numbers(keys, len(block_starts) - 1)
    return block_starts[shards] + _block_in_shard(
        keys, block_starts[shards + 1] - block_starts[shards]
    )


def _look_up(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(sorted_keys[:-1], keys)
    return np.where(sorted_keys[indices] == keys, values[indices], 0).astype(np.int64)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _preaggregate_ngrams(
    order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-grams a few million at a time, so a frequent n-gram shuffles only a few entries."""
    buffers: dict[int, list[np.ndarray]] = {n: [] for n in range(1, order + 1)}

    def flush(n: int) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffers[n]), return_counts=True)
        buffers[n].clear()
        shards, slices = _split_by_shard(keys, n_shards)
        serialized = {
            "keys": _serialize_arrays(keys[s] for s in slices),
            "counts": _serialize_arrays(_downcast_counts(counts[s]) for s in slices),
        }
        return pa.record_batch(
            {"shard": shards, "n": np.full(len(shards), n), **serialized}
        )

    for texts in iter_text_chunks(batches):
        for n, ngrams in enumerate(_hash_ngrams(texts, order), 1):
            buffers[n].append(ngrams)
            if sum(map(len, buffers[n])) >= _KEYS_PER_PARTIAL_COUNT:
                yield flush(n)
    yield from (flush(n) for n in buffers if buffers[n])


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, partial_counts in groupby(rows, lambda row: row["shard"]):
        unigram_acc = _CountAccumulator()
        higher_order_acc = _CountAccumulator()
        for record in partial_counts:
            keys = np.frombuffer(record["keys"], np.uint64)
            counts = np.frombuffer(
                record["counts"], f"u{len(record['counts']) // len(keys)}"
            )
            (unigram_acc if record["n"] == 1 else higher_order_acc).add(keys, counts)

        word_keys, word_counts = unigram_acc.totals()
        keys, counts = map(
            np.append, (word_keys, word_counts), higher_order_acc.totals()
        )
        levels = log_bloom.quantise(counts)
        n_blocks = log_bloom.required_blocks(levels)
        bits = np.zeros(n_blocks * BLOCK_BYTES, np.uint8)
        log_bloom.insert(bits, _block_in_shard(keys, n_blocks), keys, levels)
        arrays = {"bits": bits, "words": word_keys, "word_counts": word_counts}
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        yield pa.record_batch(
            {"shard": [shard], **serialized, "n_tokens": [int(word_counts.sum())]}
        )


class _CountAccumulator:
    """Sums counts by key, merging whenever its size doubles so memory scales with the number of distinct keys."""

    def __init__(self) -> None:
        self._keys = [np.empty(0, np.uint64)]
        self._counts = [np.empty(0, np.int64)]
        self._n_unmerged = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys.append(keys)
        self._counts.append(counts.astype(np.int64))
        self._n_unmerged += len(keys)
        if self._n_unmerged > max(len(self._keys[0]), _KEYS_PER_PARTIAL_COUNT):
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(np.concatenate(self._keys), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, inverse, np.concatenate(self._counts))
        self._keys, self._counts, self._n_unmerged = [keys], [counts], 0
        return keys, counts


def _score_by_shuffle(docs: DataFrame, model: NgramModel, scorer: _Scorer) -> DataFrame:
    """Score texts by shuffling n-gram lookups to the shards instead of broadcasting the model.

    N-grams are deduplicated within each chunk of texts, so a frequent n-gram is looked up only once per chunk.
    """
    n_shards = len(model.block_starts) - 1
    texts = docs.select(text_bytes().alias("text"), document_key().alias("key"))
    n_chunks = _estimate_n_partitions(texts)
    output_schema = StructType(
        [texts.schema["key"], *StructType.fromDDL(_SCORES_SCHEMA)]
    )

    def get_distinct_keys(chunk: pa.Table) -> np.ndarray:
        ngrams = [
            keys
            for batch in iter_text_chunks(chunk.to_batches())
            for keys in _hash_ngrams(batch, scorer.order)
        ]
        return sorted_distinct(np.concatenate(ngrams))

    def build_requests(chunk: pa.Table) -> pa.Table:
        shards, slices = _split_by_shard(keys := get_distinct_keys(chunk), n_shards)
        chunk_ids = pa.repeat(chunk["chunk"][0], len(shards))
        return pa.table(
            {
                "chunk": chunk_ids,
                "shard": shards,
                "keys": _serialize_arrays(keys[s] for s in slices),
            }
        )

    def look_up_keys(requests: pa.Table, shard: pa.Table) -> pa.Table:
        bits, words, counts = (
            b"".join(shard[name].to_pylist())
            for name in ("bits", "words", "word_counts")
        )
        bits = bits or bytes(BLOCK_BYTES)
        tables = _ShardTables.unpack([0, len(bits) // BLOCK_BYTES], bits, words, counts)
        requested_keys = (
            np.frombuffer(keys.as_buffer(), np.uint64) for keys in requests["keys"]
        )
        packed_results = _serialize_arrays(
            tables.counts(keys) << 8 | tables.levels(keys) for keys in requested_keys
        )
        return requests.select(["chunk", "shard"]).append_column(
            "replies", packed_results
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        packed_results = np.frombuffer(
            b"".join(responses.sort_by("shard")["replies"].to_pylist()), np.int64
        )
        keys = get_distinct_keys(chunk)
        lookups = partial(_look_up, keys, packed_results & 0xFF), partial(
            _look_up, keys, packed_results >> 8
        )
        rows = [
            row
            for batch in iter_text_chunks(chunk.to_batches())
            for row in scorer.score(batch, *lookups)
        ]
        return pa.table([chunk["key"], *zip(*rows)], output_schema.names)

    chunked = (
        texts.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(n_chunks)))
        .repartition("chunk")
        .distinct()
    )
    requests = chunked.groupBy("chunk").applyInArrow(
        build_requests, "chunk long, shard long, keys binary"
    )
    # If the input is much larger than the training corpus, replicate each shard and spread its lookups over the replicas.
    n_replicas = -(-n_chunks // (2 * n_shards))
    replicas = model.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
    )
    grouped_requests = requests.withColumn("copy", F.col("chunk") % n_replicas).groupBy(
        "shard", "copy"
    )
    responses = grouped_requests.cogroup(
        replicas.groupBy("shard", "copy")
    ).applyInArrow(look_up_keys, _LOOKUP_RESULTS_SCHEMA)
    scores = (
        chunked.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, output_schema)
    )
    return join_document_results(docs, scores.checkpoint())
