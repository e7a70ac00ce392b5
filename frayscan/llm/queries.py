"""Predefined queries that each run one operator, with production settings, on a directory's full `documents` table."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.llm import pii, secrets
from frayscan.llm.decontamination import mark_contamination
from frayscan.llm.jaccard_join import jaccard_join
from frayscan.llm.language_model import score_texts, train_ngram_model
from frayscan.llm.licenses import find_licenses
from frayscan.llm.line_dedup import drop_repeated_lines
from frayscan.llm.packing import pack_pieces
from frayscan.llm.pii_examples import generate_synthetic_examples
from frayscan.llm.quality_classifier import score_quality, train_quality_model
from frayscan.llm.quality_rules import MAX_REPEATED_PERCENT, MIN_WORDS, apply_rules
from frayscan.llm.secret_examples import generate_synthetic_credentials
from frayscan.llm.spans import format_spans
from frayscan.llm.tokenizing import tokenize_into_chunks
from frayscan.sources.endpoints import Files

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    source = Files(str(data_dir)) / f"{name}.parquet"
    return source.read(spark, spark.read.parquet(source.path).schema, spread)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and a checksum of its token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_chunks(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII, returning counts and a digest of the regex matches, plus all detected spans."""
    docs = _read_documents(spark, data_dir)
    model = pii.train_pii_model(generate_synthetic_examples(docs))
    return _build_span_report(pii.find_pii(docs, model), pii.PATTERN_KINDS)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a classifier trained on weak corpus labels."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality", "kept"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning the deduplicated text and the runs' locations."""
    deduplicated_df = drop_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated_df.select("doc_id", "text", "n_removed_lines", "repeated_runs")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, returning one row per document piece."""
    return pack_documents(_read_documents(spark, data_dir))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at 0.9 Jaccard similarity of three-word shingles."""
    return jaccard_join(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the regex matches, plus all detected spans."""
    docs = _read_documents(spark, data_dir)
    model = secrets.train_secret_model(generate_synthetic_credentials(docs))
    return _build_span_report(secrets.find_secrets(docs, model), secrets.PATTERN_KINDS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model and a unigram baseline, fit on an 80% split."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)
    )
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_ngram_model(docs.filter(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from `benchmark`, and add a digest of the matched item ids."""
    marked_df = mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, and each notice with its location and wording differences."""
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    evaluated_df = apply_rules(_read_documents(spark, data_dir), report=metric_names)
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )


def _build_span_report(
    scanned_df: DataFrame, pattern_kinds: Sequence[str]
) -> DataFrame:
    matches = F.filter("spans", lambda span: span["by_pattern"])
    counts = [
        (F.size(matches) - F.size(F.array_remove(matches["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in pattern_kinds
    ]
    digest = F.sha2(format_spans(matches), 256).alias("base_sha256")
    return scanned_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
