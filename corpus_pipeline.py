"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
regardless of their names. Null ids and duplicate rows are accepted, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscan.llm.decontamination import drop_contaminated
from frayscan.llm.jaccard_join import drop_near_duplicates
from frayscan.llm.line_dedup import drop_repeated_lines
from frayscan.llm.quality_rules import apply_rules
from frayscan.llm.queries import pack_documents, read_table
from frayscan.session import new_scratch_path
from frayscan.sources.endpoints import Files


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return apply_rules(_with_original_row(docs)).filter("kept").select("original.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, update `n_chars`, and drop documents left blank."""
    is_shortened = F.col("n_removed_lines") > 0
    original = F.col("original")
    deduped_df = drop_repeated_lines(_with_original_row(docs)).filter(
        ~is_shortened | F.col("text").rlike(r"\S")
    )
    updated = original.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField(
            "n_chars", F.when(is_shortened, length).otherwise(original["n_chars"])
        )
    return deduped_df.select(updated.alias("updated")).select("updated.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared checkpoint directory."""
    scratch_dir = Files(new_scratch_path(spark, "corpus-pipeline"))
    df = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        df = (scratch_dir / name).create(stage(spark, df, sf_dir))
    return df


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Nest each input row in an `original` struct so that an operator's output columns cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))
