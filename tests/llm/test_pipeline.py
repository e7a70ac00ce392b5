"""Test that each pipeline stage filters as expected and that clean documents pass through every stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    are_input_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import collect_rows

BOILERPLATE = generate_text("boilerplate", 12)
QUESTION = generate_text("question", 15)

# Synthetic documents covering repeated lines, near-duplicates, contamination and low-quality text.
SYNTHETIC_DOCS = [
    (20, f"{generate_text(20, 80)}\n{BOILERPLATE}"),
    (21, f"{generate_text(21, 80)}\n{BOILERPLATE}"),
    (22, generate_text(22, 200)),
    (23, f"{generate_text(22, 200)} and then"),
    (24, f"{generate_text(24, 80)} {QUESTION}"),
    (25, generate_text(25, 80).replace(" ", "### ")),
]


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_input_tables(rows):
        docs = with_conflicting_columns(documents(spark, rows)).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        documents(spark, [(1, QUESTION)], "item_id").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_retains_expected_documents(spark, folder_with):
    data_dir = folder_with(EDGE_CASE_ROWS + SYNTHETIC_DOCS)
    doc_ids_by_stage = []
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        rows = collect_rows(docs := spark.read.parquet(f"{data_dir}/{name}"))
        if "piece" in docs.columns:
            rows = [row for row in rows if row["piece"] == 0]
        else:
            assert docs.schema == input_df.schema and are_input_columns_preserved(rows)
            assert all(row["n_chars"] == len(row["text"]) for row in rows)
            assert sum(BOILERPLATE in row["text"] for row in rows) == (
                1 if doc_ids_by_stage else 2
            )
        doc_ids_by_stage.append(sorted(row["doc_id"] or 0 for row in rows))

    assert doc_ids_by_stage == [
        [0, 0, 5, 5, 6, 6, 8, 20, 21, 22, 23, 24],
        [0, 5, 5, 6, 6, 8, 20, 21, 22, 23, 24],
        [0, 5, 6, 6, 8, 20, 21, 22, 24],
        [0, 5, 6, 6, 8, 20, 21, 22],
        [0, 5, 6, 6, 8, 20, 21, 22],
    ]


def test_keeps_repeated_footer_only_in_first_document(spark):
    docs = documents(
        spark, [(n, f"{generate_text(n, 20)}\nBack to top") for n in range(3)]
    )
    rows = collect_rows(
        corpus_pipeline.remove_repeated_lines(spark, docs, "").orderBy("doc_id")
    )
    assert [row["text"] for row in rows] == [
        f"{generate_text(0, 20)}\nBack to top",
        generate_text(1, 20),
        generate_text(2, 20),
    ]


def test_empty_input(spark, folder_with):
    packed_df = corpus_pipeline.run(spark, folder_with([]))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
