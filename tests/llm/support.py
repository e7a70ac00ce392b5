"""Small test corpora and shared helpers. All text is synthetic."""

from random import Random

import pyarrow as pa

from tests.support.rows import collect_rows

_SYLLABLES = "ba ko mi ru te lan sor vek dé ün".split()


def generate_text(seed, n_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(f"long {line}", 30) for line in range(5_000))

# Covers nulls, empty and very long texts, a duplicate row, ID and text, and characters of every UTF-8 byte length.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "x"),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (6, generate_text(6, 60)),
    (6, generate_text(7, 60)),
    (None, generate_text(8, 60)),
    (None, generate_text(6, 60)),
    (None, None),
    (7, "Émile Z 😀 \x00 中文\x1c ΣΑΣ\vİ\f<|endoftext|>"),
    (8, LONG_TEXT),
    (-9, "z" * 30_000),
]

# Names that collide with the operators' internal or output columns, including case variants, and one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_helper0",
    "Words",
    "hash",
    "node",
    "first",
    "start",
    "count",
    "original",
    "a.b",
    "kept",
    "spans",
]


def documents(spark, rows, id_column="doc_id"):
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3).checkpoint()


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "CAST(NULL AS string) AS lang",
    )


def are_input_columns_preserved(rows, replaced=()):
    return all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def collect_by_text(df, column):
    return {row["text"]: row[column] for row in collect_rows(df)}


def split_words(text):
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def id_order(doc_id):
    return doc_id is None, doc_id or 0
