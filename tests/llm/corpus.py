"""Small synthetic text corpora for tests."""

import random
from pathlib import Path

import duckdb
from pyspark.sql.functions import col, lit, when

from scrubline.llm.tables import CORPUS_TABLES
from tests.support import create_dataframe

SYLLABLES = "an ber ch do en fi gu ha in jo ka le mo nü or pa qu re st ti ur vé".split()

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row id count size content digest rank length start starts stops gaps weight target copies point shard slot "
    "SCORE predicted spans base_spans kept license cosine directory version own sequence_id offset _range _place a.b"
).split()


def random_text(rng, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_dataframe(spark, full_rows, CORPUS_TABLES["documents"])


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


LONG_TEXT = random_text(random.Random(0), 60_000)
DUPLICATE_ROW = (6, "a row that was delivered twice over", "web")
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n ", "web"),
    (4, LONG_TEXT, "books"),
    (-5, "Straße 😀 \x00 İ", None),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (7, "one id with this text", "web"),
    (7, "one id with a second text", "books"),
    (None, "a text without an id", "web"),
    (None, None, None),
]


def make_edge_case_documents(spark):
    """Create documents with nulls in every column, blank and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS).withColumn(
            "lang", when(col("doc_id") > 3, "en")
        )
    )


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{Path(data_dir, table)}.parquet')"
            )
        return connection.sql(query).to_arrow_table()
