"""Synthetic documents for testing the corpus operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from shelflife.sources.inputs import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!!! ???",
    "\0",
    "naïve 中文 😀 \u3000end",
    "one\x0btwo\x0cthree\r\n",
]

# Extra input columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "value spans score n_tokens token_ids lang_pred kept positions label row shard similarity text_hash".split()


class TextGenerator:
    """Seeded generator of reproducible synthetic words and text."""

    def __init__(self, seed=0, letters="abcdefghijklmnopqrstuvwxyz", n_words=3_000):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(letters, k=self.random.randint(2, 11)))
            for _ in range(n_words)
        ]

    def words(self, count):
        return self.random.choices(self.vocabulary, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, n_edits):
        """Return the text with `n_edits` words replaced at random."""
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)


def table(spark, rows, schema="doc_id LONG, text STRING"):
    """Build a DataFrame from the rows, add the conflicting columns and coalesce to three partitions."""
    conflicting_columns = (f"'clash' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    return (
        literal_table(spark, rows, schema)
        .selectExpr("*", *conflicting_columns)
        .coalesce(3)
    )


def documents(spark, texts):
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def by_id(rows):
    """Collect a DataFrame and return its rows sorted by `doc_id`."""
    return sorted(rows.collect(), key=lambda row: row.doc_id)


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against `documents.parquet` in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{Path(data_dir) / 'documents.parquet'}'"
    )
    return pa.table(connection.sql(query))
