"""Test repeated passage removal against a brute-force lookup of all word windows."""

import re

import pytest

from shelflife.llm.definitions import REPEATED_PASSAGES_SQL
from shelflife.llm.queries import repeated_passages
from shelflife.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    by_id,
    run_duckdb_query,
    documents,
    table,
)
from tests.support import assert_same_rows, session_settings


def brute_force_repeated_spans(texts, window):
    seen = set()
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(start, start + window)
        }
        seen.update(ngrams)
        yield len(words), sorted(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


@pytest.mark.parametrize("window, batch_rows", [(13, 1), (13, 10_000), (4, 7), (1, 3)])
def test_removes_exactly_the_words_in_previously_seen_windows(
    spark, window, batch_rows
):
    generator = TextGenerator()
    two_word_gen = TextGenerator(1, n_words=2)
    long_text = generator.text(50_000)
    shared_text = generator.text(60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        f"{shared_text} {shared_text}",
        long_text,
        generator.edited(long_text, 2_000),
        "la " * 5_000,
        "la " * 20,
    ]
    for size in (12, 13, 14):
        for prefix_length in range(8):
            passage = generator.text(size)
            texts += [
                f"{generator.text(prefix_length)} {passage}",
                f"{passage}\n{generator.text(3)} {shared_text}",
                passage.upper(),
            ]
    texts += [two_word_gen.text(40) for _ in range(40)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        cleaned = by_id(
            remove_repeated_passages(
                documents(spark, texts).repartition(3), window, bucket_bytes=50_000
            )
        )
    for row, (n_words, removed, expected_text) in zip(
        cleaned, brute_force_repeated_spans(texts, window), strict=True
    ):
        assert (row.n_words, row.n_removed, row.text) == (
            n_words,
            len(removed),
            expected_text,
        )
        assert [
            pos for span in row.removed for pos in range(span.start, span.end)
        ] == removed
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )


def test_query_matches_sql_definition(spark, medium_dir):
    assert_same_rows(
        repeated_passages(spark, medium_dir),
        run_duckdb_query(medium_dir, REPEATED_PASSAGES_SQL),
    )


def test_handles_duplicate_and_null_ids(spark):
    docs = table(
        spark,
        [
            (2, "a b c"),
            (2, "a b c"),
            (None, "a b c"),
            (3, "a"),
            (3, "a b c d"),
            (-1, "b c"),
        ],
    )
    assert [
        (row.doc_id, row.text) for row in by_id(remove_repeated_passages(docs, 3))
    ] == [(-1, "b c"), (2, "a b c"), (3, "d")]


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
