"""Test BM25 search against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shelflife.llm import search
from shelflife.llm.queries import bm25_search, read_table
from shelflife.llm.search import build_index, search_top_k
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, documents, table

QUERIES_SCHEMA = "query_id LONG, text STRING"


def count_terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force_bm25(docs, queries, k):
    term_freqs = {doc_id: count_terms(text) for doc_id, text in docs}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)
    for query_id, text in queries:
        scores, query_terms = [], count_terms(text)
        for doc_id, tf in term_freqs.items():
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            if shared_terms := query_terms.keys() & tf.keys():
                scores.append(
                    (
                        -math.fsum(
                            idf[t] * 2.2 * tf[t] / (tf[t] + length_norm)
                            for t in shared_terms
                        ),
                        doc_id,
                    )
                )
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


def assert_matches_brute_force(actual, docs, queries, k):
    actual, expected = sorted(actual.collect()), sorted(
        brute_force_bm25(docs, queries, k)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )


@pytest.mark.parametrize(
    "shard_bytes, k", [(1 << 24, 1), (40_000, 10)], ids=["one_shard", "three_waves"]
)
def test_results_match_brute_force_with_ties_broken_by_id(spark, shard_bytes, k):
    rare_gen = TextGenerator()
    common_gen = TextGenerator(1, n_words=30)
    texts = [
        f"{rare_gen.text(size)} {common_gen.text(size)}"
        for size in (2, 5, 20, 50) * 150
    ]
    texts += [*EDGE_CASE_TEXTS, *[texts[2]] * 40, rare_gen.text(40_000)]
    query_texts = [
        *texts[::13],
        *EDGE_CASE_TEXTS,
        texts[2],
        texts[-1],
        common_gen.text(1),
        common_gen.text(9),
        "unheard",
    ]
    queries = list(enumerate(query_texts))
    index = build_index(documents(spark, texts), shard_bytes)
    actual = search_top_k(
        index, table(spark, queries, QUERIES_SCHEMA), k, block_bytes=150_000
    )
    assert_matches_brute_force(actual, enumerate(texts), queries, k)


@pytest.mark.parametrize("cells", [0, 20_000], ids=["no_long_lists", "some_long_lists"])
def test_posting_lists_exceeding_long_list_budget_are_still_scored(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(search, "_LONG_LIST_CELLS", cells)
    rare_gen = TextGenerator()
    common_gen = TextGenerator(1, n_words=60)
    texts = [
        f"{rare_gen.text(size)} {common_gen.text(size)}" for size in (3, 11, 30) * 401
    ]
    texts += [texts[1]] * 300
    queries = list(enumerate([*texts[::10], None]))
    actual = search_top_k(
        build_index(documents(spark, texts)), table(spark, queries, QUERIES_SCHEMA), 3
    )
    assert_matches_brute_force(actual, enumerate(texts), queries, 3)


def test_index_clusters_blocks_by_topic_and_mixed_topic_queries_stay_exact(spark):
    generator = TextGenerator(n_words=150)
    texts = [
        re.sub(r"\w+", rf"{topic}\g<0>", generator.text(40)) for topic in "123" * 512
    ]
    index = build_index(documents(spark, texts))
    topics = (
        np.frombuffer(index.first().doc_ids, "<i8").reshape(-1, search._BLOCK_SLOTS) % 3
    )
    assert (topics == topics[:, :1]).all()
    queries = list(
        enumerate([*texts[::5], " ".join(texts[:2]), f"{texts[0]} {texts[1][:20]}"])
    )
    assert_matches_brute_force(
        search_top_k(index, table(spark, queries, QUERIES_SCHEMA), 4),
        enumerate(texts),
        queries,
        4,
    )


@pytest.mark.parametrize("repeats, width", [(255, 1), (70_000, 4)])
def test_term_counts_use_smallest_integer_width(spark, repeats, width):
    texts = ["a " * repeats, "a b", "b"]
    queries = [(1, "a b")]
    index = build_index(documents(spark, texts))
    assert len(index.first().counts) == 4 * width
    assert_matches_brute_force(
        search_top_k(index, table(spark, queries, QUERIES_SCHEMA)),
        enumerate(texts),
        queries,
        10,
    )


def test_bm25_search_uses_every_twentieth_document_as_query(spark, medium_dir):
    docs = read_table(spark, medium_dir).select("doc_id", "text").collect()
    assert_matches_brute_force(
        bm25_search(spark, medium_dir),
        docs,
        [row for row in docs if row.doc_id % 20 == 0],
        10,
    )


def test_handles_duplicate_ids_null_ids_and_unioned_indexes(spark):
    first_batch = table(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    second_batch = table(spark, [(2, "a"), (2, "b c")])
    queries = table(spark, [(9, "b"), (9, "b"), (None, "a")], QUERIES_SCHEMA)
    actual = search_top_k(
        build_index(first_batch).union(build_index(second_batch)), queries
    )
    assert_matches_brute_force(actual, [(1, "a b"), (2, "b c")], [(9, "b")], 10)


@pytest.mark.parametrize(
    "texts, queries",
    [([], [(1, "a")]), ([None], [(1, "a")]), (["a"], []), (["a"], [(1, "")])],
)
def test_empty_corpus_or_queries_return_no_results(spark, texts, queries):
    assert (
        search_top_k(
            build_index(documents(spark, texts)), table(spark, queries, QUERIES_SCHEMA)
        ).collect()
        == []
    )
