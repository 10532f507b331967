"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from shelflife.llm.components import connected_components
from shelflife.llm.definitions import NEAR_DUPLICATES_SQL
from shelflife.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelflife.llm.queries import near_duplicates
from shelflife.sources.inputs import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    by_id,
    run_duckdb_query,
    documents,
    table,
)
from tests.support import assert_same_rows


def brute_force_duplicate_groups(texts, shingle_size):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_edge_case_corpus():
    generator = TextGenerator()
    base_text = generator.text(150)
    footer = generator.text(30)
    long_text = generator.text(60_000)
    sliding_words = generator.words(400)
    threshold_words = generator.words(103)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 20,
        *(generator.edited(base_text, edits) for edits in (1, 2, 3, 4, 5, 6) * 20),
        *(f"{generator.text(size)} {footer}" for size in (1, 2, 3, 5, 20, 60) * 6),
        *(" ".join(sliding_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(threshold_words[:size]) for size in (103, 83, 66)),
        *(
            "Two Words",
            "two  words",
            "two words more",
            "É a b c",
            "é a b c",
            long_text,
            generator.edited(long_text, 500),
        ),
    ]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [MinHashConfig(), MinHashConfig(shingle_words=4, block_documents=12)],
    ids=["whole", "blocks"],
)
def test_groups_match_brute_force(spark, as_if_large, settings):
    texts = make_edge_case_corpus()
    groups = find_near_duplicate_groups(documents(spark, texts), settings)
    assert list(map(tuple, by_id(groups))) == brute_force_duplicate_groups(
        texts, settings.shingle_words
    )


def test_query_matches_sql_definition(spark, medium_dir):
    assert_same_rows(
        near_duplicates(spark, medium_dir),
        run_duckdb_query(medium_dir, NEAR_DUPLICATES_SQL),
    )


def test_deduplication_keeps_all_columns_one_row_per_id_and_null_id_rows(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A b"),
        (8, "c"),
        (8, "d"),
        (None, "a b"),
        (-3, None),
        (-4, None),
    ]
    docs = table(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated,
        table(spark, [(5, "a b"), (8, "d"), (None, "a b"), (-3, None), (-4, None)]),
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    components = dict(
        connected_components(literal_table(spark, edges, "a LONG, b LONG")).collect()
    )
    assert components == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 999], 200
    )
