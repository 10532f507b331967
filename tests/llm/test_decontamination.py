"""Test benchmark contamination detection using injected items and a brute-force sliding-window reference."""

import re
from collections import Counter

import pytest

from shelflife.llm.decontamination import (
    ContaminationConfig,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
)
from shelflife.llm.queries import benchmark_contamination, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, by_id, documents, table
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id LONG, text STRING"


def extract_words(text):
    return set(re.findall(r"\w+", text.lower()))


def shingles(words):
    counts = Counter(zip(words, words[1:], words[2:]))
    return Counter(
        {shingle: count * len("".join(shingle)) for shingle, count in counts.items()}
    )


def brute_force_overlaps(texts, items):
    for doc_id, words in enumerate(text.split() for text in texts):
        for item_id, item in enumerate(text.split() for text in items):
            matches, item_shingles = [], shingles(item)
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                window_shingles = shingles(window)
                similarity = (window_shingles & item_shingles).total() / (
                    window_shingles | item_shingles
                ).total()
                if similarity >= 0.5:
                    matches.append((-similarity, start, start + len(window)))
            if matches:
                yield doc_id, item_id, -min(matches)[0], *min(matches)[1:]


@pytest.mark.parametrize(
    "skip_hopeless, part_bytes", [(True, 1 << 20), (False, 1 << 20), (True, 400)]
)
def test_contamination_matches_brute_force(spark, skip_hopeless, part_bytes):
    generator = TextGenerator(n_words=200)
    items = [generator.text(size) for size in (8, 14, 14, 20, 45)]
    texts = [
        f"{generator.text(9)} {generator.edited(item, n)} {generator.text(n)}"
        for item in items
        for n in (0, 1, 2, 3, 5)
    ]
    texts += [
        generator.text(60),
        " ".join(items[:3] * 2),
        items[4][:-30],
        items[3][: len(items[3]) // 2],
        "a b",
    ]
    matches = find_contamination(
        documents(spark, texts),
        table(spark, enumerate(items), ITEMS_SCHEMA),
        ContaminationConfig(skip_hopeless=skip_hopeless),
        part_bytes,
    )
    assert sorted(map(tuple, matches.drop("text_hash").collect())) == sorted(
        brute_force_overlaps(texts, items)
    )


def test_detects_partial_and_edited_items_just_above_similarity_threshold(spark):
    generator = TextGenerator()
    items = [generator.text(size) for size in (20, 30, 40)]
    texts = []
    for words in (item.split() for item in items for _ in range(40)):
        quarter, fifth = len(words) // 4, len(words) // 5
        texts.append(
            " ".join(
                [*generator.words(3), *words[:-quarter], *generator.words(quarter + 3)]
            )
        )
        texts.append(
            " ".join(
                [*words[: 2 * fifth], *generator.words(fifth), *words[3 * fifth :]]
            )
        )
    expected = sorted(brute_force_overlaps(texts, items))
    matches = find_contamination(
        documents(spark, texts), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert (
        len(expected) == 200
        and sorted(map(tuple, matches.drop("text_hash").collect())) == expected
    )


def test_flags_obfuscated_items_but_not_edge_case_texts(spark):
    generator = TextGenerator()
    item = generator.text(30)
    contaminated = [item.upper(), item.replace(" ", " | "), generator.edited(item, 2)]
    contaminated += [f"{generator.text(300_000)} {item}.", f"{item} " * 300]
    clean = [*EDGE_CASE_TEXTS, " ".join(sorted(item.split())), generator.text(500)]
    benchmark = table(
        spark,
        [(7, item), (7, item), (3, item), *enumerate(EDGE_CASE_TEXTS[:6], start=10)],
        ITEMS_SCHEMA,
    )
    report = by_id(
        build_contamination_report(documents(spark, contaminated + clean), benchmark)
    )
    assert [(row.contaminated, row.item_ids) for row in report] == [
        (True, [3, 7])
    ] * 5 + [(False, [])] * len(clean)


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    item = TextGenerator().text(15)
    clean = [(1, "other"), (None, "other"), (2, None), (2, None)]
    docs = table(spark, [(1, item), (1, item), (None, item), *clean])
    assert_same_rows(
        drop_contaminated(docs, table(spark, [(None, item)], ITEMS_SCHEMA)),
        table(spark, clean),
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a b c")]), (["a b c"], []), ([None], [(1, None)])]
)
def test_empty_tables(spark, texts, items):
    assert drop_contaminated(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
    ).count() == len(texts)


def test_query_finds_all_verbatim_items_in_sample_data(spark, medium_dir):
    items = read_table(spark, medium_dir, "benchmark").collect()
    for doc, row in zip(
        by_id(read_table(spark, medium_dir)),
        by_id(benchmark_contamination(spark, medium_dir)),
    ):
        assert {item.item_id for item in items if item.text in doc.text} <= set(
            row.item_ids
        )
        for item in (item for item in items if item.item_id in row.item_ids):
            assert len(extract_words(item.text) & extract_words(doc.text)) > 0.7 * len(
                extract_words(item.text)
            )
