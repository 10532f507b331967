"""Test language identification and quality grading for held-out accuracy and edge cases."""

import math

import numpy as np
import pytest

from shelflife.llm.documents import stratified_sample
from shelflife.llm.language import LanguageModel
from shelflife.llm.quality import fit_quality_model
from shelflife.llm.queries import language_id, quality_grades, read_table
from shelflife.sources.inputs import literal_table
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, by_id, documents, table
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text STRING, lang STRING"
RATINGS_SCHEMA = "doc_id LONG, grade INT"


def test_stratified_sample_caps_rows_per_label_and_reweights(spark):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 999 THEN 'hot' END AS kind"
    )
    sample = stratified_sample(df, "kind", 50).groupBy("kind", "weight").count()
    assert sorted(map(tuple, sample.collect())) == [("hot", 80.0, 50), ("rare", 1.0, 3)]


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    rows = (
        language_id(spark, medium_dir)
        .join(read_table(spark, medium_dir), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        200 < len(is_correct) < 300
        and np.mean(is_correct) > 0.98
        and all(0 <= row.score <= 1 for row in rows)
    )


def test_language_model_prefers_known_words_and_backs_off_for_unknown_words(spark):
    rows = [
        ("aaa aaa aaa ba zzzz", "one"),
        ("zzz zzzzz zzz ba ba", "two"),
        ("aaa", None),
        (None, "three"),
        ("1", "4"),
    ]
    model = LanguageModel.fit(table(spark, rows, LABELLED_SCHEMA))
    texts = [
        "ZZZZ",
        "zzzzzz",
        "qqaqq",
        "ba",
        "中文",
        "aaa " * 200_000 + "zzz " * 200_000 * 2,
        None,
        "",
        "12 !",
    ]
    predicted = by_id(model.predict(documents(spark, texts)))
    assert [row.lang_pred for row in predicted] == [
        "one",
        "two",
        "one",
        "two",
        "one",
        "two",
        "und",
        "und",
        "und",
    ]
    assert [predicted[i].score for i in (0, 3, 4, 6)] == pytest.approx(
        [10 / 11, 2 / 3, 1 / 2, 0]
    )

    expected_rows = [(1, "zzz"), (1, "zzz"), (None, "zzz")]
    docs = table(spark, [*expected_rows, (2, "aaa"), (3, "ba"), (4, None)])
    assert_same_rows(
        model.keep(docs, ["two"], min_score=0.9), table(spark, expected_rows)
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["word", "1", None])
    assert {(row.lang_pred, row.score) for row in model.predict(docs).collect()} == {
        ("und", 0.0)
    }
    assert [row.text for row in model.keep(docs).collect()] == ["word"]


def test_quality_model_recovers_synthetic_cumulative_logit_on_held_out_documents(spark):
    generator = TextGenerator(n_words=40)
    rng = np.random.default_rng(0)
    effects = {"lucid": 2.5, "sourced": 1.5, "spam": -3.0}
    thresholds = np.array([-1.5, 0.5, 2.0])
    grades = [1, 2, 3, 5]
    has_word = rng.random((4_000, 3)) < 0.5
    latent = has_word @ list(effects.values())
    texts = [
        " ".join([*generator.words(10), *np.array(list(effects))[row]])
        for row in has_word
    ]
    labels = np.take(
        grades, np.searchsorted(thresholds, latent + rng.logistic(size=len(latent)))
    )
    docs = documents(spark, texts)
    model = fit_quality_model(
        docs,
        table(spark, enumerate(labels[:3_000].tolist()), RATINGS_SCHEMA),
        max_per_grade=700,
    )

    held_out = by_id(model.score(docs, min_grade=3))[3_000:]
    tail_probs = 1 / (1 + np.exp(thresholds - latent[3_000:, None]))
    assert model.grades == grades and np.diff(model.thresholds) == pytest.approx(
        np.diff(thresholds), abs=0.3
    )
    assert (
        np.abs([row.tail_probability for row in held_out] - tail_probs[:, 1]).mean()
        < 0.05
    )
    assert (
        np.abs(
            [row.expected_grade for row in held_out]
            - (1 + tail_probs @ np.diff(grades))
        ).mean()
        < 0.15
    )
    assert all(row.selected == (row.tail_probability >= 0.5) for row in held_out)


def test_quality_grades_query_rejects_low_quality_documents(spark, medium_dir):
    rated = (
        quality_grades(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert (
        np.mean(
            [row.selected == (row.quality == 1 and row.toxic == 0) for row in rated]
        )
        > 0.95
    )


def test_rejects_held_out_toxic_documents_when_all_grades_reach_sample_cap(spark):
    # Synthetic texts: low-quality ones use a separate vocabulary; toxic ones are good texts plus a placeholder slur.
    poor_gen = TextGenerator(seed=1)
    good_gen = TextGenerator()
    grades = [0, 1, 2] * 500
    texts = [
        (good_gen if grade else poor_gen).text(60) + f" slur{n % 5}" * (grade == 1)
        for n, grade in enumerate(grades)
    ]
    docs = documents(spark, texts)
    model = fit_quality_model(
        docs, table(spark, enumerate(grades[:1_200]), RATINGS_SCHEMA), max_per_grade=300
    )

    selected = [row.selected for row in by_id(model.score(docs, min_grade=2))[1_200:]]
    poor_rate, toxic_rate, good_rate = np.reshape(selected, (-1, 3)).mean(axis=0)
    assert poor_rate < 0.1 and toxic_rate < 0.1 and good_rate > 0.9


def test_edge_case_texts_and_ratings_produce_finite_grades(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TextGenerator().text(200_000)]),
        (1, ""),
        (None, "x"),
    ]
    ratings = [(0, 0), (1, 0), (3, 1), (3, 1), (6, 1), (4, None), (None, 2), (99, 2)]
    model = fit_quality_model(
        table(spark, rows), table(spark, ratings, RATINGS_SCHEMA), max_iterations=10
    )
    scored = model.score(table(spark, rows), 1).collect()
    assert model.grades == [0, 1] and len(scored) == len(rows)
    assert all(
        math.isclose(row.expected_grade, row.tail_probability, abs_tol=1e-12)
        for row in scored
    )
    assert model.score(documents(spark, []), 1).collect() == []


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None, False)), ([(0, 4)], (4.0, 1.0, True))]
)
def test_quality_model_handles_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, ["text"])
    scored = fit_quality_model(
        docs, literal_table(spark, ratings, RATINGS_SCHEMA)
    ).score(docs, 3)
    assert (
        tuple(scored.select("expected_grade", "tail_probability", "selected").first())
        == expected
    )
