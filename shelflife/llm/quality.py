"""Document quality scoring by ordinal regression on graded ratings.

The model is a cumulative logit: P(grade >= g) = sigmoid(w . x - t_g), with one weight vector w over hashed text
features and ascending thresholds t_g. It is fitted jointly on all cumulative splits of the grades (Li and Lin,
2007), which guarantees ordered thresholds at the optimum.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelflife.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    from_list_array,
    sizes_to_row_indices,
    run_offsets,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from shelflife.llm.documents import (
    stratified_sample,
    broadcast_if_small,
    select_docs_with_id,
    text,
    with_struct_fields,
)
from shelflife.llm.ordinal import fit_cumulative_logit
from shelflife.llm.tasks import broadcast_model, apply_vectorised
from shelflife.llm.words import Words, is_alphanumeric, mix64
from shelflife.sources.scratch import materialize


def _is_symbol(character: str) -> bool:
    return not (is_alphanumeric(character) or character.isspace())


def _hash_features(texts: pa.Array, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed features of each text as (row indices, feature indices).

    Each word and each run of symbols is a feature. Four bucketed features encode the text's length,
    unique-word ratio, unique-line ratio and symbol ratio.
    """
    words = Words.normalised(texts)
    symbols = Words.split(texts, _is_symbol)
    lines = Words.split(texts, lambda character: character != "\n")
    (
        (word_hashes, _, word_offsets),
        (symbol_hashes, _, symbol_offsets),
        (_, _, line_offsets),
    ) = (
        distinct_per_row(tokens.hashes(), tokens.bounds)
        for tokens in (words, symbols, lines)
    )
    stats = np.array(
        [
            np.log2(words.counts + 1),
            10 * np.diff(word_offsets) / np.maximum(words.counts, 1),
            10 * np.diff(line_offsets) / np.maximum(lines.counts, 1),
            10 * symbols.counts / np.maximum(symbols.counts + words.counts, 1),
        ]
    )
    stat_hashes = mix64(
        (np.floor(stats) * len(stats) + np.arange(len(stats))[:, None]).astype(
            np.uint64
        )
    )
    all_rows = np.arange(len(texts))
    rows = np.concatenate(
        [
            sizes_to_row_indices(np.diff(word_offsets)),
            sizes_to_row_indices(np.diff(symbol_offsets)),
            *[all_rows] * len(stats),
        ]
    )
    columns = np.concatenate([word_hashes, symbol_hashes, *stat_hashes]) % np.uint64(
        n_features
    )
    flat_indices = np.sort(rows * n_features + columns.view(np.int64))
    return np.divmod(flat_indices[run_start_mask(flat_indices)], n_features)


def _with_features(rated_docs: DataFrame, n_features: int) -> DataFrame:
    def extract_features(texts: pa.Array) -> pa.ListArray:
        rows, columns = _hash_features(texts, n_features)
        return to_list_array(columns, sizes_to_offsets(np.bincount(rows)))

    features = apply_vectorised(extract_features, col("text"), "ARRAY<LONG>")
    return rated_docs.select("doc_id", "grade", "weight", features.alias("features"))


@dataclass(frozen=True)
class QualityModel:
    """Fitted ordinal model: the `grades` seen in training, thresholds between adjacent grades, and shared weights."""

    grades: list[float]
    thresholds: np.ndarray
    weights: np.ndarray

    def _judge(self, texts: pa.Array, min_grade: float) -> pa.StructArray:
        rows, columns = _hash_features(texts, len(self.weights))
        margins = np.bincount(rows, self.weights[columns])[:, None] - self.thresholds
        cumulative_probs = np.column_stack(
            [np.ones(len(texts)), (1 + np.tanh(margins / 2)) / 2, np.zeros(len(texts))]
        )
        tail_probs = cumulative_probs[:, np.searchsorted(self.grades, min_grade)]
        return to_struct_array(
            expected_grade=-np.diff(cumulative_probs) @ self.grades,
            tail_probability=tail_probs,
        )

    def score(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` (the probability of at least `min_grade`) and `selected`.

        A row is selected if that probability is at least `min_probability`. Each row is scored independently on
        its full text, and null text is treated as empty. A model fitted on no ratings returns null scores and
        selects nothing. Existing columns with the same names are overwritten.
        """
        result_schema = "STRUCT<expected_grade: DOUBLE, tail_probability: DOUBLE>"
        model_broadcast = broadcast_model(docs.sparkSession, self)
        predictions = apply_vectorised(
            lambda texts: model_broadcast.value._judge(texts, min_grade),
            text(),
            result_schema,
        )
        scored = with_struct_fields(
            docs, predictions if self.grades else lit(None).cast(result_schema)
        )
        return scored.withColumn(
            "selected", coalesce(col("tail_probability") >= min_probability, lit(False))
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_per_grade: int = 2_500,
    n_features: int = 1 << 20,
    l1_penalty: float = 2e-4,
    max_iterations: int = 200,
) -> QualityModel:
    """Fit a quality model on `docs` joined to `ratings` on `doc_id`. A higher numeric `grade` is better.

    At most `max_per_grade` ratings are sampled per grade, then reweighted to the original grade distribution.
    Ratings with a null id or grade, or no matching document, are ignored; a document rated twice counts twice.
    Text is hashed into `n_features` buckets, and all that occur in the sample are fitted under `l1_penalty`.
    With fewer than two grades, all weights are 0.
    """
    ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    sampled_ratings = materialize(
        stratified_sample(ratings, "grade", max_per_grade), "ratings"
    )
    n_sampled = sampled_ratings.count()
    rated_docs = select_docs_with_id(docs).join(
        broadcast_if_small(sampled_ratings, n_sampled), "doc_id"
    )
    sample = (
        _with_features(rated_docs, n_features)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    labels = np.asarray(sample["grade"])
    weights = np.zeros(n_features)
    grades = np.unique(labels).tolist()
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    features, sizes = from_list_array(sample["features"])
    order = np.argsort(features, kind="stable")
    offsets = run_offsets(features[order])
    targets = labels[:, None] >= grades[1:]
    weights[features[order[offsets[:-1]]]], thresholds = fit_cumulative_logit(
        sizes_to_row_indices(sizes)[order],
        offsets,
        targets,
        np.asarray(sample["weight"]),
        l1_penalty,
        max_iterations,
    )
    return QualityModel(grades, np.maximum.accumulate(thresholds), weights)
