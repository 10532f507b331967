"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in training for any language is scored by its log frequency in each language. An out-of-vocabulary
word is padded with a space on each side and gets the mean score of its longest known n-grams
(Jauhiainen et al., 2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from shelflife.llm.arrays import (
    sizes_to_row_indices,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from shelflife.llm.documents import stratified_sample, text, with_struct_fields
from shelflife.llm.tasks import broadcast_model, iter_text_slices, apply_vectorised
from shelflife.llm.words import Words, is_letter, hash_spans

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
_PREDICTION_SCHEMA = "STRUCT<lang_pred: STRING, score: DOUBLE>"

# Pseudocount for features unseen in a language, relative to the language with the most training data.
_SMOOTHING_COUNT = 0.1


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts), is_letter)


def _hash_features(
    words: Words, char_offsets: np.ndarray, word_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the selected words, or their n-grams of this order, and their positions in `word_indices`."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    if order == _WHOLE_WORD_ORDER:
        return hash_spans(words.data, starts, ends).view(np.int64), np.arange(
            len(word_indices)
        )
    padding = int(order > 1)
    char_starts = np.searchsorted(char_offsets, starts) - padding
    char_ends = np.searchsorted(char_offsets, ends) + padding
    ngram_counts = np.maximum(char_ends - char_starts - order + 1, 0)
    ngram_starts = concat_ranges(char_starts, ngram_counts)
    hashes = hash_spans(
        words.data, char_offsets[ngram_starts], char_offsets[ngram_starts + order]
    ) + np.uint64(order)
    return hashes.view(np.int64), sizes_to_row_indices(ngram_counts)


def _utf8_char_offsets(words: Words) -> np.ndarray:
    return np.flatnonzero(np.append(words.data & 0xC0 != 0x80, True))


@dataclass(frozen=True)
class LanguageModel:
    """A sparse model of each word's and n-gram's log frequency per language, relative to an unseen feature.

    The entries for `features[i]` span `bounds[i]` to `bounds[i + 1]`, one per language it was observed in.
    """

    languages: list[str]
    max_order: int
    features: pd.Index
    bounds: np.ndarray
    language_of_entry: np.ndarray
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_order: int = 5,
        max_documents: int = 2_000,
        max_bytes: int = 4 << 20,
    ) -> "LanguageModel":
        """Fit the model by counting the words and n-grams of rows that have a `text` and a `lang`.

        Randomly samples up to `max_documents` whole documents per language, stopping after the document that
        reaches `max_bytes` in total. This bounds the model size and limits class imbalance for rare languages.
        """

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                words = _split_words(batch["text"])
                labels = batch["lang"].dictionary_encode()
                char_offsets = _utf8_char_offsets(words)
                lang_ids = np.repeat(np.asarray(labels.indices), words.counts)
                _, unique_indices, word_counts = np.unique(
                    words.hashes() + lang_ids.astype(np.uint64),
                    True,
                    return_counts=True,
                )
                for order in range(max_order + 1):
                    hashes, positions = _hash_features(
                        words, char_offsets, unique_indices, order
                    )
                    table = pa.table(
                        {
                            "lang": lang_ids[unique_indices[positions]],
                            "feature": hashes,
                            "n": word_counts[positions],
                        }
                    )
                    table = table.group_by(
                        ["lang", "feature"], use_threads=False
                    ).aggregate([("n", "sum")])
                    table = table.set_column(
                        0, "lang", labels.dictionary.take(table["lang"])
                    )
                    yield from table.append_column(
                        "order", [np.full(len(table), order)]
                    ).to_batches()

        docs = labelled_df.select(col("lang").cast("string"), text().alias("text"))
        n_bytes = octet_length("text")
        lang_window = Window.partitionBy("lang").orderBy("place")
        sample_df = stratified_sample(docs, "lang", max_documents).withColumn(
            "before", F.sum(n_bytes).over(lang_window) - n_bytes
        )
        counts = (
            sample_df.where(col("before") < max_bytes)
            .repartition("lang", "place")
            .mapInArrow(
                count_features, "lang STRING, feature LONG, n_sum LONG, order LONG"
            )
            .groupBy("feature", "lang", "order")
            .agg(F.sum("n_sum").alias("n"))
            .toArrow()
            .to_pandas(strings_to_categorical=True)
            .sort_values("feature")
        )
        languages = sorted(counts["lang"].unique())
        totals = counts.groupby(["lang", "order"], observed=True)["n"].transform("sum")
        unseen_freq = _SMOOTHING_COUNT / totals.groupby(counts["order"]).transform(
            "max"
        )
        features = counts["feature"].to_numpy()
        offsets = run_offsets(features)
        log_ratios = np.log(counts["n"] / totals / unseen_freq).to_numpy(np.float32)
        codes = pd.Categorical(counts["lang"], languages).codes
        return cls(
            languages,
            max_order,
            pd.Index(features[offsets[:-1]]),
            offsets,
            codes,
            log_ratios,
        )

    def _log_scores(self, words: Words) -> np.ndarray:
        """Sum the word scores for each text and language."""
        n_languages = len(self.languages)
        char_offsets = _utf8_char_offsets(words)
        row_offsets = sizes_to_row_indices(words.counts) * n_languages
        scores = np.zeros(len(words.counts) * n_languages)
        unscored = np.arange(len(words.starts))
        for order in (_WHOLE_WORD_ORDER, *range(self.max_order, 0, -1)):
            hashes, positions = _hash_features(words, char_offsets, unscored, order)
            feature_ids = self.features.get_indexer(hashes)
            feature_ids, positions = (
                feature_ids[feature_ids >= 0],
                positions[feature_ids >= 0],
            )
            n_known = np.bincount(positions, minlength=len(unscored))
            sizes = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
            entries = concat_ranges(self.bounds[feature_ids], sizes)
            positions = np.repeat(positions, sizes)
            score_indices = (
                row_offsets[unscored][positions] + self.language_of_entry[entries]
            )
            scores += np.bincount(
                score_indices, self.gains[entries] / n_known[positions], len(scores)
            )
            unscored = unscored[n_known == 0]
        return scores.reshape(len(words.counts), n_languages)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        words = _split_words(texts)
        scores = self._log_scores(words)
        has_words = words.counts > 0
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            (scores.argmax(axis=1) + 1) * has_words
        )
        return to_struct_array(lang_pred=labels, score=confidence * has_words)

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_classifier = broadcast_model(spark, self)
        return apply_vectorised(
            lambda texts: broadcast_classifier.value._identify(texts),
            text(),
            _PREDICTION_SCHEMA,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add each text's most likely language as `lang_pred` and its posterior probability as `score`.

        Predicts `und` with score 0 if the text is null or has no letters, or if the model is empty. Tied languages
        (e.g. for an unseen script) share the posterior, and the first in alphabetical order is returned. Rows are
        scored independently on their full text. Existing columns with the same names are overwritten.
        """
        return with_struct_fields(docs, self._prediction(docs.sparkSession))

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of `languages` with at least `min_score`, leaving their columns unchanged.

        `languages` defaults to all trained languages. An empty model cannot classify, so it only drops texts
        with no letters.
        """
        if not self.languages:
            return docs.where(text().rlike(r"\p{L}"))
        scored_df = docs.select(
            struct("*").alias("row"), self._prediction(docs.sparkSession).alias("found")
        )
        is_target_language = col("found.lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        return scored_df.where(
            is_target_language & (col("found.score") >= min_score)
        ).select("row.*")
