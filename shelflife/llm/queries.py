"""Named queries that apply each corpus operator to the full `documents` table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_remove, col, crc32, sha2, size

from shelflife.llm import bpe, personal_data, secret_scan
from shelflife.llm.decontamination import build_contamination_report
from shelflife.llm.language import LanguageModel
from shelflife.llm.near_duplicates import MinHashConfig, find_near_duplicate_groups
from shelflife.llm.quality import fit_quality_model
from shelflife.llm.search import build_index, search_top_k
from shelflife.llm.spans import listed
from shelflife.llm.substrings import remove_repeated_passages
from shelflife.llm.token_counts import count_tokens
from shelflife.llm.vocabulary import Vocabulary
from shelflife.sources.inputs import input_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Map ratings to three grades: 0 for low quality, 1 for high quality but toxic, 2 for high quality and non-toxic.
GRADE_SQL = "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END"
TOP_GRADE = 2


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, table))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), MinHashConfig(shingle_words=4)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the `labels` table and predict each document's expected grade and top-grade probability."""
    docs = read_table(spark, data_dir)
    model = fit_quality_model(
        docs,
        read_table(spark, data_dir, "labels").selectExpr(
            "doc_id", f"{GRADE_SQL} AS grade"
        ),
    )
    return model.score(docs, TOP_GRADE).select(
        "doc_id", "expected_grade", "tail_probability", "selected"
    )


def bpe_encoding(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Round-trip each document through BPE, returning its token count and digests of the ids and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir), Vocabulary.load(tokenizer)
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_span_report(annotated: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    kinds = col("spans.kind")
    return annotated.select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(listed(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        listed(col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    docs = read_table(spark, data_dir)
    return _build_span_report(
        personal_data.PersonalDataModel.fit(docs).annotate(docs),
        personal_data.BASE_KINDS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with per-kind counts and a digest of the base spans."""
    docs = read_table(spark, data_dir)
    return _build_span_report(
        secret_scan.SecretScanner.fit(docs).annotate(docs), secret_scan.BASE_KINDS
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split for language identification."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return model.predict(docs).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 512-token context window."""
    counts = count_tokens(read_table(spark, data_dir), Vocabulary.load(tokenizer))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def bm25_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k BM25 matches for the full text of every twentieth document, allowing self-matches."""
    docs = read_table(spark, data_dir)
    return search_top_k(
        build_index(docs),
        docs.filter("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text"),
        k,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which items from the `benchmark` table appear in each document."""
    return build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
