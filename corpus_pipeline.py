"""Five-stage pipeline from raw documents to tokens. Each stage reads the persisted output of the previous one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelflife.llm import bpe
from shelflife.llm.decontamination import drop_contaminated
from shelflife.llm.documents import text
from shelflife.llm.language import LanguageModel
from shelflife.llm.near_duplicates import drop_near_duplicates
from shelflife.llm.queries import TOKENIZER, read_table
from shelflife.llm.secret_scan import SecretScanner
from shelflife.llm.vocabulary import Vocabulary
from shelflife.sources.inputs import fingerprint, input_path
from shelflife.sources.scratch import scratch_path
from shelflife.sources.store import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the languages in `lang`."""
    return LanguageModel.fit(docs).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the smallest id in each near-duplicate cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute `n_chars` (null for null text). No rows are dropped."""
    return (
        SecretScanner.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless`: whether the ids decode to the text, treating null as empty."""
    decoded = bpe.encode_and_decode(docs, Vocabulary.load(TOKENIZER))
    return decoded.withColumn("lossless", col("decoded") == text()).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized corpus.

    Each stage processes full texts and passes extra columns through, unless it writes a column of the same name.
    Empty input gives empty output. Stages are checkpointed under `output_dir`, so an interrupted run can resume.
    """
    checkpoint_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir)
    input_version = fingerprint(
        spark, input_path(sf_dir, "documents"), input_path(sf_dir, "benchmark")
    )
    for name, stage in STAGES:
        table = Table(spark, f"{checkpoint_dir}/{name}")
        docs = table.ensure(input_version, partial(stage, spark, docs, sf_dir))
        input_version = table.version()
    return docs
