"""End-to-end tests for the five-stage corpus pipeline. The credential in the test corpus is fake."""

import pytest

import corpus_pipeline
from shelflife.sources.store import Table
from tests.llm.corpora import TextGenerator, table
from tests.support import stopping_at_commit

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def write_corpus(spark, data_dir, rows, items):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, items, "item_id LONG, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(spark, tmp_path):
    lang_one_gen = TextGenerator(1, "ghijklm", 200)
    lang_two_gen = TextGenerator(2, "nopqrstu", 200)
    original = lang_one_gen.text(200)
    item = lang_two_gen.text(20)
    texts = {
        0: original,
        1: lang_two_gen.text(100_000),
        2: f"{lang_one_gen.text(30)} password: correct-horse-battery",
        3: None,
        4: "12345 !",
        5: original,
        6: lang_one_gen.edited(original, 1),
        7: f"{lang_two_gen.text(40)} {item}",
    }
    rows = [
        (doc_id, text, "two" if doc_id in (1, 7) else "one", None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*rows, rows[0], (None, lang_two_gen.text(9), None, "web", 0)],
        [(1, item)],
    )
    stages = [
        Table(spark, f"{data_dir}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]

    with stopping_at_commit("decontamination"):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    committed_versions = [stage.version() for stage in stages[:2]]
    result = {
        row.doc_id: row
        for row in corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    }

    assert [stage.version() for stage in stages[:2]] == committed_versions
    assert [stage.read().count() for stage in stages] == [8, 5, 4, 4, 4]
    assert all(
        stage.read().columns == table(spark, [], DOCUMENTS_SCHEMA).columns
        for stage in stages[:-1]
    )
    assert (
        set(result) == {0, 1, 2, None}
        and result[0].text == original
        and result[0].value == "clash"
    )
    assert result[2].text.endswith(" <ASSIGN>") and result[2].n_chars == len(
        result[2].text
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0
        for row in result.values()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_tables_and_null_rows(spark, tmp_path, name, stage):
    data_dir = write_corpus(spark, tmp_path, [], [(None, None)])
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), data_dir).collect() == []
    null_docs = table(spark, [(None,) * 5, (1, "", None, None, None)], DOCUMENTS_SCHEMA)
    assert len(stage(spark, null_docs, data_dir).collect()) == (
        0 if name == "language_id" else 2
    )
