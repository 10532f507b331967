"""Tests for versioned tables, scratch storage and CSV I/O."""

import os
from contextlib import nullcontext
from pathlib import Path

import pytest

from shelflife.sources import store
from shelflife.sources.csv_files import publish_csv, read_csv, read_export
from shelflife.sources.inputs import fingerprint, literal_table
from shelflife.sources.scratch import materialize
from shelflife.sources.store import Table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    stopping_at_commit,
)


def pairs(spark, *rows):
    return literal_table(spark, rows, "key STRING, value INT")


def test_replace_is_visible_only_after_commit(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    table.append(pairs(spark, ("b", 2)), covers="b")
    with stopping_at_commit("table"):
        table.replace(pairs(spark, ("c", 3)))
    assert (
        dict(table.read().collect()) == {"a": 1, "b": 2}
        and table.note()["covers"] == "b"
    )

    previous_folders = table.current()
    table.replace(pairs(spark, ("d", 4)))
    assert dict(table.read().collect()) == {"d": 4}
    assert table.superseded() == previous_folders


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 3)
    table = Table(spark, f"{tmp_path}/table")
    expected = {}
    for step, keys in enumerate([["a", None], [None, "b"], ["b"], ["a"], [None, "c"]]):
        table.upsert(pairs(spark, *((key, step) for key in keys)), ["key"], step=step)
        expected |= dict.fromkeys(keys, step)
        assert_same_rows(table.read(), pairs(spark, *expected.items()))
        assert len(table.current()) <= 3 and table.note()["step"] == step
    with pytest.raises(ValueError, match="mixed"):
        table.append(pairs(spark, ("a", 9)))


def test_tiered_compaction_of_appends_survives_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FOLDERS_PER_COMPACTION", 3)
    table = Table(spark, f"{tmp_path}/table")
    table.replace(pairs(spark, ("a", 0)))
    base_folders = table.current()
    for step in range(1, 12):
        with stopping_at_commit("table", skip=1) if step == 3 else nullcontext():
            table.append(pairs(spark, ("a", step)), step=step)
        assert len(table.current()) <= 5 and table.note()["step"] == step
    assert table.current()[:1] == base_folders and len(table.current()) == 3

    for folder in table.superseded():
        os.remove(f"{folder}.json")
    assert sorted(row.value for row in table.read().collect()) == list(range(12))
    with pytest.raises(ValueError, match="mixed"):
        table.upsert(pairs(spark, ("a", 0)), ["key"])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(pairs(spark, ("a", 1)), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_fingerprint_changes_with_file_modification_time(spark, tmp_path):
    path = tmp_path / "data.csv"
    path.write_text("a")
    original_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original_fingerprint
    os.utime(path, (1, 1))
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_csv_round_trip_preserves_values_and_rerun_overwrites(spark, tmp_path):
    # Synthetic notes covering CSV quoting edge cases.
    notes = ['a,"b"', '"', '""', "x\ny", "x\r\ny", "\r", "\n", "end\\", '\\"']
    notes += ["#1", "007", "好\U0001f600", "a\x00b", None]
    df = literal_table(
        spark, [(note, 0.1 + 0.2) for note in notes], "note STRING, price DOUBLE"
    )
    df = df.selectExpr("*", "TIMESTAMP_SECONDS(1678588200) AS time", "note AS again")
    publish_csv(df.limit(1), f"{tmp_path}/export")
    folder = publish_csv(df, f"{tmp_path}/export")
    assert folder == f"{tmp_path}/export" and set(Path(folder).rglob("*.csv")) == set(
        Path(folder).glob("*.csv")
    )
    assert_same_rows(read_csv(spark, folder, df.schema), df)
    file_contents = [path.read_text() for path in Path(folder).glob("*.csv")]
    assert all(text.startswith("note,price,time,again\n") for text in file_contents)
    assert "NA,0.30000000000000004,2023-03-12T02:30:00Z,NA\n" in "".join(file_contents)


def test_read_export_maps_columns_by_header(spark, tmp_path):
    # Synthetic export from another system: byte order mark, CRLF line endings, different column order and names.
    path = tmp_path / "orders.csv"
    header = "\ufeffsku_ID,type,order_ID,user_ID,order_time,quantity,final_unit_price,buyer_note,gift.wrap"
    path.write_bytes(
        f'{header}\r\n007,2,o1,u1,2023-03-01 10:00:00,two,9.5,"a,\nb",yes\r\n'.encode()
    )
    assert read_export(spark, str(path), "order_raw").first().asDict() == {
        "order_id": "o1",
        "user_id": "u1",
        "sku_id": "007",
        "order_time": "2023-03-01 10:00:00",
        "seller_type": 2,
        "quantity": None,
        "final_unit_price": 9.5,
        "buyer_note": "a,\nb",
        "load_date": None,
        "gift.wrap": "yes",
    }


def test_large_file_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    path = tmp_path / "clicks.csv"
    lines = (f's{i},u,2023-03-01 10:00:00,app,"a,""b"""\n' for i in range(20_000))
    path.write_text("sku_id,user_id,request_time,channel,referrer\n" + "".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        clicks = read_export(spark, str(path), "click_raw")
        clicks = clicks.selectExpr("*", "INPUT_FILE_BLOCK_START() AS block").collect()
    assert len({row.block for row in clicks}) > 10 and {
        row.referrer for row in clicks
    } == {'a,"b"'}
    assert len(clicks) == len({row.sku_id for row in clicks}) == 20_000


@pytest.mark.parametrize("line_ends", [["\n", "\r\n"], ["\r"]])
def test_split_read_of_large_multiline_files_matches_unsplit_read(
    spark, tmp_path, line_ends
):
    # Synthetic referrers covering quoting edge cases, including unescaped quotes and a field spanning several splits.
    referrers = [
        '"a,\nb"',
        '5" screen',
        '"\n\n"',
        '"say ""hi""\n""x"","',
        "NA",
        "",
        '""',
        '"a"b',
        '"x\r\ny"',
        "a,b",
    ]
    referrers = [*referrers, "好\uffff\ufffe1\\", '"one\n","two\n"'] * 40 + [
        '"' + "long,\n" * 2_000 + '"',
        "last",
    ]
    lines = [
        f"s{i},u,2023-03-01 10:00:00,app,{referrer}"
        for i, referrer in enumerate(referrers)
    ]
    for i, line_end in enumerate(line_ends):
        content = line_end.join(
            [
                "\ufeffsku_id,user_id,request_time,channel,referrer",
                "short,u",
                "",
                *lines,
            ]
        )
        (tmp_path / f"clicks {i}.csv").write_bytes(content.encode())
    unsplit_clicks = read_export(spark, str(tmp_path), "click_raw").toArrow()
    assert len(unsplit_clicks) == len(line_ends) * (len(lines) + 1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        clicks_df = read_export(spark, str(tmp_path), "click_raw")
        assert_same_rows(clicks_df, unsplit_clicks)
        assert ("FileScan text" in get_physical_plan(clicks_df)) == (
            line_ends != ["\r"]
        )


def test_split_read_rejects_mismatched_headers(spark, tmp_path):
    for name, id_cols in (("a", "sku_id,user_id"), ("b", "user_id,sku_id")):
        (tmp_path / f"{name}.csv").write_text(
            f"{id_cols},request_time,channel,referrer\n" + 's,u,t,app,"a\nb"\n' * 300
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        with pytest.raises(Exception, match="header does not conform"):
            read_export(spark, str(tmp_path), "click_raw").collect()
