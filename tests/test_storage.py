"""Tests for CSV I/O, survey partitions, keyed tables and the scratch directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.sources import text_files
from hearthlink.sources.sheets import read_sheet
from hearthlink.storage import paths
from hearthlink.storage.csv_files import publish_csv
from hearthlink.storage.dictionary import merge_entries
from hearthlink.storage.keyed_table import (
    MAX_PARTS,
    KeyedTable,
    make_aggregate_combiner,
)
from hearthlink.storage.scratch import materialize, new_scratch_dir, scratch_scope
from hearthlink.storage.survey_folders import SurveyFolders
from tests.support.builders import make_df
from tests.support.compare import assert_rows
from tests.support.office import get_file_mtimes

EDGE_CASE_TEXTS = [None, "", "NA", "007", " a ", "a\r\nb", "a\n", "\r"]
EDGE_CASE_TEXTS += ['"', '""', '\\"', "a,b", "#", "é\t"]


def pairs(spark, *rows):
    return make_df(spark, rows, "key string, value bigint")


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        (a, b) for a in EDGE_CASE_TEXTS for b in [*EDGE_CASE_TEXTS, "long\n" * 30_000]
    ]
    assert_rows(
        publish_csv(make_df(spark, rows, "a string, b string"), str(tmp_path)), rows
    )


def test_empty_dataframe_overwrites_existing_csv(spark, tmp_path):
    publish_csv(pairs(spark, ("a", 1)), str(tmp_path))
    assert publish_csv(pairs(spark), str(tmp_path)).isEmpty()
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["key,value\n"]


@pytest.mark.parametrize("quote", ["", '"'])
def test_read_sheet_handles_bom_crlf_and_index_column(spark, tmp_path, quote):
    header = f"\ufeff,ROW,{quote}NOTE{quote}"
    lines = [header, '0,1,"a\r\nb\nc"', "1,2,NA", "2,3,", '3,4,""', "4,5, x ", "", ""]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
    sheet_df = read_sheet(
        spark, str(tmp_path / "sheet.csv"), "note string, n int", {"n": "ROW"}
    )
    assert_rows(
        sheet_df, [("a\r\nb\nc", 1), ("NA", 2), (None, 3), (None, 4), (" x ", 5)]
    )


def test_read_sheet_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("\ufeffn\nseven\n")
    with pytest.raises(ValueError, match="no column 'm'"):
        read_sheet(spark, str(tmp_path), "m int")
    with pytest.raises(PySparkException, match="seven"):
        read_sheet(spark, str(tmp_path), "n int").collect()


def test_read_sheet_detects_header_and_line_endings_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"code,name\nAAA,Arland\n")
    (tmp_path / "b.csv").write_bytes(b'\r\nNAME,"x\ny",Code\r\n5" disk,,BBB\r\nshort')
    sheet_df = read_sheet(spark, str(tmp_path), "code string, name string")
    assert_rows(sheet_df, [("AAA", "Arland"), ("BBB", '5" disk'), (None, "short")])
    (tmp_path / "c.csv").write_bytes("code,name\nCCC,é".encode("latin-1"))
    with pytest.raises(ValueError, match="c.csv: the file isn't valid UTF-8"):
        read_sheet(spark, str(tmp_path), "code string")


@pytest.mark.parametrize("block_bytes", [1, 7, 200])
def test_large_file_with_quoted_line_breaks_is_split(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", block_bytes)
    texts = [*filter(None, EDGE_CASE_TEXTS), '\n"x",y\n\n' * 9]
    rows = [(a, b) for a in texts for b in texts]
    publish_csv(make_df(spark, rows, "a string, b string").coalesce(1), str(tmp_path))
    sheet_df = read_sheet(spark, str(tmp_path), "a string, b string")
    actual = sheet_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_rows(actual.drop_columns("task"), rows)
    assert len(actual["task"].unique()) > 1


def test_survey_partitions_are_overwritten_independently(spark, tmp_path):
    df = pairs(spark, ("007", 1), ("a/b", 2), ("", 3), ("kept", 4))
    folders = SurveyFolders(spark, str(tmp_path / "t"), df.schema, "key")
    assert folders.read().isEmpty()
    folders.replace(df)
    mtimes = get_file_mtimes(tmp_path / "t" / "key=kept")

    folders.replace(pairs(spark, ("007", 5)))
    folders.clear(pairs(spark, ("a/b", None), ("never stored", None)))
    assert_rows(folders.read(), [("007", 5), ("", 3), ("kept", 4)])
    assert get_file_mtimes(tmp_path / "t" / "key=kept") == mtimes
    assert len(list((tmp_path / "t").glob("key=*"))) == 4


def test_small_batch_is_written_incrementally(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value bigint", ["key"])
    expected = {str(i): 0 for i in range(5000)}
    table.merge(pairs(spark, *expected.items()))
    for batch_no in range(1, 12):
        mtimes, batch = get_file_mtimes(tmp_path), {
            None: batch_no,
            str(batch_no): None,
            f"+{batch_no}": 1,
        }
        table.merge(pairs(spark, *batch.items()))
        expected |= batch
        written_files = [
            path for path, _ in get_file_mtimes(tmp_path).items() - mtimes.items()
        ]
        n_written = sum(
            pq.read_metadata(f).num_rows
            for f in written_files
            if f.suffix == ".parquet"
        )
        assert n_written == 3 or (batch_no == MAX_PARTS and n_written < 30)
    assert_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("part-*"))) <= MAX_PARTS + 2


def test_interrupted_or_replayed_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    batch_df = pairs(spark, ("a", 1), ("a", 1), ("b", 1))
    sum_combiner = make_aggregate_combiner(["key"], {"value": F.sum})
    table = KeyedTable(spark, str(tmp_path), batch_df.schema, ["key"], sum_combiner)
    for batch_id in (0, 1):
        table.merge(batch_df, batch_id)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "rename", interrupt)
        table.merge(batch_df, 2)
    assert_rows(table.read(), [("a", 4), ("b", 2)])
    for _ in range(2):
        table.merge(batch_df, 2)
    assert_rows(table.read(), [("a", 6), ("b", 3)])


def test_dictionary_deduplicates_entries(spark, tmp_path):
    path = str(tmp_path / "dictionary")
    merge_entries(pairs(spark, ("a", 1), ("a", 1), (None, 1)), path, ["key"])
    for _ in range(2):
        stored_df = merge_entries(
            pairs(spark, (None, 2), ("", 2), ("A", 2), ("a ", 2)), path, ["key"]
        )
    assert_rows(stored_df, [("a", 1), (None, 1), ("", 2), ("A", 2), ("a ", 2)])


def test_uncommitted_merge_output_is_never_published(spark, tmp_path):
    path = tmp_path / "dictionary"
    merge_entries(pairs(spark, ("a", 1)), str(path))
    # Simulate output left by a task that finished before its job was killed.
    for folder in (path, path / "part=killed"):
        orphaned_dir = folder / "_temporary" / "0" / "task_202501010000_0001_m_000000"
        orphaned_dir.mkdir(parents=True)
        (orphaned_dir / "part-00000.csv").write_text("key,value\nb,2\n")
    assert_rows(merge_entries(pairs(spark, ("b", 2)), str(path)), [("a", 1), ("b", 2)])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(pairs(spark, ("a", 1)), "x").inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    (unscoped_file,) = materialize(spark.range(1).coalesce(1), "x").inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "x").inputFiles()[0]
        )
        assert paths.exists(spark, scoped_file)
    assert paths.exists(spark, unscoped_file) and not paths.exists(spark, scoped_file)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "x")
