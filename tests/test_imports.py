"""Tests for importing raw files and registering downloads. All files are synthetic."""

import os

import pytest

from hearthlink.operators.downloads import DownloadRegistry
from hearthlink.plans import imports
from hearthlink.sources.raw_files import import_table
from hearthlink.sources.sheets import read_sheet
from hearthlink.sources.tables import read_table
from hearthlink.storage import paths
from tests.support.builders import day, write_tables, make_zip
from tests.support.compare import assert_rows
from tests.support.office import get_file_mtimes


def test_submission_import_preserves_columns_and_leaves_missing_ones_null(
    spark, tmp_path
):
    header = "SUBMITTED_AT,note,obs_value,ref_year,indicator_code,row_no"
    csv_files = {
        "whole.csv": f"{header}\n2025-01-02T06:00:00+06:00,NA,0.5,2001,READ,77\n,x,..,soon,,\n",
        "notes.csv": "note,submitted_at\ny,2025-01-03T00:00:00",
        "no_notes.csv": "row_no\n1",
    }
    (tmp_path / "raw").mkdir()
    for name, text in csv_files.items():
        (tmp_path / "raw" / name).write_text(text)
    non_utc_session = spark.newSession()
    data_dir = str(tmp_path)
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    for _ in range(2):
        import_table(non_utc_session, "submissions", f"{tmp_path}/raw", data_dir)

    expected = [(77, "READ", 2001, 0.5, "NA", day(1))]
    expected += [
        (None, None, None, None, "x", None),
        (None, None, None, None, "y", day(2)),
    ]
    assert_rows(read_table(spark, data_dir, "submissions"), expected)
    reports_dir = f"{data_dir}/reports/submissions"
    cast_errors_df = read_sheet(
        spark, f"{reports_dir}/unconvertible_values", "column string, n_values int"
    )
    assert_rows(cast_errors_df, [("obs_value", 1), ("ref_year", 1)])
    invalid_files_df = read_sheet(
        spark, f"{reports_dir}/unusable_files", "file_name string, cause string"
    )
    assert_rows(invalid_files_df, [("no_notes.csv", "has no column 'note'")])


def test_reports_invalid_country_files_and_incomplete_records(spark, tmp_path):
    contents = [b"country_id,country_name_en\nXAA,Arland\nXBB,", b"", b"COUNTRY_ID\xe9"]
    files = [
        (file_id, "countries", day(0), content)
        for file_id, content in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path / "tables", raw_files=files)
    out_dir = str(tmp_path)
    assert_rows(
        imports.scan_country_csv(spark, data_dir, out_dir), [("XAA", "Arland", 0, 1)]
    )
    assert_rows(
        read_sheet(spark, f"{out_dir}/reports/unusable_files", "file_id int"),
        [(1,), (2,)],
    )
    incomplete_df = read_sheet(
        spark, f"{out_dir}/reports/incomplete_records", "file_id int, iso3 string"
    )
    assert_rows(incomplete_df, [(0, "XBB")])


def test_registry_reads_only_new_files_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def write_download(name: str, content: bytes, modified_day: int) -> None:
        (download_dir / name).write_bytes(content)
        os.utime(download_dir / name, (0, day(modified_day).timestamp()))

    def raise_interrupted(*_):
        raise InterruptedError

    download_dir = tmp_path / "downloads"
    archive = make_zip({"a": b"1"})
    (download_dir / "old").mkdir(parents=True)
    registry = DownloadRegistry(spark, str(tmp_path / "tables"))
    write_download("a.zip", archive, 5)
    registry.enter_new(str(download_dir))

    # Corrupt the file but keep its size and mtime; rereading it would fail the integrity check.
    write_download("a.zip", bytes(len(archive)), 5)
    write_download("old/A.ZIP", b"", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paths, "rename", raise_interrupted)
        registry.enter_new(str(download_dir))
    registry.enter_new(str(download_dir))
    entries_df = registry.entries().select(
        "archive_name", "run_no", "intact", "is_current"
    )
    assert_rows(entries_df, [("A.ZIP", 1, True, True), ("A.ZIP", 2, False, False)])

    mtimes_before = get_file_mtimes(tmp_path)
    registry.enter_new(str(download_dir))
    assert get_file_mtimes(tmp_path) == mtimes_before
