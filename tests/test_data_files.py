"""Tests for decoding archives and data files. Corrupt files are synthetic."""

import io
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hearthlink.operators.conversion import ConvertedFiles
from hearthlink.operators.reading import read_all_files
from hearthlink.plans import data_files
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import SAS, STATA, Variable
from hearthlink.sources import archives, decoding
from hearthlink.sources.decoding import WideLayout, select_file_rows, select_record_rows
from hearthlink.sources.landing import land_archives, list_landed_archives
from hearthlink.sources.sheets import read_sheet
from hearthlink.sources.tables import SCHEMAS
from hearthlink.storage.file_tree import with_content
from tests.support.builders import make_df, sas_file, stata_file, make_zip
from tests.support.compare import assert_rows
from tests.support.office import (
    broken,
    make_download,
    make_landed_rows,
    write_survey_tables,
)


def opened(reader, content: bytes):
    return reader(io.BytesIO(content), len(content))


def make_archives_df(spark, **contents: bytes):
    return make_df(
        spark, make_landed_rows(contents.items()), SCHEMAS["landed_archives"]
    )


@pytest.mark.parametrize(
    ("file_format", "build"), [(STATA, stata_file), (SAS, sas_file)]
)
def test_streaming_large_file_emits_all_records_or_none(
    spark, monkeypatch, file_format, build
):
    monkeypatch.setattr(archives, "IN_MEMORY_BYTES", 1000)
    monkeypatch.setattr(decoding, "HELD_BACK_VALUES", 1000)
    content = build({"A": np.arange(1.0, 120_001)})
    name = f"big{file_format.extension}"
    archives_df = make_archives_df(
        spark, whole=make_zip({name: content}), cut=make_zip({name: content[:-9000]})
    )
    scan_df = read_all_files(
        archives_df, file_format, [Variable("a", "int"), Variable("absent")]
    )
    outcomes_df = select_file_rows(scan_df).select("outcome", "n_rows")
    assert_rows(outcomes_df, [("read", 120_000), ("unreadable", None)])
    assert_rows(
        select_record_rows(scan_df).select("archive_id", "record_no", "a", "absent"),
        [(1, record_no, record_no, None) for record_no in range(1, 120_001)],
    )


def test_corrupt_member_invalidates_archive(spark):
    members = {"a.dta": stata_file({"a": [1]}), "guide.pdf": b"original"}
    content = make_zip(members, zipfile.ZIP_STORED).replace(b"original", b"tampered")
    scan_df = read_all_files(make_archives_df(spark, x=content), STATA, [Variable("a")])
    (file_row,) = select_file_rows(scan_df).collect()
    assert file_row.outcome == "bad_archive" and "CRC" in file_row.cause
    assert select_record_rows(scan_df).isEmpty()


@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("in_memory_bytes", [0, 2**20])
@pytest.mark.parametrize("records", ["codes", "none"])
def test_checksum_mismatch_in_readable_file_invalidates_archive(
    spark, monkeypatch, compression, in_memory_bytes, records
):
    monkeypatch.setattr(archives, "IN_MEMORY_BYTES", in_memory_bytes)
    monkeypatch.setattr(archives, "CHUNK_BYTES", 512)
    content = stata_file({"a": np.arange(20_000.0)})
    checksum = zlib.crc32(content).to_bytes(4, "little")
    zip_bytes = make_zip({"a.dta": content}, compression).replace(checksum, bytes(4))
    schema = "zip_bytes binary, file_format string, data_file string"
    requested_files_df = make_df(spark, [(zip_bytes, "stata", "A.DTA")], schema)
    scan_df = archives.decode_data_files(
        requested_files_df, WideLayout([Variable("a")], records)
    )
    assert_rows(select_file_rows(scan_df).select("outcome"), [("bad_archive",)])
    assert select_record_rows(scan_df).isEmpty()


def test_landing_preserves_empty_archives_and_unusual_file_names(spark, tmp_path):
    contents = {
        "a.zip": b"x",
        "../b é%.zip": b"y",
        "empty.zip": b"",
        "c.gz": b"z",
        "é" * 300: b"!",
    }
    archives_df = make_archives_df(spark, **contents)
    landing_dir = tmp_path / "landing é"
    land_archives(archives_df, str(landing_dir))
    assert_rows(
        with_content(list_landed_archives(spark, str(landing_dir))).drop("n_bytes"),
        archives_df,
    )
    assert list(tmp_path.iterdir()) == [landing_dir]


def test_numeric_values_are_preserved_or_reported_as_lost(spark, tmp_path):
    archive = make_zip({"a.dta": stata_file({"s901": [1.5, 3e9, 2, np.nan]})})
    data_dir = write_survey_tables(
        tmp_path / "tables", 0, [("é" * 45 + ".zip", archive)]
    )
    lossless_df = data_files.scan_stata(spark, data_dir, variables=[Variable("s901")])
    assert_rows(lossless_df.select("s901"), zip([1.5, 3e9, 2.0, None]))
    preview_df = data_files.scan_stata(spark, data_dir, str(tmp_path))
    assert_rows(preview_df.select("s901"), zip([None, None, 2, None]))
    report_df = read_sheet(
        spark, f"{tmp_path}/reports/lost_values", "var_name string, n_lost int"
    )
    assert_rows(report_df, [("s901", 2)])


def test_reads_unarchived_files_recursively(spark, tmp_path):
    women = {"V001": [1], "V002": [1.5], "V003": [2], "V155": [2]}
    contents_by_path = {
        "a/f1wofl.dta": stata_file(women, value_labels={"V155": {2: "reads"}}),
        "a/b/F1WOFL.sas7bdat": sas_file(women),
        "a/F1MENFL.DTA": b"garbled",
        "a/stray.dta": stata_file(women),
        "a/notes.txt": b"",
    }
    (tmp_path / "tree/a/b").mkdir(parents=True)
    for path, content in contents_by_path.items():
        (tmp_path / "tree" / path).write_bytes(content)
    files_df = Inputs(
        spark, write_survey_tables(tmp_path / "tables", 1, [])
    ).needed_files
    records_df = data_files.read_survey_trees(
        files_df, {"t": f"{tmp_path}/tree"}, str(tmp_path)
    )
    expected = [("t/a/f1wofl.dta", "S1", "reads"), ("t/a/b/F1WOFL.sas7bdat", "S1", "2")]
    assert_rows(records_df.select("file_path", "survey_id", "v155"), expected)
    reports_dir = f"{tmp_path}/reports"
    unread_df = read_sheet(
        spark, f"{reports_dir}/unread_files", "file_path string, outcome string"
    )
    assert_rows(
        unread_df, [("t/a/F1MENFL.DTA", "unreadable"), ("t/a/stray.dta", "unlisted")]
    )
    lost_values_df = read_sheet(spark, f"{reports_dir}/lost_values", "var_name string")
    assert_rows(lost_values_df, [("V002",)] * 2)


def test_conversion_is_incremental_and_supports_selecting_any_variable(
    spark, tmp_path, decoded_names
):
    nonstandard = "odd.zip", make_zip(
        {"x.dta": stata_file({"ID": [" a ", " "], "s1": [0.25, np.nan]})}
    )
    initial = [
        nonstandard,
        make_download(1, "wo"),
        make_download(1, "men"),
        make_download(2, "wo", sas=True, weight=3),
    ]
    updates = [
        make_download(1, "wo", weight=9),
        broken(1, "men"),
        make_download(2, "wo", sas=True, weight=4),
    ]
    for run_no, downloads in enumerate([initial, initial + updates, initial + updates]):
        data_dir = write_survey_tables(tmp_path / str(run_no), 0, downloads)
        profile_df = data_files.convert_data_files(spark, data_dir, str(tmp_path))
    assert sorted(decoded_names) == sorted(
        name.upper() for name, _ in initial + updates
    )
    assert_rows(profile_df.select("archive_id").distinct(), zip([1, 5, 7]))

    converted = ConvertedFiles(spark, f"{tmp_path}/converted")
    selected_df = converted.select(
        [Variable("id", "string"), Variable("S1"), Variable("v005")]
    )
    assert_rows(
        selected_df.drop("member_path"),
        [(1, 1, " a", 0.25, None), (1, 2, None, None, None)]
        + [(5, 1, None, None, 9.0), (7, 1, None, None, 4.0)],
    )
    labels_df = converted.files().selectExpr("inline(flatten(variables.value_labels))")
    assert_rows(labels_df, [(2, "reads")])
