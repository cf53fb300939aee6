"""Tests for ingest jobs across multiple runs: review, fallback, reruns and interruptions."""

import csv
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from hearthlink.operators import attempts
from hearthlink.operators.reading import ModuleStore
from hearthlink.plans import ingest, literacy, quality
from hearthlink.plans.archives import pending_archives, unpack_archives
from hearthlink.plans.data_files import load_modules
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import MEMBERS, MEN, SAS, WOMEN, Settings, Variable
from hearthlink.sources.sheets import read_sheet
from hearthlink.storage.survey_folders import SurveyFolders
from tests.support.builders import day, sas_file, stata_file, make_zip
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.office import (
    broken,
    make_download,
    get_file_mtimes,
    write_survey_tables,
)

ALL_MODULES = ["hhm", "wo", "men"]

# Survey 1 is complete. Survey 2 has a corrupt men's module in Stata but is complete in SAS.
# Survey 3 has one readable file per format, and no files have landed for survey 4.
DOWNLOADS = [
    *(make_download(1, module) for module in ALL_MODULES),
    make_download(2, "hhm"),
    make_download(2, "wo"),
    broken(2, "men"),
    *(make_download(2, module, sas=True) for module in ALL_MODULES),
    make_download(3, "hhm"),
    make_download(3, "wo", sas=True),
]

# Survey 5 is partial in Stata. Survey 6 is partial in SAS and can't be linked from Stata.
PARTIAL_DOWNLOADS = [
    make_download(5, "hhm"),
    make_download(5, "wo"),
    make_download(6, "hhm"),
]
PARTIAL_DOWNLOADS += [
    make_download(6, "hhm", sas=True),
    make_download(6, "wo", sas=True),
]


def read_string_columns(spark, path, *columns):
    return read_sheet(
        spark, str(path), ", ".join(f"{column} string" for column in columns)
    )


def test_entry_point_waits_for_review_before_ingesting(spark, tmp_path):
    submission = {"row_no": 1, "note": "Arland HWS 2004-05.", "submitted_at": day(0)}
    data_dir = write_survey_tables(
        tmp_path / "tables", 5, DOWNLOADS, submissions=[submission]
    )
    out = tmp_path / "out"

    sheet = [row.asDict() for row in ingest.run(spark, data_dir, str(out)).collect()]
    assert sorted(path.name for path in out.iterdir()) == [
        "catalog_snapshot",
        "review_sheet",
    ]

    # Simulate an analyst matching the cited period to 2005 and exporting from a spreadsheet.
    next(row for row in sheet if row["period_label"] == "2005")[
        "held_label"
    ] = "2004-05"
    (out / "reviewed_sheet").mkdir()
    with open(
        out / "reviewed_sheet" / "edited.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        writer = csv.DictWriter(file, ["", *sheet[0]], quoting=csv.QUOTE_ALL)
        writer.writeheader()
        writer.writerows(sheet)

    expected_states = [
        ("XAA_2001", 3, 3, "stata", 2, "complete"),
        ("XAA_2002", 3, 3, "sas", 2, "complete"),
        ("XAA_2003", 3, 1, None, 0, "failed"),
        ("XAA_2004", 3, 0, None, 0, "pending"),
    ]
    assert_rows(ingest.run(spark, data_dir, str(out)), expected_states)
    retry_df = read_string_columns(spark, out / "retry_manifest", "survey_key")
    assert_rows(retry_df, [("XAA_2002",), ("XAA_2003",), ("XAA_2004",)] * 3)
    unread_df = read_string_columns(
        spark, out / "reports/unread_surveys", "survey_key", "n_unread_in_both"
    )
    assert_rows(unread_df, [("XAA_2003", "1"), ("XAA_2004", "3")])
    values_df = read_string_columns(
        spark, out / "dictionary/values", "survey_id", "var_name"
    )
    assert_rows(values_df, [("S1", "v155"), ("S1", "mv155"), ("S2", "v155")])
    variables = collect_sorted_rows(
        read_string_columns(
            spark, out / "dictionary/variables", "survey_id", "var_name"
        )
    )
    assert ("S2", "mv155") in variables and len(set(variables)) == len(variables)

    mtimes = get_file_mtimes(out / "persons") | get_file_mtimes(out / "dictionary")
    assert_rows(ingest.run(spark, data_dir, str(out)), expected_states)
    assert (
        get_file_mtimes(out / "persons") | get_file_mtimes(out / "dictionary") == mtimes
    )


def test_rerun_reads_newer_archives_only_for_incomplete_surveys(spark, tmp_path):
    initial_downloads = [*DOWNLOADS, make_download(3, "wo")]
    new_downloads = [broken(1, "hhm"), make_download(2, "men"), broken(3, "wo")]
    out = str(tmp_path / "out")
    ingest.ingest_primary(
        spark, write_survey_tables(tmp_path / "first", 3, initial_downloads), out
    )
    linked_df = ingest.ingest_primary(
        spark,
        write_survey_tables(tmp_path / "later", 3, initial_downloads + new_downloads),
        out,
    )
    complete_rows = [(1, None, "reads"), (2, "reads", None)]
    assert_rows(
        linked_df.select("survey_id", "line_no", "v155", "mv155"),
        [(survey_id, *row) for survey_id in ("S1", "S2") for row in complete_rows],
    )


def count_csv_lines(out) -> Counter:
    lines_by_file = {
        file: file.read_text().splitlines()[1:] for file in out.rglob("*.csv")
    }
    return Counter(
        (file.parent, line) for file, lines in lines_by_file.items() for line in lines
    )


def test_coverage_gap_rerun_is_idempotent_and_skips_decoding(
    spark, tmp_path, decoded_names
):
    data_dir = write_survey_tables(
        tmp_path / "tables", 6, DOWNLOADS + PARTIAL_DOWNLOADS
    )
    out = tmp_path / "out"
    states = collect_sorted_rows(ingest.close_coverage_gaps(spark, data_dir, str(out)))
    assert [row[3:] for row in states[4:]] == [
        ("stata", 2, "partial"),
        ("sas", 2, "partial"),
    ]
    line_counts = count_csv_lines(out)
    mtimes = get_file_mtimes(out / "persons") | get_file_mtimes(out / "state")

    decoded_names.clear()
    assert_rows(ingest.close_coverage_gaps(spark, data_dir, str(out)), states)
    assert not decoded_names and count_csv_lines(out) == line_counts
    assert get_file_mtimes(out / "persons") | get_file_mtimes(out / "state") == mtimes


def test_no_data_loss_when_interrupted_between_passes_or_after_write(
    spark, tmp_path, monkeypatch, decoded_names
):
    def interrupt_before_sas(
        store, files, archives, file_format, keep, read=ModuleStore.read
    ):
        if file_format is SAS:
            raise InterruptedError
        return read(store, files, archives, file_format, keep)

    def interrupt_after_write(folders, rows, write=SurveyFolders.replace):
        write(folders, rows.limit(1))
        raise InterruptedError

    out = tmp_path / "out"
    ingest.ingest_with_fallback(
        spark, write_survey_tables(tmp_path / "first", 6, PARTIAL_DOWNLOADS), str(out)
    )
    sas_mtimes = get_file_mtimes(out / "persons" / "survey_key=XAA_2006")
    decoded_names.clear()
    data_dir = write_survey_tables(
        tmp_path / "later", 6, [*PARTIAL_DOWNLOADS, make_download(5, "men")]
    )
    interruptions = (ModuleStore, "read", interrupt_before_sas), (
        SurveyFolders,
        "replace",
        interrupt_after_write,
    )
    for interruption in interruptions:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*interruption)
            ingest.ingest_with_fallback(spark, data_dir, str(out))

    linked_df = ingest.ingest_with_fallback(spark, data_dir, str(out))
    expected = [
        ("S5", None, "reads"),
        ("S5", "reads", None),
        ("S6", None, None),
        ("S6", "2", None),
    ]
    assert_rows(linked_df.select("survey_id", "v155", "mv155"), expected)
    assert (
        sas_mtimes
        and get_file_mtimes(out / "persons" / "survey_key=XAA_2006") == sas_mtimes
    )
    assert decoded_names == ["F5MENDT.ZIP"]


def test_end_to_end_from_archives_to_rates_and_coverage(spark, tmp_path):
    initial_downloads = [
        make_download(1, "hhm"),
        make_download(1, "wo"),
        broken(1, "men"),
        make_download(1, "men", sas=True),
    ]
    illiterate_dta = stata_file(
        {"V001": [1], "V002": 1, "V003": 2, "V005": 7, "V155": 0, "V012": 20.5}
    )
    new_download = "F1WODT.zip", make_zip({"F1WOFL.DTA": illiterate_dta})
    out = tmp_path / "out"
    tables_dir = f"{tmp_path}/out/tables"
    ingest.ingest_person_tables(
        spark, write_survey_tables(tmp_path / "first", 1, initial_downloads), str(out)
    )
    data_dir = write_survey_tables(
        tmp_path / "later", 1, [*initial_downloads, new_download]
    )
    ingest.ingest_person_tables(spark, data_dir, str(out))

    rates_df = literacy.literacy_rates(spark, tables_dir).select(
        "module", "n_scored", "literacy_rate"
    )
    assert_rows(rates_df, [("wo", 1, 0.0), ("men", 1, 1.0)])
    coverage = quality.linkage_coverage(spark, tables_dir).collect()
    assert [row.n_persons for row in coverage] == [1, 1]
    for name in ("member_rows", "women_rows", "men_rows", "codebooks"):
        reference_df = Inputs(spark, data_dir).table(name)
        assert (
            spark.read.parquet(f"{tables_dir}/{name}.parquet").dtypes
            == reference_df.dtypes
        )
    literacy_vars_df = (
        Inputs(spark, tables_dir).table("codebooks").filter("var_name ILIKE '%v155'")
    )
    assert_rows(
        literacy_vars_df.select("var_name", "value_labels"),
        [("V155", []), ("mv155", None)],
    )
    assert_rows(
        read_string_columns(spark, out / "reports/lost_values", "var_name"), [("V012",)]
    )

    mtimes = get_file_mtimes(out / "tables")
    ingest.ingest_person_tables(spark, data_dir, str(out))
    assert get_file_mtimes(out / "tables") == mtimes


def test_empty_sas_files_still_replace_stata_rows(spark, tmp_path):
    empty_sas = sas_file({"s101": np.zeros(0)})
    stems = ["F1HHM", "F1WO"]
    sas_downloads = [
        (f"{stem}SD.zip", make_zip({f"{stem}FL.SAS7BDAT": empty_sas})) for stem in stems
    ]
    data_dir = write_survey_tables(
        tmp_path, 1, [make_download(1, "hhm"), make_download(1, "wo"), *sas_downloads]
    )
    assert ingest.ingest_with_fallback(spark, data_dir).isEmpty()


def test_resumes_after_interruption_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    downloads = [
        make_download(survey_no, module)
        for survey_no in (1, 2)
        for module in ALL_MODULES
    ]
    read_log = [
        (attempt_id, "XAA_2001", "S1", module, "stata", "", 1, None, day(0))
        for attempt_id, module in enumerate(ALL_MODULES)
    ]
    read_log.append(
        (3, "XAA_2002", "S2", "wo", "stata", "", None, "clock was wrong", day(90_000))
    )
    data_dir = write_survey_tables(tmp_path / "tables", 3, downloads, read_log=read_log)
    out = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(attempts, "new_attempts", interrupt)
        ingest.resume_ingest(spark, data_dir, str(out))

    unchanged = [("XAA_2001", "skipped", None, None), ("XAA_2003", "not_linked", 0, 0)]
    resumed_df = ingest.resume_ingest(spark, data_dir, str(out))
    assert_rows(resumed_df, [*unchanged, ("XAA_2002", "linked", 3, 2)])
    assert [path.name for path in out.glob("persons/survey_key=*")] == [
        "survey_key=XAA_2002"
    ]

    mtimes = get_file_mtimes(out / "persons")
    rerun_df = ingest.resume_ingest(spark, data_dir, str(out))
    assert_rows(rerun_df, [*unchanged, ("XAA_2002", "skipped", None, None)])
    assert get_file_mtimes(out / "persons") == mtimes
    log_df = spark.read.parquet(str(out / "read_log"))
    assert log_df.select("attempt_id").distinct().count() == log_df.count() == 4 + 6 + 3


def test_pending_archives_lists_all_corrupt_or_missing_archives(spark, tmp_path):
    pending_df = pending_archives(spark, write_survey_tables(tmp_path, 3, DOWNLOADS))
    expected = [("F2MENDT.ZIP", "bad_archive", 1)]
    expected += [("F3MENDT.ZIP", "not_landed", 0), ("F3WODT.ZIP", "not_landed", 0)]
    assert_rows(pending_df.select("file_name", "reason", "n_copies"), expected)


def test_loaded_variables_are_configurable(spark, tmp_path):
    key_variables = [v for v in WOMEN.variables if v not in WOMEN.payload]
    women = replace(
        WOMEN, variables=(*key_variables, Variable("v155"), Variable("v999"))
    )
    data_dir = write_survey_tables(tmp_path, 1, [make_download(1, "wo")])
    loaded_df = load_modules(
        spark, data_dir, settings=Settings(modules=(MEMBERS, women, MEN))
    )
    assert_rows(
        loaded_df.select("module", "line_no", "v155", "v999"), [("wo", 2, 2, None)]
    )
    assert "v005" not in loaded_df.columns


def test_complete_surveys_are_reprocessed_only_when_settings_change(
    spark, tmp_path, decoded_names
):
    sas_downloads = [make_download(1, module, sas=True) for module in ALL_MODULES]
    out = str(tmp_path / "out")
    ingest.ingest_with_fallback(
        spark, write_survey_tables(tmp_path / "first", 1, sas_downloads), out
    )
    data_dir = write_survey_tables(tmp_path / "later", 1, sas_downloads + DOWNLOADS[:3])
    linked_df = ingest.ingest_with_fallback(spark, data_dir, out)
    assert_rows(linked_df.select("source_format"), [("sas",)] * 2)
    assert len(decoded_names) == 3

    women = replace(WOMEN, variables=(*WOMEN.variables, Variable("v999")))
    settings = Settings(modules=(MEMBERS, women, MEN))
    linked_df = ingest.ingest_with_fallback(spark, data_dir, out, settings)
    assert_rows(linked_df.select("v999", "source_format"), [(None, "stata")] * 2)


def test_shared_variable_gets_one_column_per_module(spark, tmp_path):
    members = replace(
        MEMBERS, variables=(*MEMBERS.variables, Variable("v005", "bigint"))
    )
    data_dir = write_survey_tables(
        tmp_path, 1, [make_download(1, "hhm"), make_download(1, "wo", weight=7)]
    )
    linked_df = ingest.ingest_primary(
        spark, data_dir, settings=Settings(modules=(members, WOMEN))
    )
    assert_rows(
        linked_df.select("line_no", "v005_hhm", "v005_wo"),
        [(1, None, None), (2, None, 7)],
    )


def test_unpack_prevents_path_traversal_and_skips_extracted_archives(spark, tmp_path):
    # Synthetic member names that attempt path traversal.
    members = {"../../../../../up.txt": b"up", "/abs.DOC": b"", "a/..": b"x"}
    members |= {"a/n": b"1", "b/n": b"22", "é" * 200: b"x"}
    downloads = [("F1HHMDT.zip", make_zip(members)), broken(1, "men")]
    out = tmp_path / "out"
    survey_dir = out / "stata_files" / "XAA_2001"

    unpacked_df = unpack_archives(
        spark, write_survey_tables(tmp_path / "first", 1, downloads), str(out)
    )
    assert_rows(
        unpacked_df.select("file_role", "member_name", "n_bytes"),
        [
            ("microdata", "up.txt", 2),
            ("documentation", "abs.DOC", 0),
            ("microdata", "n", 2),
        ]
        + [("microdata", "é" * 200, 1)],
    )
    shortened_df = read_string_columns(
        spark, out / "reports/shortened_names", "member_path", "file_path"
    )
    assert (
        out / "stata_files" / dict(shortened_df.collect())["é" * 200]
    ).read_bytes() == b"x"
    assert list(tmp_path.rglob("up.txt")) == [
        survey_dir / "XAA_2001_hhm" / "microdata" / "up.txt"
    ]
    assert (
        survey_dir / "original_downloaded_zipfiles" / "F1HHMDT.ZIP"
    ).read_bytes() == downloads[0][1]
    rejected_df = read_string_columns(
        spark, out / "reports/not_unpacked", "archive_name", "member_path"
    )
    assert_rows(rejected_df, [("F1HHMDT.ZIP", "a/.."), ("F1MENDT.ZIP", None)])

    mtimes = get_file_mtimes(survey_dir)
    data_dir = write_survey_tables(
        tmp_path / "later", 1, [*downloads, make_download(1, "men")]
    )
    assert unpack_archives(spark, data_dir, str(out)).count() == 4 + 2
    assert mtimes.items() <= get_file_mtimes(survey_dir).items()
    assert (
        survey_dir / "XAA_2001_men" / "documentation" / "guide.pdf"
    ).read_bytes() == b"F1MEN"


def test_incremental_unpack_of_newer_and_corrupt_archives_matches_fresh_run(
    spark, tmp_path
):
    def read_file_contents(root) -> dict:
        return {
            path.relative_to(root): path.read_bytes() for path in get_file_mtimes(root)
        }

    initial_downloads = [make_download(1, module) for module in ALL_MODULES]
    new_downloads = [
        ("F1HHMDT.zip", make_zip({"renamed.dta": b"new"})),
        broken(1, "wo"),
    ]
    out = tmp_path / "out"
    fresh_out = tmp_path / "fresh"
    unpack_archives(
        spark, write_survey_tables(tmp_path / "first", 1, initial_downloads), str(out)
    )
    data_dir = write_survey_tables(
        tmp_path / "later", 1, initial_downloads + new_downloads
    )
    assert_rows(
        *(unpack_archives(spark, data_dir, str(folder)) for folder in (out, fresh_out))
    )
    assert read_file_contents(out / "stata_files") == read_file_contents(
        fresh_out / "stata_files"
    )
    superseded_files = sorted(path.name for path in get_file_mtimes(out / "superseded"))
    assert superseded_files == [
        "F1HHMFL.DTA",
        "F1WODT.ZIP",
        "F1WOFL.DTA",
        "guide.pdf",
        "guide.pdf",
    ]
