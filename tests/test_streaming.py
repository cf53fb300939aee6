"""Streaming tests with late, duplicate and replayed input, restarting the query for each load."""

import pytest
from pyspark.errors import StreamingQueryException

from hearthlink.plans.inputs import Inputs
from hearthlink.plans.passes import IngestFolder
from hearthlink.sources.sheets import read_sheet
from hearthlink.storage.keyed_table import KeyedTable
from hearthlink.streaming import backfills, inbox, tables
from hearthlink.streaming.archives import ingest_new_archives
from tests.support.builders import (
    day,
    write_inbox_file,
    page,
    stata_file,
    write_tables,
    make_zip,
)
from tests.support.compare import assert_rows
from tests.support.office import (
    broken,
    make_download,
    entry,
    get_file_mtimes,
    make_landed_rows,
    write_survey_tables,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Write rows to the inbox by table name, run a stream once and return its output table."""

    def run_stream(update_fn, *args, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_inbox_file(tmp_path / "inbox", table, rows)
        return update_fn(spark, str(tmp_path / "inbox"), str(tmp_path / "out"), *args)

    return run_stream


def inject_failure_after(monkeypatch, target, method_name: str) -> None:
    """Patch a method to raise after its next call completes, forcing a micro-batch replay."""
    original = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        monkeypatch.undo()
        original(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(target, method_name, call_then_raise)


def make_attempt(
    attempt_id: int, module: str, error: str | None, day_offset: float
) -> tuple:
    return attempt_id, "K", None, module, "stata", "a.zip", 10, error, day(day_offset)


def test_ingests_out_of_order_archives(spark, tmp_path, feed, monkeypatch):
    needed_files_df = Inputs(
        spark, write_survey_tables(tmp_path / "tables", 2, [])
    ).needed_files

    def ingest(downloads, first_id):
        linked_df = feed(
            ingest_new_archives,
            needed_files_df,
            landed_archives=make_landed_rows(downloads, first_id),
        )
        return linked_df.dropna(subset="v005").select("survey_id", "v005")

    first_batch = [
        make_download(1, "hhm"),
        make_download(2, "hhm"),
        make_download(2, "wo"),
        ("stray.zip", b""),
    ]
    assert_rows(ingest(first_batch, 10), [("S2", 1)])
    mtimes_before = get_file_mtimes(
        tmp_path / "out" / "persons" / "survey_key=XAA_2002"
    )

    inject_failure_after(monkeypatch, IngestFolder, "store_persons")
    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest([make_download(1, "wo", weight=5)], 20)
    stale_file = stata_file(
        {"v005": [4], "v155": 2}, value_labels={"v155": {2: "stale"}}
    )
    older_downloads = [
        ("F1WODT.zip", make_zip({"F1WOFL.DTA": stale_file})),
        broken(2, "wo"),
    ]
    assert_rows(ingest(older_downloads, 1), [("S1", 5), ("S2", 1)])
    labels_df = read_sheet(
        spark, f"{tmp_path}/out/dictionary/values", "value_label string"
    )
    assert_rows(labels_df, [("reads",)] * 2)
    assert (
        get_file_mtimes(tmp_path / "out" / "persons" / "survey_key=XAA_2002")
        == mtimes_before
    )

    assert_rows(
        ingest([make_download(1, "wo", weight=6), broken(2, "hhm")], 30), [("S1", 6)]
    )


def test_second_module_links_person_regardless_of_arrival_order(feed, monkeypatch):
    def make_rows(*day_offsets):
        return [{"survey_id": "S", "loaded_at": day(offset)} for offset in day_offsets]

    person_key = ("S", None, None, None)
    links_df = feed(tables.update_person_links, women_rows=make_rows(30, 40))
    assert_rows(links_df, [(*person_key, 0, 2, 0, day(30), None)])

    inject_failure_after(monkeypatch, KeyedTable, "merge")
    with pytest.raises(StreamingQueryException, match="stopped"):
        feed(tables.update_person_links, member_rows=make_rows(1))
    links_df = feed(tables.update_person_links, men_rows=make_rows(20))
    assert_rows(links_df, [(*person_key, 1, 2, 1, day(1), day(20))])


def test_older_page_never_overwrites_newer_values(spark, tmp_path, feed):
    newer_page = (1, day(9), page(entry(1, "wo", SurveyId=None)))
    older_page = (2, day(1), page(entry(1, "wo", FileName="f1wodt.zip")))
    feed(tables.update_catalog_files, catalog_pages=[newer_page])
    files_df = feed(
        tables.update_catalog_files, catalog_pages=[older_page, (3, day(2), None)]
    )
    assert_rows(
        files_df,
        [(1, "F1WODT.ZIP", None, "Individual Recode", "2001", 2, day(1), day(9))],
    )
    quarantined_df = spark.read.csv(
        str(tmp_path / "out/quarantine/streamed_pages"), header=True
    )
    assert_rows(quarantined_df.select("page_id"), [("3",)])


def test_late_arriving_attempt_does_not_overwrite_newer_status(feed, monkeypatch):
    first_batch = [
        make_attempt(1, "hhm", None, 5),
        make_attempt(2, "wo", "timed out", 5),
    ]
    assert_rows(
        feed(tables.update_survey_status, read_log=first_batch),
        [("K", "stata", 2, 1, "failed")],
    )

    inject_failure_after(monkeypatch, KeyedTable, "merge")
    second_batch = [make_attempt(3, "hhm", "late", 1), make_attempt(4, "wo", None, 5)]
    with pytest.raises(StreamingQueryException, match="stopped"):
        feed(tables.update_survey_status, read_log=second_batch)
    assert_rows(feed(tables.update_survey_status), [("K", "stata", 2, 2, "complete")])


def test_backfill_is_idempotent_and_stream_resumes_from_it(spark, tmp_path):
    attempts = [make_attempt(attempt_id, "wo", None, 0) for attempt_id in (1, 2)]
    data_dir = write_tables(tmp_path / "tables", read_log=attempts[:1])
    out_dir = tmp_path / "out"
    for _ in range(2):
        backfills.stream_failure_rates(spark, data_dir, str(out_dir))
    assert len(list(out_dir.glob("inbox/**/*.parquet"))) == 1
    write_inbox_file(out_dir / "inbox", "read_log", attempts)
    daily_rates_df = tables.update_failure_rates(
        spark, str(out_dir / "inbox"), str(out_dir)
    )
    assert_rows(daily_rates_df, [(day(0), "stata", 2, 0, 0.0, 20)])


def test_attempts_are_deduplicated_and_counted_by_event_date(feed):
    failed_attempt = make_attempt(1, "wo", "", 0.99)
    feed(
        tables.update_failure_rates,
        read_log=[failed_attempt, make_attempt(2, "wo", None, 170)],
    )
    daily_rates_df = feed(
        tables.update_failure_rates,
        read_log=[failed_attempt, make_attempt(3, "wo", None, 0)],
    )
    assert_rows(
        daily_rates_df,
        [(day(0), "stata", 2, 1, 0.5, 10), (day(170), "stata", 1, 0, 0.0, 10)],
    )


def test_backlog_is_processed_in_multiple_micro_batches(tmp_path, feed, monkeypatch):
    monkeypatch.setattr(inbox, "BYTES_PER_BATCH", 1)
    for offset in range(3):
        write_inbox_file(
            tmp_path / "inbox",
            "women_rows",
            [{"survey_id": "S", "loaded_at": day(offset)}],
        )
    assert_rows(
        feed(tables.update_person_links),
        [("S", None, None, None, 0, 3, 0, day(0), None)],
    )
    assert len(list(tmp_path.glob("out/state/person_links/commits/[0-9]*"))) == 3
