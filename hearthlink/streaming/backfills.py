"""Backfill jobs that replay stored inputs through each stream, restarting it between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, MODULES, Settings
from hearthlink.storage.scratch import materialize
from hearthlink.streaming import tables
from hearthlink.streaming.archives import ingest_new_archives
from hearthlink.streaming.inbox import backfill


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally build the Stata pass's linked persons from archives arriving in any order."""
    files_df = materialize(
        Inputs(spark, data_dir, settings).needed_files, "needed-files"
    )
    catch_up = partial(ingest_new_archives, files=files_df, settings=settings)
    return backfill(
        spark, data_dir, out_dir, {"landed_archives": "landed_at"}, catch_up
    )


def stream_link_modules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each person's link state from the three modules, which may arrive weeks apart."""
    arrival_times = {module.table: "loaded_at" for module in MODULES}
    return backfill(spark, data_dir, out_dir, arrival_times, tables.update_person_links)


def stream_held_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the cited periods and their citation counts from submissions."""
    countries_df = Inputs(spark, data_dir).table("country_dim")
    catch_up = partial(
        tables.update_held_periods, countries=countries_df, settings=settings
    )
    return backfill(spark, data_dir, out_dir, {"submissions": "submitted_at"}, catch_up)


def stream_catalog_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the published files and their first- and last-seen times from catalog pages."""
    arrival_times = {"catalog_pages": "fetched_at"}
    return backfill(
        spark, data_dir, out_dir, arrival_times, tables.update_catalog_files
    )


def stream_survey_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill each survey's status per format from the read log."""
    catch_up = partial(tables.update_survey_status, settings=settings)
    return backfill(spark, data_dir, out_dir, {"read_log": "logged_at"}, catch_up)


def stream_failure_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the daily read failure rate per format from the read log."""
    arrival_times = {"read_log": "logged_at"}
    return backfill(
        spark, data_dir, out_dir, arrival_times, tables.update_failure_rates
    )
