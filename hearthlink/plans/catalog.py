"""Jobs that build the catalog from the publisher's JSON responses and download list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.operators.catalog import (
    get_downloadable_files,
    find_uningestible_entries,
)
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, Settings
from hearthlink.sources.catalog_pages import find_invalid_pages
from hearthlink.sources.url_list import parse_urls, read_url_list, write_url_list
from hearthlink.storage.csv_files import publish_csv, write_csv
from hearthlink.storage.scratch import new_scratch_dir

SNAPSHOT_FOLDER = "catalog_snapshot"


def scan_catalog_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the publisher's responses into one typed row per listed file.

    Pages without a parsable file list are written to ``quarantine/pages``.
    """
    inputs = Inputs(spark, data_dir)
    _quarantine_pages(inputs, out_dir or new_scratch_dir(spark, "catalog"))
    return inputs.entries


def parse_url_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the survey number and file name from each line of the download list.

    The list is saved as text in ``url_list`` and parsed from there. Lines missing either field
    are also written to ``quarantine/urls``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "catalog")
    write_url_list(Inputs(spark, data_dir).table("url_list"), f"{out_dir}/url_list")
    urls = parse_urls(read_url_list(spark, f"{out_dir}/url_list", line_end="\n"))
    _quarantine_urls(urls, out_dir)
    return urls


def build_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the catalog of published files that have a download URL and a known country.

    Writes the catalog to ``catalog_snapshot``, and invalid pages and URLs to ``quarantine``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or new_scratch_dir(spark, "catalog")
    catalog = get_downloadable_files(
        inputs.entries, inputs.urls, inputs.table("catalog_countries")
    )
    snapshot, *_ = run_concurrently(
        spark,
        lambda: publish_csv(catalog, f"{out_dir}/{SNAPSHOT_FOLDER}"),
        lambda: _quarantine_pages(inputs, out_dir),
        lambda: _quarantine_urls(inputs.urls, out_dir),
    )
    return snapshot


def catalog_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the published files that cannot be ingested, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    countries = inputs.table("catalog_countries")
    return find_uningestible_entries(
        inputs.entries, inputs.urls, countries, settings.modules
    )


def _quarantine_pages(inputs: Inputs, out_dir: str) -> None:
    write_csv(
        find_invalid_pages(inputs.table("catalog_pages")), f"{out_dir}/quarantine/pages"
    )


def _quarantine_urls(urls: DataFrame, out_dir: str) -> None:
    write_url_list(urls.filter(~F.col("usable")), f"{out_dir}/quarantine/urls")
