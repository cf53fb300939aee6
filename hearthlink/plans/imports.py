"""Jobs that import raw source files: spreadsheets, API responses and downloads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.operators.downloads import DownloadRegistry
from hearthlink.plans.inputs import Inputs
from hearthlink.plans.persons import SECOND_QUARTER
from hearthlink.relational import union_all
from hearthlink.sources.catalog_pages import (
    catalog_countries,
    parse_country_entries,
    find_invalid_pages,
)
from hearthlink.sources.landing import land_archives, list_received_files, store_files
from hearthlink.sources.raw_files import country_list, import_table, write_reports
from hearthlink.storage import paths
from hearthlink.storage.csv_files import write_csv
from hearthlink.storage.scratch import new_scratch_dir

IMPORTED_ROW = (
    """table_name file_id row_no indicator_code ref_year obs_value note submitted_at url
    country_code country_name iso3 region_name archive_name sha256""".split()
)


def scan_country_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the publisher's country responses into one row per entry.

    ``is_current`` flags the most recently fetched entry with a name for each country code. Pages
    without a parsable list are written to ``quarantine/country_pages``.
    """
    pages = Inputs(spark, data_dir).table("country_pages")
    out_dir = out_dir or new_scratch_dir(spark, "countries")
    write_csv(find_invalid_pages(pages), f"{out_dir}/quarantine/country_pages")
    join_keys = ["page_id", "entry_no"]
    current = catalog_countries(pages).select(
        *join_keys, F.lit(True).alias("is_current")
    )
    entries = parse_country_entries(pages).drop("fetched_at")
    return entries.join(current, join_keys, "left").fillna({"is_current": False})


def scan_country_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the country dimension, naming each country from the latest file that contains it.

    Files are stored unchanged in ``raw/country_dim`` and read back, each with its own header and
    line endings. Invalid files and incomplete records are listed in ``reports``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "countries")
    store_files(
        _get_text_files(Inputs(spark, data_dir), "countries"),
        f"{out_dir}/raw/country_dim",
    )
    countries = country_list(
        list_received_files(spark, f"{out_dir}/raw/country_dim"), {}
    )
    write_reports(countries, f"{out_dir}/reports")
    return countries.rows


def import_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the input tables for downstream jobs from raw files and return every imported row.

    The files are stored unchanged in ``raw/<table>``, and the tables and their reports are written
    to ``tables``. Responses and archives are represented by the SHA-256 of their stored content.
    Reruns overwrite the tables.
    """
    inputs, out_dir = Inputs(spark, data_dir), out_dir or new_scratch_dir(
        spark, "import"
    )
    raw_files = {
        "submissions": _get_text_files(inputs, "submission"),
        "url_list": _get_text_files(inputs, "urls"),
        "country_dim": _get_text_files(inputs, "countries"),
        "catalog_countries": _pages_to_responses(inputs.table("country_pages")),
        "catalog_pages": _pages_to_responses(inputs.table("catalog_pages")),
        "landed_archives": inputs.table("landed_archives"),
    }

    def store_and_import(table: str) -> DataFrame:
        store_files(raw_files[table], f"{out_dir}/raw/{table}")
        rows = import_table(spark, table, f"{out_dir}/raw/{table}", f"{out_dir}/tables")
        return rows.withColumn("table_name", F.lit(table))

    rows = union_all(
        run_concurrently(
            spark, *(partial(store_and_import, table) for table in raw_files)
        )
    )
    content = F.coalesce("zip_bytes", F.col("body").cast("binary"))
    derived_cols = {
        "archive_name": F.upper("archive_name"),
        "sha256": F.sha2(content, 256),
    }
    return rows.withColumns(derived_cols).select(IMPORTED_ROW)


def import_new_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = SECOND_QUARTER,
) -> DataFrame:
    """Run three incremental imports and return the registry with each archive's hash and status.

    Archives older than ``since`` land in ``downloads`` before the first run, the rest before the
    second, and none before the third. For a single run, use ``DownloadRegistry.enter_new``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "downloads")
    archives = Inputs(spark, data_dir).table("landed_archives")
    registry = DownloadRegistry(spark, out_dir)
    download_dir = f"{out_dir}/downloads"
    is_before_cutoff = F.col("landed_at") < since
    for run_no, batch_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff], start=1
    ):
        land_batch = partial(land_archives, archives.filter(batch_filter), download_dir)
        paths.write_once(spark, f"{out_dir}/state/delivery-{run_no}", land_batch)
        registry.enter_new(download_dir, run_no)
    registry.enter_new(download_dir, 3)
    return registry.entries().drop("landed_at", "location")


def _get_text_files(inputs: Inputs, kind: str) -> DataFrame:
    return inputs.table("raw_files").filter(F.col("file_kind") == kind)


def _pages_to_responses(pages: DataFrame) -> DataFrame:
    content = F.col("body").cast("binary")
    return pages.dropna(subset="body").select(
        "page_id", F.lit("page.json"), "fetched_at", content
    )
