"""The catalog of downloadable files: published entries, their URLs and their countries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.names import module_code
from hearthlink.functions.periods import extract_start_year
from hearthlink.relational import least_by, lookup_join
from hearthlink.settings import Module

FILE_KEY = ["survey_num", "file_name"]
COUNTRY_KEY = ["country_code", "country_name"]
CATALOG_COLUMNS = [
    "survey_id",
    "file_type",
    "period_label",
    "iso3",
    "country_code",
    "url",
    "file_name",
    "country_name",
]
CATALOG_SCHEMA = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)


def join_urls(entries: DataFrame, urls: DataFrame) -> DataFrame:
    """Inner join entries to the download list, producing one row per matching line."""
    return entries.join(urls.select(*FILE_KEY, "url"), FILE_KEY)


def join_countries(entries: DataFrame, countries: DataFrame) -> DataFrame:
    """Inner join entries to the publisher's country list on code and name, adding ``iso3``.

    The country list has one row per two-letter code, so it is small enough to broadcast.
    """
    return entries.join(
        F.broadcast(countries.select(*COUNTRY_KEY, "iso3")), COUNTRY_KEY
    )


def get_downloadable_files(
    entries: DataFrame, urls: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the catalog as published. Duplicate entries and URL lines fan out in the join."""
    return join_countries(join_urls(entries, urls), countries).select(CATALOG_COLUMNS)


def get_distinct_files(
    entries: DataFrame, urls: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the distinct catalog rows, deduplicating before the join to avoid fan-out."""
    projected = entries.select(
        *FILE_KEY, *COUNTRY_KEY, "survey_id", "file_type", "period_label"
    )
    return get_downloadable_files(projected.distinct(), urls.distinct(), countries)


def get_published_periods(catalog: DataFrame) -> DataFrame:
    """Return the distinct country and period combinations in the catalog."""
    return catalog.select("period_label", *COUNTRY_KEY, "iso3").distinct()


def get_survey_periods(catalog: DataFrame) -> DataFrame:
    """Return one country, period and start year per survey, taking the minimum if several exist."""
    periods = catalog.select(
        "survey_id",
        "iso3",
        "period_label",
        extract_start_year(F.col("period_label")).alias("start_year"),
    )
    return least_by(periods.dropna(), ["survey_id"], ["iso3", "period_label"])


def find_uningestible_entries(
    entries: DataFrame, urls: DataFrame, countries: DataFrame, modules: Sequence[Module]
) -> DataFrame:
    """Return the entries that can never be ingested, with the first failed check as ``reason``."""
    url_lookup = urls.select(*FILE_KEY).distinct().withColumn("has_url", F.lit(True))
    country_lookup = countries.select(
        "country_code", F.col("country_name").alias("known_name"), "iso3"
    )
    reason = (
        F.when(F.col("has_url").isNull(), "no_url")
        .when(F.col("known_name").isNull(), "unknown_country")
        .when(~F.col("known_name").eqNullSafe(F.col("country_name")), "name_differs")
        .when(F.col("iso3").isNull(), "no_iso3")
        .when(F.col("period_label").isNull(), "no_period")
        .when(module_code(F.col("file_type"), modules).isNull(), "other_file_type")
    )
    return (
        lookup_join(entries, url_lookup, FILE_KEY, "left")
        .join(F.broadcast(country_lookup), "country_code", "left")
        .select("page_id", "entry_no", "survey_id", "file_name", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
