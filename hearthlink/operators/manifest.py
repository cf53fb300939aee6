"""Build the manifest of files that fill coverage gaps, their storage paths and re-downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions import names
from hearthlink.functions.urls import sas_url
from hearthlink.operators.reconcile import PERIOD_KEY
from hearthlink.relational import least_by, lookup_join
from hearthlink.settings import SAS, Module

SAS_FOLDER = "sas_files"

FILE_OWNER_KEY = ["survey_key", "survey_id", "module"]
REQUIRED_FILE_COLUMNS = ["file_name", *FILE_OWNER_KEY, "file_type", *PERIOD_KEY]


def get_gap_files(catalog: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the catalog rows for the periods in ``gaps``, ignoring duplicate periods."""
    periods = gaps.select(PERIOD_KEY).distinct()
    return lookup_join(catalog, periods, PERIOD_KEY, "left_semi").select(
        catalog.columns
    )


def with_storage_keys(files: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Add storage folder keys to catalog rows, dropping rows without a country code or period.

    Files that match no known module are kept, with a null ``module`` and ``module_key``.
    """
    return (
        files.filter(F.col("iso3").isNotNull() & F.col("period_label").isNotNull())
        .withColumn(
            "survey_key", names.survey_key(F.col("iso3"), F.col("period_label"))
        )
        .withColumn("module", names.module_code(F.col("file_type"), modules))
        .withColumn(
            "module_key", names.module_key(F.col("survey_key"), F.col("module"))
        )
    )


def module_rows(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows to ingest: those with a known module."""
    return manifest.filter(F.col("module").isNotNull())


def needed_files(manifest: DataFrame) -> DataFrame:
    """Deduplicate the files to ingest by name, keeping the lowest ``FILE_OWNER_KEY``."""
    return least_by(
        module_rows(manifest).select(REQUIRED_FILE_COLUMNS),
        ["file_name"],
        FILE_OWNER_KEY,
    )


def filter_by_surveys(df: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return the rows whose ``survey_key`` appears in ``surveys``."""
    keys = surveys.select("survey_key").distinct()
    return lookup_join(df, keys, keys.columns, "left_semi").select(df.columns)


def build_sas_manifest(manifest: DataFrame) -> DataFrame:
    """Return the manifest's module rows with the names, URL and path of each file's SAS copy."""
    data_file = names.data_file_name(F.col("file_name"), SAS)
    folders = [
        F.lit(SAS_FOLDER),
        F.col("survey_key"),
        F.col("module_key"),
        F.lit("microdata"),
    ]
    return module_rows(manifest).select(
        "survey_key",
        "survey_id",
        "module",
        names.archive_name(F.col("file_name"), SAS).alias("archive_name"),
        data_file.alias("data_file"),
        sas_url(F.col("url")).alias("url"),
        names.join_path(*folders, data_file).alias("file_path"),
    )
