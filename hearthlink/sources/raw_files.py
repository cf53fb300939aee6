"""Import raw CSV, text, JSON and ZIP files into the input tables.

Each reader takes a listing from ``list_received_files`` and tags rows with a source ``file_id``.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from hearthlink.concurrency import run_concurrently
from hearthlink.sources.catalog_pages import catalog_countries, find_invalid_pages
from hearthlink.sources.landing import ARCHIVE_COLUMN_MAPPING, list_received_files
from hearthlink.sources.sheets import read_sheets
from hearthlink.sources.tables import SCHEMAS, get_table_path
from hearthlink.sources.text_files import LINE, split_files
from hearthlink.storage.csv_files import write_csv
from hearthlink.storage.file_tree import with_content
from hearthlink.storage.scratch import materialize

# Maps internal names to the CSV column or JSON field names in the source files.
ColumnMapping = Mapping[str, str]

# Default source headers for the country list.
COUNTRY_HEADERS = {"iso3": "COUNTRY_ID", "country_name": "COUNTRY_NAME_EN"}

# Matches a date with an optional time, which may include a UTC offset.
ISO_8601 = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?\z"

FILE_COLUMNS = ["file_id", "file_name"]


@dataclass(frozen=True)
class ImportResult:
    """Imported rows, plus reports on rejected data keyed by report name."""

    rows: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def country_list(files: DataFrame, names: ColumnMapping) -> ImportResult:
    """Import one row per country code, using the name that sorts first in its latest file.

    ``n_records`` counts its records across all files. Records missing a code or name are reported.
    """
    headers = {
        name: names.get(name, header) for name, header in COUNTRY_HEADERS.items()
    }
    sheets = read_sheets(files, headers, required=headers)
    records = materialize(sheets.records, "country-records")
    is_complete = F.col("iso3").isNotNull() & F.col("country_name").isNotNull()
    latest = F.max(F.struct("saved_at", "file_id", "country_name"))
    countries = (
        records.filter(is_complete)
        .groupBy("iso3", "saved_at", "file_id")
        .agg(
            F.min("country_name").alias("country_name"), F.count("*").alias("n_records")
        )
        .groupBy("iso3")
        .agg(latest.alias("latest"), F.sum("n_records").alias("n_records"))
        .select("iso3", "latest.country_name", "latest.file_id", "n_records")
    )
    incomplete = records.filter(~is_complete).select(*FILE_COLUMNS, *headers)
    return ImportResult(
        countries,
        _build_unusable_files_report(sheets.unusable)
        | {"incomplete_records": incomplete},
    )


def _import_typed_csv(
    table: str, required: Collection[str], files: DataFrame, names: ColumnMapping
) -> ImportResult:
    """Import CSV using the table's schema. Values that fail to cast become null and are counted."""
    schema = StructType.fromDDL(SCHEMAS[table])
    sheets = read_sheets(
        files, {name: names.get(name, name) for name in schema.names}, required
    )
    cast_failures = [
        F.when(
            F.col(col.name).isNotNull() & _cast_to_declared_type(col).isNull(), col.name
        )
        for col in schema
        if col.dataType != StringType()
    ]
    unconvertible = (
        sheets.records.select(
            *FILE_COLUMNS,
            F.explode(F.array_compact(F.array(*cast_failures))).alias("column"),
        )
        .groupBy(*FILE_COLUMNS, "column")
        .agg(F.count("*").alias("n_values"))
    )
    rows = sheets.records.select(
        *(_cast_to_declared_type(col).alias(col.name) for col in schema), "file_id"
    )
    return ImportResult(
        rows,
        _build_unusable_files_report(sheets.unusable)
        | {"unconvertible_values": unconvertible},
    )


def _cast_to_declared_type(schema_field: StructField) -> Column:
    text = F.col(schema_field.name)
    if schema_field.dataType == TimestampType():
        date, time, zone = (
            F.regexp_extract(F.trim(text), ISO_8601, group) for group in (1, 2, 3)
        )
        padded_time = F.concat(
            time, F.lit("00:00:00").substr(F.length(time) + 1, F.lit(8))
        )
        normalized = F.concat(
            date, F.lit("T"), padded_time, F.when(zone == "", "Z").otherwise(zone)
        )
        text = F.when(date != "", normalized)
    return text.try_cast(schema_field.dataType)


def _import_urls(files: DataFrame, _: ColumnMapping) -> ImportResult:
    text_files = split_files(files, LINE)
    lines = text_files.records().select(F.col("record").alias("url"), "file_id")
    return ImportResult(
        lines.filter(F.trim("url") != ""),
        _build_unusable_files_report(text_files.unusable()),
    )


def _import_responses(files: DataFrame, names: ColumnMapping) -> ImportResult:
    body = F.col("content").cast("string")
    for target_name, source_name in names.items():
        body = F.regexp_replace(
            body, rf'(?<!\\)"{re.escape(source_name)}"(?=\s*:)', f'"{target_name}"'
        )
    page_columns = {
        "page_id": F.col("file_id"),
        "fetched_at": F.col("saved_at"),
        "body": body,
    }
    pages = with_content(files).withColumns(page_columns)
    unusable = find_invalid_pages(pages).withColumn(
        "cause", F.lit("has no readable Data array")
    )
    return ImportResult(pages, _build_unusable_files_report(unusable))


def _import_catalog_countries(files: DataFrame, names: ColumnMapping) -> ImportResult:
    pages = _import_responses(files, names)
    countries = catalog_countries(pages.rows).withColumnRenamed("page_id", "file_id")
    return ImportResult(countries, pages.reports)


def _import_downloads(files: DataFrame, _: ColumnMapping) -> ImportResult:
    archive_columns = {
        target: F.col(source) for source, target in ARCHIVE_COLUMN_MAPPING.items()
    }
    return ImportResult(with_content(files, "zip_bytes").withColumns(archive_columns))


def _build_unusable_files_report(files: DataFrame) -> dict[str, DataFrame]:
    return {"unusable_files": files.select(*FILE_COLUMNS, "cause")}


RAW_READERS = {
    "country_dim": country_list,
    "submissions": partial(_import_typed_csv, "submissions", ["note"]),
    "match_overrides": partial(
        _import_typed_csv, "match_overrides", ["iso3", "held_label", "catalog_label"]
    ),
    "url_list": _import_urls,
    "catalog_pages": _import_responses,
    "catalog_countries": _import_catalog_countries,
    "landed_archives": _import_downloads,
}


def import_table(
    spark: SparkSession,
    table: str,
    source: str,
    data_dir: str,
    names: ColumnMapping | None = None,
) -> DataFrame:
    """Overwrite an input table with data from a raw file or a folder of raw files.

    Returns the stored rows, with ``file_id`` appended to the table's columns. Unusable files
    and unconvertible values are reported in ``<data_dir>/reports/<table>``.
    """
    result = RAW_READERS[table](list_received_files(spark, source), names or {})
    schema = StructType.fromDDL(f"{SCHEMAS[table]}, file_id bigint")
    path = get_table_path(data_dir, table)
    run_concurrently(
        spark,
        lambda: result.rows.select(schema.names).write.parquet(path, mode="overwrite"),
        lambda: write_reports(result, f"{data_dir}/reports/{table}"),
    )
    return spark.read.schema(schema).parquet(path)


def write_reports(result: ImportResult, folder: str) -> None:
    """Write each report as CSV to ``<folder>/<name>``."""
    for name, report in result.reports.items():
        write_csv(report, f"{folder}/{name}")
