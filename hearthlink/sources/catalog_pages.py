"""Parse the publisher's JSON responses, whose ``Data`` array lists files or countries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.relational import greatest_by

# Catalog entry schema. Numeric fields use variant because some values arrive as quoted strings.
ENTRY_SCHEMA = """
    SurveyNum variant, SurveyId string, FileName string, FileType string, SurveyYearLabel string,
    CountryCode string, CountryName string, FileSize variant"""

COUNTRY_SCHEMA = """
    CountryCode string, CountryName string, ISO3_CountryCode string, RegionName string"""

ENTRY_RECENCY_ORDER = ["fetched_at", "page_id", "entry_no"]

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_data_array(body: Column) -> Column:
    """Parse the ``Data`` array into JSON strings; null if it is missing or the body is invalid.

    Spark ignores content after the first JSON value, so the body is parsed as the first element
    of a two-element array. Any trailing content then invalidates that array.
    """
    wrapped_json = F.concat(F.lit("["), body, F.lit(",{}]"))
    parsed = F.from_json(
        wrapped_json, "array<struct<Data array<string>>>", STRICT_JSON_OPTIONS
    )
    validated = F.filter(F.array(parsed), lambda values: F.size(values) == 2)
    return F.get(F.flatten(validated), 0)["Data"]


def _parse_integer(value: Column) -> Column:
    return F.regexp_extract(
        F.to_json(value), r'^(?:"(?!-))?(-?[0-9]+)"?\z', 1
    ).try_cast("bigint")


def catalog_entries(pages: DataFrame) -> DataFrame:
    """Return one typed row per published file, keeping all page columns except ``body``."""
    entries = F.transform(
        parse_data_array(F.col("body")),
        lambda text: F.from_json(text, ENTRY_SCHEMA, STRICT_JSON_OPTIONS),
    )
    page_columns = pages.drop("body").columns
    return pages.select(
        *page_columns, F.posexplode(entries).alias("position", "entry")
    ).select(
        *page_columns,
        (F.col("position") + 1).alias("entry_no"),
        _parse_integer(F.col("entry.SurveyNum")).alias("survey_num"),
        F.col("entry.SurveyId").alias("survey_id"),
        F.upper("entry.FileName").alias("file_name"),
        F.col("entry.FileType").alias("file_type"),
        F.col("entry.SurveyYearLabel").alias("period_label"),
        F.col("entry.CountryCode").alias("country_code"),
        F.col("entry.CountryName").alias("country_name"),
        _parse_integer(F.col("entry.FileSize")).alias("file_size"),
    )


def parse_country_entries(pages: DataFrame) -> DataFrame:
    """Parse country responses into one row per entry, converting empty strings to null."""
    elements = F.posexplode(parse_data_array(F.col("body"))).alias("position", "text")
    entry = F.inline(F.array(F.from_json("text", COUNTRY_SCHEMA, STRICT_JSON_OPTIONS)))
    return (
        pages.select("fetched_at", "page_id", elements)
        .select("fetched_at", "page_id", F.col("position") + 1, entry)
        .toDF(
            *ENTRY_RECENCY_ORDER, "country_code", "country_name", "iso3", "region_name"
        )
        .replace("", None)
    )


def catalog_countries(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched entry with a non-null name for each country code."""
    valid_entries = parse_country_entries(pages).dropna(
        subset=["country_code", "country_name"]
    )
    return greatest_by(valid_entries, ["country_code"], ENTRY_RECENCY_ORDER)


def find_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return pages without a parseable ``Data`` array: null, HTML, error or truncated bodies."""
    return pages.filter(parse_data_array(F.col("body")).isNull())
