"""Extract survey citations from the free-text notes of submissions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.citations import (
    lenient_pattern,
    extract_note_source,
    resolve_country_alias,
    strict_pattern,
)
from hearthlink.functions.text import normalize_nfc, normalize_whitespace
from hearthlink.relational import least_by

CITATION_KEY = ["country_name", "period_label"]


def strict_citations(
    submissions: DataFrame, marker: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Return the rows whose note starts with a strict citation, adding its country and period.

    The citation is split on single spaces, and its first and third tokens are used without cleanup.
    """
    matches = F.regexp_extract_all("note", F.lit(strict_pattern(marker)), 1)
    tokens = F.split("citation", " ")
    return (
        submissions.withColumn("citation", F.explode(matches))
        .filter(F.size(tokens) >= 3)
        .withColumn("country_name", resolve_country_alias(F.get(tokens, 0), aliases))
        .withColumn("period_label", F.get(tokens, 2))
        .drop("citation")
    )


def lenient_citations(
    submissions: DataFrame, marker: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Like ``strict_citations``, but accept multi-word names and space, dash or accent variants."""
    pattern = lenient_pattern(marker)
    note = normalize_whitespace(normalize_nfc(F.col("note")))
    country, period = (F.regexp_extract("citation", pattern, group) for group in (1, 2))
    return (
        submissions.filter(F.col("note").isNotNull())
        .withColumn("citation", F.regexp_extract(note, pattern, 0))
        .filter(F.col("citation") != "")
        .withColumn("country_name", resolve_country_alias(country, aliases))
        .withColumn("period_label", F.translate(period, "–/", "--"))
        .drop("citation")
    )


def with_country_code(citations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``iso3`` by exact match on country name. Unmatched rows are kept with a null code.

    If two countries share a name, the minimum code is used. The country list has one row per
    three-letter code, so it is small enough to broadcast.
    """
    codes = countries.groupBy("country_name").agg(F.min("iso3").alias("iso3"))
    return citations.join(F.broadcast(codes), "country_name", "left")


def get_cited_periods(citations: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct cited country and period combinations, with country codes."""
    return with_country_code(citations.select(CITATION_KEY).distinct(), countries)


def fuzzy_match_countries(
    cited_periods: DataFrame, countries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest official name within ``max_distance`` edits for each unmatched name.

    The suggestion is null if there is none. Matching names differ in length by at most
    ``max_distance``, so using length as a blocking key finds every candidate without a cross join.
    """
    length = F.length(F.lower("country_name"))
    unmatched_names = (
        cited_periods.filter(F.col("iso3").isNull())
        .groupBy(F.col("country_name").alias("cited_name"), length.alias("length"))
        .agg(F.count("*").alias("n_periods"))
    )
    official_names = countries.select(
        F.col("country_name").alias("suggested_name"),
        "iso3",
        F.explode(F.sequence(length - max_distance, length + max_distance)).alias(
            "length"
        ),
    )
    candidates = unmatched_names.join(
        F.broadcast(official_names), "length", "left"
    ).withColumn(
        "distance", F.levenshtein(F.lower("cited_name"), F.lower("suggested_name"))
    )
    is_match = F.col("distance") <= max_distance
    suggestion_cols = ["suggested_name", "iso3", "distance"]
    return least_by(
        candidates, ["cited_name", "n_periods"], ["distance", "iso3"]
    ).select(
        "cited_name",
        "n_periods",
        *(F.when(is_match, F.col(name)).alias(name) for name in suggestion_cols)
    )


def find_frequent_sources(submissions: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the sources in at least ``1 / one_in`` of notes that name a source, with counts."""
    counts = (
        submissions.groupBy(extract_note_source(F.col("note")).alias("source_text"))
        .agg(F.count("*").alias("n_notes"))
        .filter(F.col("source_text") != "")
    )
    return counts.filter(
        F.col("n_notes") * one_in >= counts.agg(F.sum("n_notes")).scalar()
    )
