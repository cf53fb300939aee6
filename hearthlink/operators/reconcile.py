"""Reconcile cited periods with published periods, applying manual overrides from analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.periods import periods_overlap
from hearthlink.relational import greatest_by, lookup_join

PERIOD_KEY = ["iso3", "period_label"]
SHEET_COLUMNS = [
    "held_label",
    "held_country",
    "held_iso3",
    "period_label",
    "country_code",
    "country_name",
    "iso3",
]
SHEET_SCHEMA = ", ".join(f"{name} string" for name in SHEET_COLUMNS)


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return the latest override for each country and cited label."""
    return greatest_by(
        overrides, ["iso3", "held_label"], ["reviewed_at", "override_id"]
    )


def with_effective_label(cited: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``effective_label``: the override's catalog label, falling back to the cited label."""
    label_mapping = get_latest_overrides(overrides).select(
        "iso3", F.col("held_label").alias("period_label"), "catalog_label"
    )
    return cited.join(label_mapping, PERIOD_KEY, "left").select(
        *cited.columns,
        F.coalesce("catalog_label", "period_label").alias("effective_label"),
    )


def apply_label_overrides(cited: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace each cited row's ``period_label`` with its effective label."""
    resolved = with_effective_label(cited, overrides)
    return resolved.withColumn("period_label", F.col("effective_label")).select(
        cited.columns
    )


def review_sheet(
    held: DataFrame, published: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Full outer join cited and published periods on country code and label.

    Matching rows get the status ``matched``, or ``exact`` or ``override`` if overrides are given.
    """
    if overrides is None:
        held = held.withColumn("effective_label", F.col("period_label"))
        match_type = F.lit("matched")
    else:
        held = with_effective_label(held, overrides)
        match_type = F.when(
            F.col("held_label") == F.col("period_label"), "exact"
        ).otherwise("override")
    held = held.withColumnsRenamed(
        {
            "period_label": "held_label",
            "country_name": "held_country",
            "iso3": "held_iso3",
        }
    )
    join_condition = (F.col("held_iso3") == F.col("iso3")) & (
        F.col("effective_label") == F.col("period_label")
    )
    status = (
        F.when(F.col("is_published").isNull(), "held_only")
        .when(F.col("is_held").isNull(), "catalog_only")
        .otherwise(match_type)
    )
    return (
        held.withColumn("is_held", F.lit(True))
        .join(published.withColumn("is_published", F.lit(True)), join_condition, "full")
        .select(*SHEET_COLUMNS, status.alias("match_status"))
    )


def split_review_sheet(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a review sheet back into its distinct cited and published periods."""
    status = F.col("match_status")
    held = sheet.filter(status != "catalog_only").select(
        "held_label", "held_country", "held_iso3"
    )
    published = sheet.filter(status != "held_only").drop(*held.columns, "match_status")
    return (
        held.distinct().toDF("period_label", "country_name", "iso3"),
        published.distinct(),
    )


def uncovered(published: DataFrame, held: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return uncited published periods or files, including those without a country code."""
    covered = apply_label_overrides(held, overrides).select(PERIOD_KEY)
    return lookup_join(published, covered, PERIOD_KEY, "left_anti").select(
        published.columns
    )


def find_sheet_gaps(sheet: DataFrame) -> DataFrame:
    """Return the periods in a reviewed sheet that have no cited label.

    A note with extra whitespace parses to an empty label, so an empty label still counts as a
    citation when ``held_country`` is populated.
    """
    is_blank_citation = F.concat_ws("", "held_label", "held_country") == ""
    return sheet.filter(F.col("held_label").isNull() | is_blank_citation).select(
        PERIOD_KEY
    )


def validate_overrides(
    overrides: DataFrame, held: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each override with a ``verdict``: its first failed validation check, or ``ok``."""

    def with_flag(
        df: DataFrame, flag_col: str, label_col: str, periods: DataFrame
    ) -> DataFrame:
        keys = periods.select(PERIOD_KEY).distinct().toDF("iso3", label_col)
        return lookup_join(
            df, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left"
        )

    latest = get_latest_overrides(overrides).select(
        "override_id", F.lit(True).alias("is_current")
    )
    flagged = with_flag(
        overrides.join(latest, "override_id", "left"), "is_held", "held_label", held
    )
    flagged = with_flag(flagged, "is_published", "catalog_label", catalog)
    verdict = (
        F.when(F.col("iso3").isNull() | F.col("held_label").isNull(), "incomplete")
        .when(F.col("is_current").isNull(), "superseded")
        .when(F.col("catalog_label").isNull(), "withdrawn")
        .when(F.col("is_held").isNull(), "not_cited")
        .when(F.col("is_published").isNull(), "not_published")
        .when(
            ~periods_overlap(F.col("held_label"), F.col("catalog_label")), "no_overlap"
        )
        .otherwise("ok")
    )
    return flagged.select(
        *overrides.drop("reviewed_at").columns, verdict.alias("verdict")
    )


def find_cited_gaps(
    manifest: DataFrame, citations: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the manifest periods covered by additional citations (one per ``row_no``)."""
    counts_by_label = citations.groupBy(PERIOD_KEY).agg(
        F.count("*").alias("n_notes"), F.min("row_no").alias("first_row_no")
    )
    note_counts = (
        apply_label_overrides(counts_by_label, overrides)
        .groupBy(PERIOD_KEY)
        .agg(
            F.sum("n_notes").alias("n_notes"),
            F.min("first_row_no").alias("first_row_no"),
        )
    )
    file_counts = manifest.groupBy(PERIOD_KEY).agg(
        F.count_distinct("file_name").alias("n_files")
    )
    return note_counts.join(file_counts, PERIOD_KEY)


def compute_period_coverage(
    catalog: DataFrame, held: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return each published period that has a country code and label, with an ``is_gap`` flag."""
    covered = (
        apply_label_overrides(held, overrides)
        .select(PERIOD_KEY)
        .distinct()
        .withColumn("is_gap", F.lit(False))
    )
    periods = catalog.select(PERIOD_KEY).dropna().distinct()
    return periods.join(covered, PERIOD_KEY, "left").fillna({"is_gap": True})


def compute_coverage_totals(coverage: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up period counts, gap counts and covered share by country, by region and overall."""
    regions = countries.groupBy("iso3").agg(F.min("region_name").alias("region_name"))
    grain = F.element_at(
        F.lit(["country", "region", "all"]), F.bit_count(F.grouping_id()) + 1
    )
    n_periods = F.count("*")
    n_gaps = F.count_if("is_gap")
    return (
        coverage.join(F.broadcast(regions), "iso3", "left")
        .fillna({"region_name": "unknown"})
        .rollup("region_name", "iso3")
        .agg(
            grain.alias("grain"),
            n_periods.alias("n_periods"),
            n_gaps.alias("n_gaps"),
            ((n_periods - n_gaps) / n_periods).alias("covered_share"),
        )
        .select("grain", "region_name", "iso3", "n_periods", "n_gaps", "covered_share")
    )
