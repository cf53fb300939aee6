"""Year-range comparisons for reconciling periods whose labels don't match exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.functions.periods import parse_period_bounds
from hearthlink.operators.reconcile import PERIOD_KEY


def with_years(periods: DataFrame) -> DataFrame:
    """Add ``start_year`` and ``end_year`` columns parsed from ``period_label``."""
    start, end = parse_period_bounds(F.col("period_label"))
    return periods.withColumns({"start_year": start, "end_year": end})


def outer_join_periods(
    held: DataFrame, published: DataFrame, keys: list[str]
) -> DataFrame:
    """Return distinct non-null keys with their year range and a presence flag for each input."""
    combined = held.select(*keys, F.lit(True).alias("is_held")).unionByName(
        published.select(*keys, F.lit(False).alias("is_held"))
    )
    flags = [
        F.bool_or("is_held").alias("in_held"),
        (~F.bool_and("is_held")).alias("in_catalog"),
    ]
    return with_years(combined.dropna().groupBy(keys).agg(*flags))


def match_periods_by_overlap(held: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each cited period to the best overlapping published period in the same country.

    Candidates are ranked by exact label match, most shared years, closest end year, closest start
    year and finally label order. Periods are exploded by year and equi-joined, so those that don't
    overlap are never compared.
    """

    def explode_years(periods: DataFrame, alias: str) -> DataFrame:
        return with_years(periods.select(PERIOD_KEY).dropna().distinct()).select(
            "iso3",
            F.explode_outer(F.sequence("start_year", "end_year")).alias("year"),
            F.struct("period_label", "start_year", "end_year").alias(alias),
        )

    candidates = (
        explode_years(held, "cited")
        .join(explode_years(catalog, "offered"), ["iso3", "year"], "left")
        .groupBy("iso3", "cited", "offered")
        .agg(F.count("offered").cast("int").alias("shared_years"))
    )
    cited = F.col("cited")
    published = F.col("offered")
    sort_key = F.struct(
        published["period_label"] != cited["period_label"],
        -F.col("shared_years"),
        F.abs(published["end_year"] - cited["end_year"]),
        F.abs(published["start_year"] - cited["start_year"]),
        published["period_label"].alias("catalog_label"),
        "shared_years",
    )
    return (
        candidates.groupBy("iso3", cited["period_label"].alias("held_label"))
        .agg(
            F.count(published).alias("n_candidates"),
            F.min(F.when(published.isNotNull(), sort_key)).alias("best"),
        )
        .select(
            "iso3",
            "held_label",
            "n_candidates",
            "best.catalog_label",
            "best.shared_years",
        )
    )


def add_proposed_overrides(
    overrides: DataFrame, held: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Append each cited period's best match as an undated override with the lowest precedence."""
    proposals = match_periods_by_overlap(held, catalog).select(
        "iso3", "held_label", "catalog_label"
    )
    return overrides.unionByName(proposals.dropna(), allowMissingColumns=True)


def group_overlapping_periods(held: DataFrame, catalog: DataFrame) -> DataFrame:
    """Group each country's cited and published periods by merging overlapping year ranges.

    Window partitions stay small: each holds only one country's distinct period labels, which are
    bounded by the number of possible year ranges.
    """
    periods = outer_join_periods(held, catalog, PERIOD_KEY).filter(
        F.col("start_year").isNotNull()
    )
    start_window = Window.partitionBy("iso3").orderBy("start_year", "period_label")
    prev_max_end = F.max("end_year").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = prev_max_end.isNull() | (prev_max_end < F.col("start_year"))
    group_window = Window.partitionBy("iso3", "group_start")
    return (
        periods.withColumn("opened", F.when(is_group_start, F.col("start_year")))
        .withColumn("group_start", F.max("opened").over(start_window))
        .select(
            *PERIOD_KEY,
            "group_start",
            F.max("end_year").over(group_window).alias("group_end"),
            F.count_if("in_held").over(group_window).alias("n_held"),
            F.count_if("in_catalog").over(group_window).alias("n_catalog"),
        )
    )


def compute_gap_recency(coverage: DataFrame) -> DataFrame:
    """Return each gap with the previous covered period in the same country.

    ``is_newer`` is true when no covered period follows the gap.
    """
    window = Window.partitionBy("iso3").orderBy(
        "end_year", "start_year", "period_label"
    )
    covered = F.when(~F.col("is_gap"), F.struct("period_label", "end_year"))
    n_covered = F.count(covered)
    return (
        with_years(coverage)
        .filter(F.col("start_year").isNotNull())
        .withColumns(
            {
                "previous": F.last(covered, ignorenulls=True).over(window),
                "is_newer": n_covered.over(window)
                == n_covered.over(Window.partitionBy("iso3")),
            }
        )
        .filter("is_gap")
        .select(
            *PERIOD_KEY,
            F.col("previous.period_label").alias("previous_label"),
            (F.col("end_year") - F.col("previous.end_year")).alias("years_since"),
            "is_newer",
        )
    )
