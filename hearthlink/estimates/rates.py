"""Literacy rates and their breakdowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.functions.persons import (
    has_complete_key,
    in_module,
    known_schooling,
    line_word,
    line_bitmap_where,
    literacy_score,
    residence_name,
)
from hearthlink.functions.text import lookup
from hearthlink.relational import cube_within
from hearthlink.session import small_tasks
from hearthlink.settings import (
    COUNTRYSIDE,
    HOUSEHOLD_KEY,
    MEMBERS,
    MEN,
    PERSON_KEY,
    TOWN,
    WOMEN,
)
from hearthlink.storage.scratch import materialize

SAMPLE_KEY = ["survey_id", "module"]
AGE_GROUPS = ((15, 24), (25, 34), (35, 49), (50, 59))
YOUTH = (15, 24)


def with_literacy_score(persons: DataFrame) -> DataFrame:
    """Add the literacy ``score``, which is null except for interviews with a positive weight."""
    return persons.withColumn("score", F.when(F.col("weight") > 0, literacy_score()))


def filter_scored_interviews(interviews: DataFrame) -> DataFrame:
    """Add the literacy ``score`` and drop interviews where it is null."""
    return with_literacy_score(interviews).filter(F.col("score").isNotNull())


def weight_sums(condition: Column | None = None) -> tuple[Column, Column]:
    """Return aggregates for the total weight of scored interviews and of literate respondents.

    Weights are stored in millionths and summed as doubles to avoid overflow on large tables.
    """
    include = (
        F.col("score").isNotNull()
        if condition is None
        else F.col("score").isNotNull() & condition
    )
    weight = F.when(include, F.col("weight").cast("double"))
    return F.sum(weight), F.sum(weight * F.col("score"))


def weighted_rate(condition: Column | None = None) -> Column:
    """Return an aggregate for the weighted mean score, which is null if no interview is scored."""
    total_weight, literate_weight = weight_sums(condition)
    return literate_weight / total_weight


def compute_rates_by(interviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the interview count, scored interview count and literacy rate per group."""
    return (
        with_literacy_score(interviews)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_interviews"),
            F.count("score").alias("n_scored"),
            weighted_rate().alias("literacy_rate"),
        )
    )


def build_rate_cube(interviews: DataFrame) -> DataFrame:
    """Build a cube of rates by residence, age group and schooling, with ``all`` marking subtotals.

    Rows are pre-aggregated at the finest grain, so only those cells are expanded eightfold.
    """
    age_group = F.coalesce(
        *(F.when(F.col("age").between(a, b), f"{a}-{b}") for a, b in AGE_GROUPS)
    )
    dimensions = {
        "residence": residence_name(),
        "age_group": age_group,
        "schooling": known_schooling().cast("string"),
    }
    total_weight, literate_weight = weight_sums()
    cells = (
        filter_scored_interviews(interviews)
        .withColumns(
            {name: F.coalesce(d, F.lit("unknown")) for name, d in dimensions.items()}
        )
        .groupBy(*SAMPLE_KEY, *dimensions)
        .agg(
            F.count("*").alias("n"),
            total_weight.alias("total"),
            literate_weight.alias("readers"),
        )
    )
    return (
        cube_within(cells, SAMPLE_KEY, list(dimensions))
        .agg(
            F.sum("n").alias("n_scored"),
            (F.sum("readers") / F.sum("total")).alias("literacy_rate"),
        )
        .fillna("all", list(dimensions))
    )


def compute_youth_parity(interviews: DataFrame) -> DataFrame:
    """Compute youth literacy parity indices: female to male, and rural to urban among women."""
    is_female = in_module(WOMEN)
    residence = F.col("residence")
    women_rate = weighted_rate(is_female)
    men_rate = weighted_rate(in_module(MEN))
    urban_rate = weighted_rate(is_female & (residence == TOWN))
    rural_rate = weighted_rate(is_female & (residence == COUNTRYSIDE))
    return (
        filter_scored_interviews(interviews)
        .filter(F.col("age").between(*YOUTH))
        .groupBy("survey_id")
        .agg(
            women_rate.alias("women_rate"),
            men_rate.alias("men_rate"),
            F.try_divide(women_rate, men_rate).alias("gender_parity"),
            urban_rate.alias("town_rate"),
            rural_rate.alias("countryside_rate"),
            F.try_divide(rural_rate, urban_rate).alias("location_parity"),
        )
    )


def compute_rate_trend(interviews: DataFrame, survey_periods: DataFrame) -> DataFrame:
    """Compute rates by country, module and start year, with annualized change between periods."""
    total_weight, literate_weight = weight_sums()
    year_window = Window.partitionBy("iso3", "module").orderBy("start_year")
    rate_change = F.col("literacy_rate") - F.lag("literacy_rate").over(year_window)
    previous_year = F.lag("start_year").over(year_window)
    return (
        filter_scored_interviews(interviews)
        .groupBy(SAMPLE_KEY)
        .agg(total_weight.alias("total"), literate_weight.alias("readers"))
        .join(survey_periods, "survey_id")
        .groupBy("iso3", "module", "start_year")
        .agg(
            F.count("*").alias("n_surveys"),
            (F.sum("readers") / F.sum("total")).alias("literacy_rate"),
        )
        .select(
            "*",
            previous_year.alias("previous_year"),
            (rate_change / (F.col("start_year") - previous_year)).alias(
                "yearly_change"
            ),
        )
    )


def count_households_by_literacy(persons: DataFrame) -> DataFrame:
    """Count roster households and their members by survey and literacy category.

    The category is whether all, some or none of the assessed members are literate, or
    ``unassessed`` if no member has a score.
    """
    literacy_category = lookup(
        F.min("lowest") + F.max("highest"), {2: "all", 1: "some", 0: "none"}
    )
    return (
        with_literacy_score(persons)
        .dropna(subset=HOUSEHOLD_KEY)
        .groupBy(*HOUSEHOLD_KEY, line_word())
        .agg(
            F.bool_or(in_module(MEMBERS)).alias("listed"),
            F.bit_count(line_bitmap_where(in_module(MEMBERS))).alias("n_members"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
        .groupBy(HOUSEHOLD_KEY)
        .agg(
            F.bool_or("listed").alias("listed"),
            F.sum("n_members").alias("n_members"),
            F.coalesce(literacy_category, F.lit("unassessed")).alias("readers"),
        )
        .filter("listed")
        .groupBy("survey_id", "readers")
        .agg(F.count("*").alias("n_households"), F.sum("n_members").alias("n_members"))
    )


def find_lowest_literacy_clusters(
    interviews: DataFrame, top_n: int = 5, min_scored: int = 10
) -> DataFrame:
    """Return the ``top_n`` clusters with the lowest unweighted literacy rate in each survey."""
    rank_window = Window.partitionBy("survey_id").orderBy(
        "literate_share", F.desc("n_scored"), "cluster_no"
    )
    return (
        filter_scored_interviews(interviews)
        .filter(F.col("cluster_no").isNotNull())
        .groupBy("survey_id", "cluster_no")
        .agg(F.count("*").alias("n_scored"), F.sum("score").alias("n_literate"))
        .filter(F.col("n_scored") >= min_scored)
        .withColumn("literate_share", F.col("n_literate") / F.col("n_scored"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "survey_id",
            "rank_no",
            "cluster_no",
            "n_scored",
            "n_literate",
            "literate_share",
        )
    )


def compute_rates_by_mother_literacy(persons: DataFrame) -> DataFrame:
    """Compute members' unweighted literacy rate, grouped by their co-resident mother's score."""
    persons = with_literacy_score(persons).filter(has_complete_key())
    child_counts = (
        persons.filter(F.col("score").isNotNull() | (F.col("mother_line") > 0))
        .groupBy(PERSON_KEY)
        .agg(F.max("score").alias("score"), F.max("mother_line").alias("mother_line"))
        .filter(F.col("score").isNotNull() & (F.col("mother_line") != F.col("line_no")))
        .groupBy(*HOUSEHOLD_KEY, F.col("mother_line").alias("line_no"))
        .agg(F.count("*").alias("n"), F.sum("score").alias("n_literate"))
    )
    mothers = (
        persons.filter(in_module(WOMEN) & F.col("score").isNotNull())
        .groupBy(PERSON_KEY)
        .agg(F.max("score").alias("mother_score"))
    )
    rates = (
        child_counts.join(mothers.hint("merge"), PERSON_KEY)
        .groupBy("survey_id", "mother_score")
        .agg(F.sum("n").alias("n_children"), F.sum("n_literate").alias("n_literate"))
        .withColumn("literate_share", F.col("n_literate") / F.col("n_children"))
    )
    with small_tasks(persons.sparkSession, persons):
        return materialize(rates, "rates")
