"""Skew-safe joins of person rows to per-survey tables. One survey may hold a third of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Assumes up to 1 KB per survey.
MAX_BROADCAST_SURVEYS = 200_000
SLICES_PER_SURVEY = 256


def make_survey_lookup(
    lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins person rows to a materialized table with one row per key.

    The table is broadcast if it is small enough. Otherwise the join key is salted with a household
    hash to avoid the skew of shuffling on the survey alone.
    """
    if lookup_df.count() <= MAX_BROADCAST_SURVEYS:
        return lambda persons: persons.join(
            F.broadcast(lookup_df), list(join_keys), how
        )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(SLICES_PER_SURVEY - 1)))
    household_salt = F.pmod(
        F.hash("cluster_no", "household_no"), F.lit(SLICES_PER_SURVEY)
    )
    salted_lookup = lookup_df.withColumn("_slice", all_salts).hint("merge")

    def join_with_salt(persons: DataFrame) -> DataFrame:
        salted_persons = persons.withColumn("_slice", household_salt)
        return salted_persons.join(salted_lookup, [*join_keys, "_slice"], how).drop(
            "_slice"
        )

    return join_with_salt


def make_survey_filter(surveys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters person rows to the surveys flagged as ``wanted``.

    ``surveys`` must be materialized and list every survey. The filter can then semi-join the
    included surveys or anti-join the excluded ones, whichever are fewer, and skip the join if none
    are excluded.
    """
    counts = dict(surveys.groupBy("wanted").count().collect())
    if False not in counts:
        return lambda persons: persons
    use_semi_join = counts.get(True, 0) < counts[False]
    survey_ids = surveys.filter(F.col("wanted") == use_semi_join).select("survey_id")
    return make_survey_lookup(
        survey_ids, ["survey_id"], "left_semi" if use_semi_join else "left_anti"
    )
