"""Rule-based matching of interviews with incorrect line numbers to household members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.persons import interviewed_sex, known_age
from hearthlink.operators.key_checks import find_unmatched_rows
from hearthlink.operators.modules import RECORD_KEY
from hearthlink.settings import AGE_TOLERANCE, HOUSEHOLD_KEY, PERSON_KEY
from hearthlink.storage.scratch import materialize


def propose_member_matches(interviews: DataFrame, members: DataFrame) -> DataFrame:
    """Propose the unmatched member closest in age for each orphan interview.

    Candidates must have the same household and sex. Interviews are deduplicated by household, sex
    and age, then exploded to the ages within ``AGE_TOLERANCE``. This limits the join fan-out to a
    few rows per member, regardless of household size.
    """
    interview_ages = interviews.select(*RECORD_KEY, known_age().alias("age"))
    orphans = find_unmatched_rows(
        interview_ages.dropna(subset=[*HOUSEHOLD_KEY, "age"]), members
    )
    orphans = materialize(orphans.distinct(), "orphans")

    search_key = [*HOUSEHOLD_KEY, "module", "age"]
    age = F.col("age").cast("bigint")
    match_criteria = (
        orphans.select(search_key)
        .distinct()
        .withColumn("sex", interviewed_sex())
        .withColumn(
            "member_age",
            F.explode(F.sequence(age - AGE_TOLERANCE, age + AGE_TOLERANCE)),
        )
    )
    member_attributes = members.select(
        *PERSON_KEY, "sex", known_age().cast("bigint").alias("member_age")
    )
    match_rank = F.struct(
        F.abs(F.col("member_age") - age).cast("int").alias("age_gap"),
        F.col("line_no").alias("proposed_line"),
    )
    candidates = member_attributes.dropna().join(
        match_criteria, [*HOUSEHOLD_KEY, "sex", "member_age"]
    )
    proposals = (
        find_unmatched_rows(candidates.distinct(), interviews)
        .groupBy(search_key)
        .agg(
            F.min(match_rank).alias("best"),
            F.count_distinct("line_no").alias("n_candidates"),
        )
    )
    return orphans.join(proposals, search_key).select(
        *RECORD_KEY, "age", "best.proposed_line", "best.age_gap", "n_candidates"
    )
