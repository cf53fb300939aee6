"""Data quality jobs for the person keys that the linked tables depend on."""

from pyspark.sql import DataFrame, SparkSession

from hearthlink.estimates.profiles import estimate_survey_sizes
from hearthlink.estimates.record_matching import (
    match_unlinked_records,
    unlinked_interviews,
)
from hearthlink.operators import key_checks
from hearthlink.operators.kinship import resolve_mother_chains
from hearthlink.operators.matching import propose_member_matches
from hearthlink.plans.inputs import Inputs
from hearthlink.storage.csv_files import write_csv
from hearthlink.storage.scratch import new_scratch_dir


def linkage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons by survey and by the combination of modules they appear in."""
    return key_checks.count_module_combinations(Inputs(spark, data_dir).persons)


def approx_survey_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cluster, household and person counts per survey and overall to size a linkage."""
    return estimate_survey_sizes(Inputs(spark, data_dir).persons)


def duplicate_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys duplicated within a module and the number of linked rows each produces."""
    return key_checks.repeated_keys(Inputs(spark, data_dir).persons)


def orphan_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interviews with no household member and the key level at which the match fails."""
    inputs = Inputs(spark, data_dir)
    return key_checks.orphans(inputs.interviews, inputs.members)


def match_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the best member by sex and age for interviews with a wrong or missing line number."""
    inputs = Inputs(spark, data_dir)
    return propose_member_matches(inputs.interviews, inputs.members)


def probabilistic_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link interviews with invalid keys one-to-one to unmatched members using learned weights.

    Interviews that remain unmatched are written to ``reports/unlinked_interviews``.
    """
    inputs = Inputs(spark, data_dir)
    links = match_unlinked_records(inputs.interviews, inputs.members)
    report_path = (
        f"{out_dir or new_scratch_dir(spark, 'linkage')}/reports/unlinked_interviews"
    )
    write_csv(
        unlinked_interviews(inputs.interviews, inputs.members, links), report_path
    )
    return links


def repair_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose case ID supplies a missing key value or conflicts with an existing one."""
    return key_checks.find_case_id_discrepancies(Inputs(spark, data_dir).persons)


def cross_module_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons whose sex, age or schooling differs between household roster and interview."""
    inputs = Inputs(spark, data_dir)
    return key_checks.find_attribute_conflicts(inputs.interviews, inputs.members)


def interview_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of eligible household members interviewed, per survey and module."""
    return key_checks.compute_response_rates(Inputs(spark, data_dir).persons)


def mother_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each member's generation from mother line numbers and flag cycles and broken links."""
    return resolve_mother_chains(Inputs(spark, data_dir).members)
