"""Jobs that process the office's submission and the survey citations in its notes."""

from pyspark.sql import DataFrame, SparkSession

from hearthlink.operators.citations import (
    CITATION_KEY,
    find_frequent_sources,
    fuzzy_match_countries,
)
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, Settings
from hearthlink.sources.sheets import read_sheet
from hearthlink.sources.tables import SCHEMAS
from hearthlink.storage.csv_files import write_csv
from hearthlink.storage.scratch import new_scratch_dir


def held_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the countries and periods cited in the submission, with country codes where known."""
    return Inputs(spark, data_dir, settings).held


def extract_citations_lenient(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each note's citation, allowing multi-word country names and irregular whitespace."""
    return Inputs(spark, data_dir, settings).lenient_citations.select(
        "row_no", *CITATION_KEY, "iso3"
    )


def suggest_country_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest aliases by fuzzy matching cited names without a code to the closest official name."""
    inputs = Inputs(spark, data_dir, settings)
    return fuzzy_match_countries(inputs.held, inputs.table("country_dim"))


def frequent_note_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts for sources, survey or otherwise, cited in at least 0.2% of notes."""
    return find_frequent_sources(Inputs(spark, data_dir).table("submissions"))


def exchange_submission_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the submission to ``submission`` as CSV and read it back as its recipient would."""
    path = f"{out_dir or new_scratch_dir(spark, 'exchange')}/submission"
    write_csv(Inputs(spark, data_dir).table("submissions"), path)
    return read_sheet(spark, path, SCHEMAS["submissions"])
