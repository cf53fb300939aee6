"""Compute literacy rates directly from landed archives, without linking the modules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.estimates.rates import compute_rates_by
from hearthlink.functions.persons import in_module
from hearthlink.operators.modules import harmonize
from hearthlink.operators.reading import ModuleStore, was_read
from hearthlink.relational import any_of, union_all
from hearthlink.settings import INTERVIEW_MODULES, Variable
from hearthlink.sources.decoding import WideLayout

SCORING_TYPES = {"weight": "bigint", "claim": "int", "test": "int"}
SCORING_VARIABLES = WideLayout(
    [
        Variable(m.names[n], dtype)
        for m in INTERVIEW_MODULES
        for n, dtype in SCORING_TYPES.items()
    ],
    "codes",
)


def filter_interview_files(files: DataFrame) -> DataFrame:
    """Filter the required files to the interview modules, which contain the literacy questions."""
    return files.filter(any_of(map(in_module, INTERVIEW_MODULES)))


def compute_rates_from_archives(store: ModuleStore, status: DataFrame) -> DataFrame:
    """Compute the literacy rate and file count per ``survey_key`` and interview module.

    Includes every successfully read file, regardless of format.
    """
    records = store.records(status)
    interviews = union_all(
        harmonize(records.filter(in_module(module)), module, survey="survey_key")
        for module in INTERVIEW_MODULES
    )
    sample_key = ["survey_key", "module"]
    file_counts = (
        status.filter(was_read()).groupBy(sample_key).agg(F.count("*").alias("n_files"))
    )
    rates = (
        compute_rates_by(interviews, sample_key)
        .filter(F.col("n_scored") > 0)
        .drop("n_interviews")
    )
    return file_counts.join(rates, sample_key)
