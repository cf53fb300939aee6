"""Codebook jobs that maintain the data dictionary and decode and compare survey value labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.operators import labels, wordings
from hearthlink.operators.modules import RECORD_KEY
from hearthlink.plans.inputs import Inputs
from hearthlink.plans.persons import SECOND_QUARTER, load_batch_filters
from hearthlink.settings import QUESTIONS
from hearthlink.storage.dictionary import merge_entries
from hearthlink.storage.scratch import new_scratch_dir

ENTRY = ["survey_id", "file_type", "var_name", "var_label"]


def merge_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = SECOND_QUARTER,
) -> DataFrame:
    """Merge variable descriptions into ``codebook_dictionary`` and return the full dictionary.

    Batch 1 contains rows loaded before ``since`` and batch 2 the rest. Entries are deduplicated
    and keep the number of the batch that first inserted them.
    """
    path = f"{out_dir or new_scratch_dir(spark, 'dictionary')}/codebook_dictionary"
    codebooks = Inputs(spark, data_dir).table("codebooks")
    first_batch, second_batch = (
        codebooks.filter(batch_filter).select(*ENTRY, F.lit(batch_no).alias("batch_no"))
        for batch_no, batch_filter in enumerate(load_batch_filters(since), start=1)
    )
    merge_entries(first_batch, path, ENTRY)
    return merge_entries(second_batch, path, ENTRY)


def decode_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interview's answer codes with the value labels from its survey's codebook."""
    inputs = Inputs(spark, data_dir)
    answers = inputs.interviews.select(*RECORD_KEY, *QUESTIONS)
    answer_cols = [
        name for question in QUESTIONS for name in (question, f"{question}_label")
    ]
    labelled = labels.with_answer_labels(answers, inputs.table("codebooks"))
    return labelled.select(*RECORD_KEY, *answer_cols)


def response_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted answer frequencies, with labels, per survey and literacy question."""
    inputs = Inputs(spark, data_dir)
    return labels.compute_answer_frequencies(
        inputs.interviews, inputs.table("codebooks")
    )


def variable_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the literacy questions in each survey's codebook and how often they are answered."""
    inputs = Inputs(spark, data_dir)
    return labels.compute_question_availability(
        inputs.interviews, inputs.table("codebooks")
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answer codes whose labels differ across surveys, flagging the most common label."""
    return wordings.detect_label_drift(Inputs(spark, data_dir).table("codebooks"))


def harmonize_answer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label-to-category lookup table for pooling labelled output across surveys."""
    return wordings.build_answer_categories(Inputs(spark, data_dir).table("codebooks"))
