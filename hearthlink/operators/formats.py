"""Record-level comparison of the Stata and SAS copies of a file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.text import lookup
from hearthlink.operators.archives import fetch, join_to_requests, get_latest_copies
from hearthlink.settings import DATA_FORMATS, STATA, Variable
from hearthlink.sources.archives import decode_data_files
from hearthlink.sources.decoding import WideLayout, select_file_rows, select_record_rows
from hearthlink.storage.scratch import materialize


def compare_formats(archives: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Count total and unmatched records per format for each file readable in both formats."""
    decoded = _decode_pairs(archives, variables)
    is_stata = F.col("file_format") == STATA.name
    row_counts = (
        select_file_rows(decoded)
        .groupBy("stem")
        .agg(
            F.max(F.when(is_stata, F.col("n_rows"))).alias("n_stata"),
            F.max(F.when(~is_stata, F.col("n_rows"))).alias("n_sas"),
        )
        .dropna()
    )
    normalized_values = [
        F.nullif(F.rtrim(v.name), F.lit("")) if v.dtype == "string" else F.col(v.name)
        for v in variables
    ]
    match_counts = (
        select_record_rows(decoded)
        .groupBy("stem", *normalized_values)
        .agg(F.least(F.count_if(is_stata), F.count_if(~is_stata)).alias("n_twins"))
        .groupBy("stem")
        .agg(F.sum("n_twins").alias("n_twins"))
    )
    n_matched = F.coalesce("n_twins", F.lit(0))
    return row_counts.join(match_counts, "stem", "left").select(
        *row_counts.columns,
        (F.col("n_stata") - n_matched).alias("n_only_stata"),
        (F.col("n_sas") - n_matched).alias("n_only_sas"),
    )


def _decode_pairs(archives: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Decode the files whose archives landed in both formats, preserving raw numeric values."""
    archive_name = F.col("archive_name")
    suffix_length = len(STATA.archive_ending)
    stem = F.left(archive_name, F.length(archive_name) - suffix_length)
    archive_suffix = F.right(archive_name, F.lit(suffix_length))
    file_format = lookup(
        archive_suffix, {f.archive_ending: f.name for f in DATA_FORMATS}
    )
    file_suffix = lookup(
        archive_suffix, {f.archive_ending: f.file_ending for f in DATA_FORMATS}
    )

    latest = get_latest_copies(archives).select(
        "archive_id", stem.alias("stem"), file_format.alias("file_format")
    )
    paired = (
        latest.dropna()
        .groupBy("stem")
        .count()
        .filter(F.col("count") == len(DATA_FORMATS))
    )
    requests = materialize(latest.dropna().join(paired, "stem", "left_semi"), "wishes")
    fetched = fetch(requests, archives).withColumns(
        {"file_format": file_format, "data_file": F.concat(stem, file_suffix)}
    )
    raw_variables = [
        Variable(v.name, "string" if v.dtype == "string" else "double")
        for v in variables
    ]
    decoded = decode_data_files(
        fetched.drop("archive_name"), WideLayout(raw_variables, "codes")
    )
    return materialize(join_to_requests(decoded, requests), "decoded")
