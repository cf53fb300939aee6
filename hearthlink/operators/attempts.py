"""The read log: one row per attempt to read a data file. The latest attempt sets its status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.status import ingest_status
from hearthlink.operators.manifest import module_rows
from hearthlink.relational import greatest_by
from hearthlink.settings import DATA_FORMATS, SAS, STATA

LOGGED_FILE = ["survey_key", "survey_id", "module_code"]
FILE_IN_FORMAT = [*LOGGED_FILE, "file_format"]
ATTEMPT_ORDER = ["logged_at", "attempt_id"]


def latest_attempts(log: DataFrame) -> DataFrame:
    """Return the latest attempt per file and format, with ``is_read`` set if it succeeded."""
    is_read = F.col("error_text").isNull().alias("is_read")
    attempts = log.select(*FILE_IN_FORMAT, *ATTEMPT_ORDER, is_read)
    return greatest_by(attempts, FILE_IN_FORMAT, ATTEMPT_ORDER)


def summarize_status_by_format(latest: DataFrame, min_modules: int) -> DataFrame:
    """Aggregate the latest attempts into read counts and an ingest status per survey and format."""
    n_files = F.count("*")
    n_read = F.count_if("is_read")
    return latest.groupBy("survey_key", "file_format").agg(
        n_files.alias("n_files"),
        n_read.alias("n_read"),
        (n_read >= min_modules).alias("linkable"),
        ingest_status(n_files, n_read, min_modules).alias("status"),
        F.max("logged_at").alias("last_logged_at"),
    )


def find_stata_failures(log: DataFrame) -> DataFrame:
    """Return the surveys with a file whose latest Stata attempt failed."""
    latest = latest_attempts(log.filter(F.col("file_format") == STATA.name))
    return latest.filter(~F.col("is_read")).select("survey_key").distinct()


def find_incomplete_surveys(
    manifest: DataFrame, log: DataFrame, min_modules: int
) -> DataFrame:
    """Return manifest surveys not fully read in any one format, or with too few files to link."""
    files = (
        module_rows(manifest)
        .select("survey_key", "survey_id", "module")
        .toDF(*LOGGED_FILE)
    )
    format_flags = {
        f"n_done_{fmt.name}": F.col("file_format") == fmt.name for fmt in DATA_FORMATS
    }
    completed_files = (
        latest_attempts(log)
        .filter("is_read")
        .groupBy(LOGGED_FILE)
        .agg(
            *(
                F.bool_or(is_format).alias(name)
                for name, is_format in format_flags.items()
            )
        )
    )
    return (
        files.distinct()
        .join(completed_files, LOGGED_FILE, "left")
        .groupBy("survey_key")
        .agg(
            F.count("*").alias("n_files"),
            *(F.count_if(name).alias(name) for name in format_flags),
        )
        .filter(
            (F.col("n_files") < min_modules)
            | (F.greatest(*format_flags) < F.col("n_files"))
        )
    )


def find_persistent_failures(log: DataFrame) -> DataFrame:
    """Summarize, per survey, the files whose latest attempt failed in every format tried."""
    attempts = log.select(*FILE_IN_FORMAT, *ATTEMPT_ORDER, "error_text").distinct()
    format_summary = attempts.groupBy(FILE_IN_FORMAT).agg(
        F.max(F.struct(*ATTEMPT_ORDER, "error_text")).alias("latest"),
        F.count("error_text").alias("n_failed"),
    )
    file_summary = format_summary.groupBy(LOGGED_FILE).agg(
        F.bool_and(F.col("latest.error_text").isNotNull()).alias("still_fails"),
        F.max("latest").alias("latest"),
        F.sum("n_failed").alias("n_failed"),
        F.bool_or(F.col("file_format") == SAS.name).alias("tried_sas"),
    )
    return (
        file_summary.filter("still_fails")
        .groupBy("survey_key")
        .agg(
            F.count("*").alias("n_failed_files"),
            F.array_join(F.sort_array(F.collect_set("module_code")), " ").alias(
                "modules"
            ),
            F.sum("n_failed").alias("n_failed_attempts"),
            F.max("latest")["error_text"].alias("last_error"),
            F.bool_or("tried_sas").alias("tried_sas"),
        )
    )


def new_attempts(file_status: DataFrame, log: DataFrame) -> DataFrame:
    """Build log rows from a materialized file status, with ids and timestamps following the log's.

    Failures are timestamped after successes, so a module with two files is complete only if both
    were read successfully.
    """
    last_id = F.coalesce(log.agg(F.max("attempt_id")).scalar(), F.lit(0))
    now = F.greatest(log.agg(F.max("logged_at")).scalar(), F.current_timestamp())
    is_failed = F.col("outcome") != "read"
    return file_status.select(
        (last_id + 1 + F.monotonically_increasing_id()).alias("attempt_id"),
        "survey_key",
        "survey_id",
        F.col("module").alias("module_code"),
        "file_format",
        "archive_name",
        "n_rows",
        F.when(is_failed, F.concat_ws(": ", "outcome", "cause")).alias("error_text"),
        F.timestamp_add("MICROSECOND", is_failed.cast("int"), now).alias("logged_at"),
    )
