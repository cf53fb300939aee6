"""Jobs that use the read log to report completed, failed and pending ingest work."""

from pyspark.sql import DataFrame, SparkSession

from hearthlink.operators import attempts
from hearthlink.operators.manifest import filter_by_surveys, build_sas_manifest
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, Settings
from hearthlink.storage.csv_files import publish_csv
from hearthlink.storage.scratch import new_scratch_dir


def survey_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the modules read per survey and format, and report whether they can be linked."""
    latest = attempts.latest_attempts(Inputs(spark, data_dir).table("read_log"))
    return attempts.summarize_status_by_format(latest, settings.min_modules)


def pending_surveys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the surveys in the manifest that earlier runs haven't completed."""
    inputs = Inputs(spark, data_dir, settings)
    read_log = inputs.table("read_log")
    return attempts.find_incomplete_surveys(
        inputs.manifest, read_log, settings.min_modules
    )


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surveys with modules that failed in every attempted format, and their last error."""
    return attempts.find_persistent_failures(Inputs(spark, data_dir).table("read_log"))


def retry_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the SAS download list for surveys with Stata read failures to ``retry_manifest``."""
    inputs = Inputs(spark, data_dir, settings)
    failed = attempts.find_stata_failures(inputs.table("read_log"))
    downloads = build_sas_manifest(filter_by_surveys(inputs.manifest, failed))
    return publish_csv(
        downloads, f"{out_dir or new_scratch_dir(spark, 'retry')}/retry_manifest"
    )
