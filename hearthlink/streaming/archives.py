"""Streaming version of the Stata pass: ingest archives as they land and relink their surveys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.operators import reading
from hearthlink.operators.manifest import filter_by_surveys
from hearthlink.plans.passes import IngestFolder
from hearthlink.settings import DEFAULTS, STATA, Settings
from hearthlink.storage.csv_files import write_csv
from hearthlink.streaming.inbox import process_available, read_inbox


def ingest_new_archives(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the archives that have landed since the last call and return all linked persons.

    ``files`` lists the required files. The latest version of each wins regardless of batch order,
    and versions older than the stored one are never opened. Only surveys whose files changed are
    relinked. The status of every file so far is written to ``reports``.
    """
    ingest_folder = IngestFolder(spark, out_dir, settings)

    def ingest_batch(archives_df: DataFrame, _: int) -> None:
        file_names_df = archives_df.select(
            F.upper("archive_name").alias("file_name")
        ).distinct()
        affected_df = filter_by_surveys(
            files, files.join(file_names_df, "file_name", "left_semi")
        )
        status_df = ingest_folder.modules.read(
            affected_df, archives_df, STATA, reading.stored_copy_is_newer()
        )
        run_concurrently(
            spark,
            lambda: ingest_folder.store_persons(status_df),
            lambda: ingest_folder.merge_dictionaries(status_df),
        )

    process_available(
        read_inbox(spark, inbox, "landed_archives"),
        f"{out_dir}/state/archives",
        ingest_batch,
    )
    status_df = ingest_folder.modules.status(files, STATA)
    write_csv(reading.build_status_report(status_df), f"{out_dir}/reports/stata_files")
    write_csv(
        reading.build_cast_loss_report(status_df), f"{out_dir}/reports/lost_values"
    )
    return ingest_folder.persons.read().drop("source_format")
