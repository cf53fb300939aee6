"""Jobs that process landed archives without decoding their data files."""

from pyspark.sql import DataFrame, SparkSession

from hearthlink.operators import archives
from hearthlink.operators.unpack import SurveyTree
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, STATA, Settings
from hearthlink.storage.csv_files import publish_csv, write_csv
from hearthlink.storage.scratch import new_scratch_dir


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive members with their size, digest, role and format.

    A corrupt archive produces a single flagged row.
    """
    return archives.classified_members(
        Inputs(spark, data_dir).archives, digests=True
    ).select(
        "archive_id",
        "archive_name",
        "intact",
        "member_path",
        "n_bytes",
        "sha256",
        "file_role",
        "data_format",
    )


def lookup_file_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up each data file's survey, module, country and period (null for unlisted files)."""
    inputs = Inputs(spark, data_dir, settings)
    members = archives.classified_members(inputs.archives)
    survey_cols = ["survey_key", "survey_id", "module", "iso3", "period_label"]
    data_files = archives.identify_data_files(members, inputs.needed_files)
    return data_files.select("archive_id", "member_path", "listed", *survey_cols)


def pending_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the list of pending archives to ``download_list`` without downloading them."""
    inputs = Inputs(spark, data_dir, settings)
    missing = archives.find_missing_downloads(inputs.manifest, inputs.archives)
    return publish_csv(
        missing, f"{out_dir or new_scratch_dir(spark, 'downloads')}/download_list"
    )


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of archives that landed more than once, marking duplicates and changes."""
    return archives.build_copy_history(Inputs(spark, data_dir).archives)


def unpack_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Unpack the manifest's archives into ``stata_files`` and list the extracted files.

    Each survey directory holds the original archives, plus separate documentation and microdata
    directories per module. Corrupt archives and members named ``.`` or ``..`` are reported in
    ``reports/not_unpacked``. Names that exceed file system limits are shortened and listed in
    ``reports/shortened_names``. Reruns skip files that are already extracted and move files from
    outdated archives to ``superseded``.
    """
    inputs = Inputs(spark, data_dir, settings)
    out_dir = out_dir or new_scratch_dir(spark, "unpack")
    tree = SurveyTree(spark, out_dir, STATA)
    write_csv(
        tree.unpack(inputs.needed_files, inputs.archives),
        f"{out_dir}/reports/not_unpacked",
    )
    write_csv(tree.shortened_names(), f"{out_dir}/reports/shortened_names")
    return tree.listing()
