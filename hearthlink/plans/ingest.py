"""Jobs that build linked person records from the manifest and the landed archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.operators import attempts, reading
from hearthlink.operators.catalog import CATALOG_SCHEMA
from hearthlink.operators.ingest import (
    copies_digest,
    summarize_run_actions,
    compute_survey_states,
    unread_files,
)
from hearthlink.operators.manifest import (
    get_gap_files,
    needed_files,
    filter_by_surveys,
    with_storage_keys,
)
from hearthlink.operators.person_tables import (
    PERSON_VARIABLES,
    build_codebook_table,
    build_person_table,
)
from hearthlink.operators.reconcile import (
    SHEET_SCHEMA,
    review_sheet,
    find_sheet_gaps,
    split_review_sheet,
)
from hearthlink.plans.catalog import SNAPSHOT_FOLDER
from hearthlink.plans.inputs import Inputs
from hearthlink.plans.passes import IngestFolder
from hearthlink.plans.reconciliation import REVIEWED_SHEET, reconciliation_report
from hearthlink.settings import DEFAULTS, MODULES, STATA, Settings
from hearthlink.sources.sheets import read_sheet
from hearthlink.sources.tables import get_table_path
from hearthlink.storage import paths
from hearthlink.storage.csv_files import publish_csv, read_csv, write_csv
from hearthlink.storage.scratch import materialize, new_scratch_dir


def run(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the pipeline: generate the review sheet, or ingest the gaps remaining after review.

    If ``out_dir`` has no ``reviewed_sheet``, writes and returns the sheet to review.
    Otherwise, ingests every period that has no cited label in the sheet, reading Stata with a
    fallback to SAS, and returns the state of each survey.
    """
    reviewed_path = f"{out_dir}/{REVIEWED_SHEET}"
    if not paths.exists(spark, reviewed_path):
        return reconciliation_report(spark, data_dir, out_dir, settings)

    gaps = find_sheet_gaps(
        read_sheet(spark, reviewed_path, SHEET_SCHEMA, keep_empty=["held_label"])
    )
    snapshot = read_csv(spark, f"{out_dir}/{SNAPSHOT_FOLDER}", CATALOG_SCHEMA)
    files = with_storage_keys(
        get_gap_files(snapshot, gaps).distinct(), settings.modules
    )
    manifest = publish_csv(files, f"{out_dir}/manifest")

    folder = IngestFolder(spark, out_dir, settings)
    required_files = folder.run_passes(
        manifest, Inputs(spark, data_dir).archives, fall_back=True
    )
    return folder.summary(required_files)


def close_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Execute both phases of ``run``, using the stored overrides instead of a manual review."""
    out_dir = out_dir or new_scratch_dir(spark, "ingest")
    reviewed_path = f"{out_dir}/{REVIEWED_SHEET}"
    draft_path = f"{out_dir}/state/draft_sheet"
    if not paths.exists(spark, reviewed_path):
        cited, published = split_review_sheet(run(spark, data_dir, out_dir, settings))
        overrides = Inputs(spark, data_dir, settings).overrides
        # The sheet's existence triggers ingestion, so stage it and rename it once fully written.
        write_csv(review_sheet(cited, published, overrides), draft_path)
        paths.rename(spark, draft_path, reviewed_path)
    return run(spark, data_dir, out_dir, settings)


def ingest_primary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the Stata pass and return linked persons for surveys with enough readable modules.

    Writes ``persons``, the ``dictionary`` and a ``retry_manifest``. Reruns skip complete surveys.
    """
    inputs = Inputs(spark, data_dir, settings)
    folder = IngestFolder(spark, out_dir or new_scratch_dir(spark, "ingest"), settings)
    folder.run_passes(
        materialize(inputs.manifest, "manifest"), inputs.archives, fall_back=False
    )
    return folder.persons.read().drop("source_format")


def ingest_with_fallback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the Stata pass, then retry failed surveys from SAS. Each survey uses a single format.

    Surveys that still have unread files are listed in ``reports/unread_surveys``.
    """
    inputs = Inputs(spark, data_dir, settings)
    folder = IngestFolder(spark, out_dir or new_scratch_dir(spark, "ingest"), settings)
    folder.run_passes(
        materialize(inputs.manifest, "manifest"), inputs.archives, fall_back=True
    )
    return folder.persons.read()


def ingest_best_format(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest with a per-file fallback to SAS, so that readable Stata modules keep their labels.

    Files that can't be read in either format are listed in ``reports/unread_files``.
    """
    inputs = Inputs(spark, data_dir, settings)
    format_cols = [f"{module.code}_format" for module in settings.modules]
    folder = IngestFolder(
        spark, out_dir or new_scratch_dir(spark, "ingest"), settings, format_cols
    )
    status = folder.modules.read_best_format(inputs.needed_files, inputs.archives)
    folder.publish(
        status, status, {"reports/unread_files": _find_unread_in_both_formats(status)}
    )
    return folder.persons.read()


def ingest_person_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the person tables and codebooks from the required archives and return all persons.

    Each file is read from Stata, falling back to SAS. ``<out_dir>/tables`` can then be used as the
    input directory for the estimates and quality checks. ``reports`` lists files that can't be read
    in either format or have no survey ID, and counts values that can't be cast to the column type.
    Reruns decode only newer file versions and leave the tables unchanged if there are none.
    """
    inputs, out_dir = Inputs(spark, data_dir, settings), out_dir or new_scratch_dir(
        spark, "ingest"
    )
    store = reading.ModuleStore(spark, f"{out_dir}/state/module_rows", PERSON_VARIABLES)
    status = store.read_best_format(inputs.needed_files, inputs.archives)
    valid_files = status.filter(reading.was_read()).dropna(subset="survey_id")
    records, (version,) = (
        store.records(valid_files),
        valid_files.agg(copies_digest()).first(),
    )
    tables = {module.table: build_person_table(records, module) for module in MODULES}
    tables["codebooks"] = build_codebook_table(valid_files)
    orphan_files = status.filter(F.col("survey_id").isNull()).select(
        "survey_key", "file_name", "module"
    )
    reports = {
        "unread_files": _find_unread_in_both_formats(status),
        "files_without_survey": orphan_files.distinct(),
        "lost_values": reading.build_cast_loss_report(valid_files),
    }

    def write_table(name: str) -> None:
        path = get_table_path(f"{out_dir}/tables", name)
        write = partial(tables[name].write.parquet, path, "overwrite")
        paths.write_once(spark, path, write, f"_{version}")

    run_concurrently(
        spark,
        *(partial(write_table, name) for name in tables),
        *(
            partial(write_csv, df, f"{out_dir}/reports/{name}")
            for name, df in reports.items()
        ),
    )
    persons = Inputs(spark, f"{out_dir}/tables").persons
    leading_cols = ["survey_id", "module", "case_id"]
    return persons.select(*leading_cols, *persons.drop(*leading_cols).columns)


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resume the Stata pass for surveys that the read log shows as incomplete.

    New attempts are appended to a copy of the log in ``read_log`` only after the output is fully
    written. Returns the action this run took for each survey.
    """
    inputs = Inputs(spark, data_dir, settings)
    folder = IngestFolder(spark, out_dir or new_scratch_dir(spark, "ingest"), settings)
    log_path = f"{folder.path}/read_log"
    log, manifest = run_concurrently(
        spark,
        lambda: _get_or_create_log_copy(inputs.table("read_log"), log_path),
        lambda: materialize(inputs.manifest, "manifest"),
    )
    files = needed_files(manifest)
    pending = filter_by_surveys(
        files, attempts.find_incomplete_surveys(manifest, log, settings.min_modules)
    )
    status = folder.modules.read(pending, inputs.archives, STATA)
    folder.publish(status, status, {})
    attempts.new_attempts(status, log).write.parquet(paths.new_part_path(log_path))

    states = compute_survey_states(status, settings.min_modules)
    row_counts = folder.persons.sizes(
        states.filter(F.col("n_read") >= settings.min_modules)
    )
    return summarize_run_actions(files, states, row_counts)


def _find_unread_in_both_formats(status: DataFrame) -> DataFrame:
    return unread_files(status).filter("unread_in_both").drop("unread_in_both")


def _get_or_create_log_copy(log: DataFrame, path: str) -> DataFrame:
    """Return the stored copy of the log, creating it on the first run."""
    spark = log.sparkSession
    paths.write_once(
        spark, path, lambda: log.write.parquet(f"{path}/part=earlier", "overwrite")
    )
    return spark.read.schema(log.schema).parquet(path).select(log.columns)
