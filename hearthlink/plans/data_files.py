"""Jobs that decode the Stata and SAS files in the landed archives."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlink.concurrency import run_concurrently
from hearthlink.operators import reading
from hearthlink.operators.conversion import DATA_FILE_KEY, ConvertedFiles
from hearthlink.operators.formats import compare_formats
from hearthlink.operators.unpack import SurveyTree
from hearthlink.plans.inputs import Inputs
from hearthlink.relational import union_all
from hearthlink.settings import DEFAULTS, KEY_PARTS, SAS, STATA, Settings, Variable
from hearthlink.sources.decoding import (
    RecordMode,
    select_file_rows,
    lost_values,
    select_record_rows,
)
from hearthlink.sources.landing import land_archives, list_landed_archives
from hearthlink.storage.csv_files import publish_csv, write_csv
from hearthlink.storage.scratch import materialize, new_scratch_dir

# Default variables for previewing a survey: IDs, sex, ages, the reading test and one
# country-specific question.
PREVIEW_VARIABLES = (
    Variable("hhid", "string"),
    Variable("hv001", "bigint"),
    Variable("hv104", "int"),
    Variable("hv105", "int"),
    Variable("caseid", "string"),
    Variable("v012", "int"),
    Variable("v155", "int"),
    Variable("mv012", "int"),
    Variable("mv155", "int"),
    Variable("s901", "int"),
)


def scan_stata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variables: Sequence[Variable] = PREVIEW_VARIABLES,
) -> DataFrame:
    """Read the selected variables from every landed Stata file as raw codes.

    Archives are written to ``landing`` and read back from there. Unreadable files are listed in
    ``reports/unreadable``, and values that can't be cast to their target type are counted in
    ``reports/lost_values``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "scan")
    land_archives(Inputs(spark, data_dir).archives, f"{out_dir}/landing")
    archives = list_landed_archives(spark, f"{out_dir}/landing")
    return _report_and_get_records(
        reading.read_all_files(archives, STATA, variables), out_dir
    )


def scan_sas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variables: Sequence[Variable] = tuple(DEFAULTS.variables),
) -> DataFrame:
    """Read the selected variables from every landed SAS file.

    Writes the same reports as ``scan_stata``.
    """
    decoded = reading.read_all_files(Inputs(spark, data_dir).archives, SAS, variables)
    return _report_and_get_records(decoded, out_dir or new_scratch_dir(spark, "scan"))


def data_file_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check whether each required file has landed, can be extracted and is readable.

    ``reports/stata_files`` also includes the cause of each failure.
    """
    status = _read_stata_files(Inputs(spark, data_dir, settings), "none").status
    path = f"{out_dir or new_scratch_dir(spark, 'status')}/reports/stata_files"
    return publish_csv(reading.build_status_report(status), path).drop("cause")


def load_modules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all required Stata files with common keys, lineage columns and labelled values.

    Reads the variables in ``settings.modules``. Also writes ``variable_dictionary``, the
    status of each file to ``reports/stata_files``, and ``reports/lost_values``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "modules")
    result = _read_stata_files(Inputs(spark, data_dir, settings), "labels")
    run_concurrently(
        spark,
        lambda: write_csv(
            reading.build_status_report(result.status), f"{out_dir}/reports/stata_files"
        ),
        lambda: write_csv(
            reading.build_cast_loss_report(result.status),
            f"{out_dir}/reports/lost_values",
        ),
        lambda: write_csv(
            reading.get_variable_descriptions(result.status),
            f"{out_dir}/variable_dictionary",
        ),
    )
    return _select_module_records(result.records, settings)


def load_survey_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract the required files to ``stata_files`` and ``sas_files``, then load them.

    A module that has landed in both formats appears twice. See ``read_survey_trees``.
    """
    inputs = Inputs(spark, data_dir, settings)
    out_dir = out_dir or new_scratch_dir(spark, "tree")
    files = materialize(inputs.needed_files, "needed-files")
    trees = [SurveyTree(spark, out_dir, file_format) for file_format in (STATA, SAS)]
    failures = run_concurrently(
        spark, *(partial(tree.unpack, files, inputs.archives) for tree in trees)
    )
    write_csv(union_all(failures), f"{out_dir}/reports/not_unpacked")
    return read_survey_trees(
        files, {tree.name: tree.root for tree in trees}, out_dir, settings
    )


def read_survey_trees(
    files: DataFrame,
    roots: Mapping[str, str],
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the extracted data files under the named roots, in the ``load_modules`` record format.

    Depends only on the required ``files`` and the directory trees, however they were created.
    Unlisted and unreadable files are reported in ``reports/unread_files``. Also writes
    ``variable_dictionary`` and ``reports/lost_values``.
    """
    result = reading.read_trees(files, roots, settings.variables)
    unread = result.status.filter(~reading.was_read()).select(
        "file_path", "outcome", "cause"
    )
    run_concurrently(
        files.sparkSession,
        lambda: write_csv(unread, f"{out_dir}/reports/unread_files"),
        lambda: write_csv(
            lost_values(result.status, "file_path"), f"{out_dir}/reports/lost_values"
        ),
        lambda: write_csv(
            reading.get_variable_descriptions(result.status),
            f"{out_dir}/variable_dictionary",
        ),
    )
    return _select_module_records(result.records, settings, "file_path", "record_no")


def convert_data_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all variables of every current data file to ``converted`` and profile each one.

    ``ConvertedFiles`` can then read any subset of variables and their labels without the archives.
    Unreadable files are listed in ``reports/unreadable``. Reruns convert only new file versions.
    """
    out_dir = out_dir or new_scratch_dir(spark, "conversion")
    converted = ConvertedFiles(spark, f"{out_dir}/converted")
    converted.update(Inputs(spark, data_dir).archives)
    _report_unreadable(converted.files(), out_dir)
    return converted.profile()


def variable_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the required Stata files' variable names and labels to ``variable_dictionary``."""
    status = _read_stata_files(Inputs(spark, data_dir, settings), "none").status
    path = f"{out_dir or new_scratch_dir(spark, 'dictionary')}/variable_dictionary"
    return publish_csv(reading.get_variable_descriptions(status), path)


def value_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the required Stata files' response codes and value labels to ``value_dictionary``."""
    status = _read_stata_files(Inputs(spark, data_dir, settings), "none").status
    path = f"{out_dir or new_scratch_dir(spark, 'dictionary')}/value_dictionary"
    return publish_csv(reading.get_value_labels(status, settings.variables), path)


def format_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each file has the same records in Stata and SAS, as the fallback assumes."""
    return compare_formats(Inputs(spark, data_dir).archives, settings.variables)


def _read_stata_files(inputs: Inputs, record_mode: RecordMode) -> reading.ReadResult:
    variables = inputs.settings.variables
    return reading.read_files(
        inputs.needed_files, inputs.archives, STATA, variables, record_mode
    )


def _select_module_records(
    records: DataFrame, settings: Settings, *leading_cols: str
) -> DataFrame:
    payload_cols = dict.fromkeys(
        v.name for module in settings.modules for v in module.payload
    )
    keyed = reading.with_person_key(records, settings.modules)
    return keyed.select(
        *leading_cols, "survey_key", "survey_id", "module", *KEY_PARTS, *payload_cols
    )


def _report_unreadable(files: DataFrame, out_dir: str) -> None:
    failures = files.filter(~reading.was_read())
    report = failures.select(
        "archive_id", "archive_name", "member_path", "outcome", "cause"
    )
    write_csv(report, f"{out_dir}/reports/unreadable")


def _report_and_get_records(decoded: DataFrame, out_dir: str) -> DataFrame:
    files = select_file_rows(decoded)
    run_concurrently(
        decoded.sparkSession,
        lambda: _report_unreadable(files, out_dir),
        lambda: write_csv(
            lost_values(files, *DATA_FILE_KEY), f"{out_dir}/reports/lost_values"
        ),
    )
    return select_record_rows(decoded).drop("archive_name")
