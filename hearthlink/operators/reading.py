"""Read required data files from landed archives."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.functions import names
from hearthlink.functions.text import lookup
from hearthlink.operators.archives import (
    read_archive_bytes,
    fetch,
    join_to_requests,
    resolve_archive_requests,
)
from hearthlink.operators.decoded_store import DecodedStore
from hearthlink.operators.manifest import FILE_OWNER_KEY, REQUIRED_FILE_COLUMNS
from hearthlink.relational import lookup_join, union_all
from hearthlink.settings import KEY_PARTS, SAS, STATA, DataFormat, Module, Variable
from hearthlink.sources.archives import decode_data_files
from hearthlink.sources.decoding import (
    FILE_FIELDS,
    WideLayout,
    RecordMode,
    decode_loose_files,
    select_file_rows,
    lost_values,
    select_record_rows,
)
from hearthlink.storage.file_tree import list_files, repartition_by_size
from hearthlink.storage.scratch import materialize

PROVENANCE_COLUMNS = ["archive_id", *FILE_OWNER_KEY, "file_format"]


@dataclass(frozen=True)
class ReadResult:
    """The result of reading a set of required files.

    ``status`` has one row per file and format attempted, with the fields from ``select_file_rows``
    or the outcome ``not_landed``. ``records`` holds the records of the files read successfully.
    """

    status: DataFrame
    records: DataFrame


def was_read() -> Column:
    """Return a predicate matching the status rows of successfully read files."""
    return F.col("outcome") == "read"


def stored_copy_is_newer() -> Column:
    """Return a predicate that is true when the stored copy is newer than the incoming one.

    Pass it to ``ModuleStore.read`` when ``archives`` contains only the latest batch.
    """
    return F.col("stored") > F.struct("landed_at", "archive_id")


class ModuleStore:
    """Persists the most recently decoded version of each required file between runs."""

    def __init__(self, spark: SparkSession, path: str, layout: WideLayout):
        self._store = DecodedStore(spark, path, layout)

    def read(
        self,
        files: DataFrame,
        archives: DataFrame,
        file_format: DataFormat,
        keep_stored: Column | None = None,
    ) -> DataFrame:
        """Decode files whose latest version isn't stored, and return the status of all files.

        Files matching ``keep_stored`` are left unchanged, regardless of what has landed.
        """
        version = F.struct("landed_at", "archive_id")
        stored = self._store.index.read().select(
            "archive_name", version.alias("stored")
        )
        required = _with_archive_name(files, file_format)
        requests = resolve_archive_requests(
            required.join(stored, "archive_name", "left"), archives
        )
        pending = requests.dropna(subset="archive_id").filter(
            ~F.col("stored").eqNullSafe(version)
        )
        if keep_stored is not None:
            pending = pending.filter(~keep_stored.eqNullSafe(True))
        self._store.add(pending, archives, partial(_with_data_file_name, file_format))
        return materialize(self.status(requests, file_format), "file_status")

    def read_best_format(self, files: DataFrame, archives: DataFrame) -> DataFrame:
        """Read files as Stata, fall back to SAS for failures, and return each attempt's status."""
        stata_status = self.read(files, archives, STATA)
        failed = stata_status.filter(~was_read()).select(REQUIRED_FILE_COLUMNS)
        return stata_status.unionByName(self.read(failed, archives, SAS))

    def status(self, files: DataFrame, file_format: DataFormat) -> DataFrame:
        """Return the stored status of each file. See ``ReadResult.status``."""
        requests = _with_archive_name(files.select(REQUIRED_FILE_COLUMNS), file_format)
        status = requests.join(
            self._store.files().drop("member_path"), "archive_name", "left"
        )
        return status.fillna({"outcome": "not_landed"})

    def records(self, status: DataFrame) -> DataFrame:
        """Return the stored records for the files in ``status``. See ``ReadResult.records``."""
        requests = status.filter(was_read()).select(
            *PROVENANCE_COLUMNS, "landed_at", "part"
        )
        return self._store.records(materialize(requests, "wishes"))


def read_files(
    files: DataFrame,
    archives: DataFrame,
    file_format: DataFormat,
    variables: Sequence[Variable],
    record_mode: RecordMode,
) -> ReadResult:
    """Read each required file from the latest copy of its archive, without persisting state."""
    requests = resolve_archive_requests(
        _with_archive_name(files.select(REQUIRED_FILE_COLUMNS), file_format), archives
    )
    fetched = _with_data_file_name(file_format, fetch(requests, archives)).drop(
        "archive_name"
    )
    decoded = decode_data_files(fetched, WideLayout(variables, record_mode))
    decoded = materialize(
        join_to_requests(decoded, requests.select("file_name", *PROVENANCE_COLUMNS)),
        "decoded",
    )
    status = requests.join(
        select_file_rows(decoded).select("file_name", *FILE_FIELDS), "file_name", "left"
    )
    status = materialize(status.fillna({"outcome": "not_landed"}), "file_status")
    return ReadResult(status, select_record_rows(decoded))


def read_trees(
    files: DataFrame, roots: Mapping[str, str], variables: Sequence[Variable]
) -> ReadResult:
    """Read unarchived data files under the root directories, decoding answers to value labels.

    Each file is identified by its ``file_path``, prefixed with the name of its root, and is matched
    to a required file by name. Unmatched files get the outcome ``unlisted``.
    """
    spark = files.sparkSession
    path = F.col("file_path")
    data_files = union_all(
        list_files(spark, root).withColumn(
            "file_path", F.concat(F.lit(f"{name}/"), path)
        )
        for name, root in roots.items()
    )
    derived = {
        "file_format": names.data_format(path),
        "file_name": names.catalog_file_name(path),
    }
    data_files = (
        data_files.drop("modified_at").withColumns(derived).dropna(subset="file_format")
    )
    data_files = materialize(
        lookup_join(data_files, files, ["file_name"], "left"), "data-files"
    )
    listed = repartition_by_size(data_files.dropna(subset="module"))
    decoded = decode_loose_files(listed, WideLayout(variables, "labels"))
    decoded = materialize(decoded, "decoded")
    status_cols = {
        "outcome": F.lit("unlisted"),
        "cause": F.lit("the manifest lists no such file"),
    }
    unlisted = (
        data_files.filter(F.col("module").isNull())
        .select(path)
        .withColumns(status_cols)
    )
    return ReadResult(
        union_all([select_file_rows(decoded), unlisted]), select_record_rows(decoded)
    )


def read_all_files(
    archives: DataFrame, file_format: DataFormat, variables: Sequence[Variable]
) -> DataFrame:
    """Decode and materialize the raw codes of every file in a format, across all archives."""
    requests = every_file(read_archive_bytes(archives), file_format.name)
    return materialize(
        decode_data_files(requests, WideLayout(variables, "codes")), "decoded"
    )


def every_file(archives: DataFrame, file_format: str | None = None) -> DataFrame:
    """Build decode requests for all data files in each archive, optionally filtered by format."""
    filters = {"file_format": F.lit(file_format), "data_file": F.lit(None)}
    return archives.withColumns(
        {name: value.cast("string") for name, value in filters.items()}
    )


def _with_data_file_name(file_format: DataFormat, archives: DataFrame) -> DataFrame:
    data_file = names.expected_data_file_name(F.col("archive_name"), file_format)
    return archives.withColumns(
        {"file_format": F.lit(file_format.name), "data_file": data_file}
    )


def _with_archive_name(files: DataFrame, file_format: DataFormat) -> DataFrame:
    archive_name = names.archive_name(F.col("file_name"), file_format)
    return files.withColumns(
        {"file_format": F.lit(file_format.name), "archive_name": archive_name}
    )


def with_person_key(records: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Add the common person key columns from each row's module-specific variables."""
    return records.withColumns(
        {
            key_col: lookup(
                F.col("module"), {m.code: F.col(m.names[key_col]) for m in modules}
            )
            for key_col in KEY_PARTS
        }
    )


def build_status_report(status: DataFrame) -> DataFrame:
    """Report each file's outcome with its record count or failure cause."""
    cause = F.coalesce(
        "cause", F.when(F.col("archive_id").isNull(), "no archive of this name")
    )
    outcome_cols = ["archive_id", "outcome", "n_rows", cause.alias("cause")]
    return status.select("file_name", *FILE_OWNER_KEY, *outcome_cols)


def build_cast_loss_report(status: DataFrame) -> DataFrame:
    """Count values set to null because they don't fit the column type, per file and variable."""
    return lost_values(status, "file_name", "file_format", "archive_id")


def get_variable_descriptions(status: DataFrame) -> DataFrame:
    """Return the distinct variable names and descriptions, as spelled in each source file."""
    survey_cols = ["survey_id", "file_type", "iso3", "period_label"]
    variables = status.select(*survey_cols, F.inline("variables"))
    return variables.select(*survey_cols, "var_name", "var_label").distinct()


def get_value_labels(status: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Return the distinct codes and value labels that the files define for labelled variables."""
    labelled_names = [
        variable.name.lower() for variable in variables if variable.labelled
    ]
    return (
        status.select("survey_id", "module", F.inline("variables"))
        .filter(F.lower("var_name").isin(labelled_names))
        .select("survey_id", "module", "var_name", F.inline("value_labels"))
        .withColumnRenamed("label", "value_label")
        .distinct()
    )
