"""Link decoded records into persons and compute each survey's ingestion state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlink.functions.bits import fingerprint
from hearthlink.functions.status import ingest_status
from hearthlink.operators.linkage import join_modules, resolve_column_names
from hearthlink.operators.reading import was_read
from hearthlink.relational import lookup_join
from hearthlink.settings import KEY_PARTS, PERSON_KEY, SAS, STATA, Settings

LINK_KEY = ["survey_key", *PERSON_KEY]

STATE_SCHEMA = """
    survey_key string, n_files bigint, n_read bigint, n_records bigint, source_format string,
    status string, n_persons bigint, files bigint, copies bigint, rule bigint"""


def build_linked_schema(settings: Settings, *format_columns: str) -> StructType:
    """Build the schema of linked persons, with labelled variables typed as strings."""
    names = resolve_column_names(
        {m.code: [v.name for v in m.payload] for m in settings.modules}
    )
    fields = [
        "survey_key string",
        "survey_id string",
        *(f"{part} bigint" for part in KEY_PARTS),
    ]
    fields += [
        f"`{names[module.code][variable.name]}` {'string' if variable.labelled else variable.dtype}"
        for module in settings.modules
        for variable in module.payload
    ]
    fields += [f"{name} string" for name in format_columns]
    return StructType.fromDDL(", ".join(fields))


def compute_survey_states(file_status: DataFrame, min_modules: int) -> DataFrame:
    """Compute each survey's read counts, source format and ``status``.

    ``source_format`` is null if the survey can't be linked. A survey with no landed archives is
    ``pending``. For a linkable survey, ``n_persons`` is null until its output rows are counted.
    ``files`` and ``copies`` are digests of the survey's files and of the archive copies attempted.
    """
    n_files = F.count("*")
    n_read = F.count_if(was_read())
    nothing_landed = F.count("archive_id") == 0
    survey_status = F.when(nothing_landed, "pending").otherwise(
        ingest_status(n_files, n_read, min_modules)
    )
    return file_status.groupBy("survey_key").agg(
        n_files.alias("n_files"),
        n_read.alias("n_read"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_records"),
        F.when(n_read >= min_modules, F.max("file_format")).alias("source_format"),
        survey_status.alias("status"),
        F.when(n_read < min_modules, 0).cast("bigint").alias("n_persons"),
        files_digest().alias("files"),
        copies_digest().alias("copies"),
    )


def files_digest(*extra_columns: str) -> Column:
    """Return an aggregate hash of each file's name, survey, module and any ``extra_columns``."""
    return F.bit_xor(fingerprint("file_name", "survey_id", "module", *extra_columns))


def copies_digest() -> Column:
    """Return a ``files_digest`` of status rows that also covers each file's format and archive."""
    return files_digest("file_format", "archive_id")


def apply_sas_fallback(
    stata_status: DataFrame, sas_status: DataFrame, min_modules: int
) -> DataFrame:
    """Return SAS status rows for surveys linkable from SAS, and Stata status rows for the rest."""
    linkable = (
        compute_survey_states(sas_status, min_modules)
        .dropna(subset="source_format")
        .select("survey_key")
    )
    remaining_stata = lookup_join(stata_status, linkable, ["survey_key"], "left_anti")
    return remaining_stata.unionByName(
        lookup_join(sas_status, linkable, ["survey_key"], "left_semi")
    )


def link_records(records: DataFrame, settings: Settings) -> DataFrame:
    """Link decoded records, adding ``<module>_format`` columns coalesced into ``source_format``."""
    module_tables = {
        module.code: records.filter(F.col("module") == module.code).select(
            "survey_key",
            "survey_id",
            *(F.col(module.names[part]).alias(part) for part in KEY_PARTS),
            *(variable.name for variable in module.payload),
            F.col("file_format").alias(f"{module.code}_format"),
        )
        for module in settings.modules
    }
    source_format = F.coalesce(*(f"{code}_format" for code in module_tables))
    return join_modules(module_tables, LINK_KEY).withColumn(
        "source_format", source_format
    )


def summarize_run_actions(
    files: DataFrame, states: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Report the run's action per survey, given the states and ``n_rows`` of processed surveys."""
    is_skipped = F.col("n_read").isNull()
    action = F.when(is_skipped, "skipped").when(
        F.col("source_format").isNull(), "not_linked"
    )
    return (
        files.select("survey_key")
        .distinct()
        .join(states, "survey_key", "left")
        .join(row_counts, "survey_key", "left")
        .select(
            "survey_key",
            action.otherwise("linked").alias("run_action"),
            "n_read",
            F.when(~is_skipped, F.coalesce("n_rows", F.lit(0))).alias("n_persons"),
        )
    )


def unread_files(file_status: DataFrame) -> DataFrame:
    """Return files whose outcome isn't ``read`` in at least one format, with both outcomes."""
    outcomes = [
        F.max(F.when(F.col("file_format") == f.name, F.col("outcome"))).alias(
            f"{f.name}_outcome"
        )
        for f in (STATA, SAS)
    ]
    return (
        file_status.groupBy("survey_key", "file_name", "module")
        .agg(
            *outcomes,
            F.bool_and(was_read()).alias("always"),
            F.bool_or(was_read()).alias("ever"),
        )
        .filter(~F.col("always"))
        .withColumn("unread_in_both", ~F.col("ever"))
        .drop("always", "ever")
    )


def unread_surveys(file_status: DataFrame) -> DataFrame:
    """Return surveys that weren't fully read in either format, with their unread file counts."""
    return (
        unread_files(file_status)
        .groupBy("survey_key")
        .agg(
            F.count_if(F.col("stata_outcome") != "read").alias("n_unread_stata"),
            F.count_if(F.col("sas_outcome") != "read").alias("n_unread_sas"),
            F.count_if("unread_in_both").alias("n_unread_in_both"),
        )
        .filter(F.col("n_unread_sas") > 0)
    )
