"""Jobs that link and store the person tables of surveys that are already extracted."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.functions.persons import has_complete_key
from hearthlink.operators.linkage import join_modules
from hearthlink.operators.modules import (
    LITERACY_RECORD_COLUMNS,
    RECORD_KEY,
    standardize_module_keys,
    latest_records,
    count_modules,
)
from hearthlink.operators.survey_lookups import make_survey_filter
from hearthlink.plans.inputs import Inputs
from hearthlink.relational import union_all
from hearthlink.settings import DEFAULTS, PERSON_KEY, Settings
from hearthlink.storage import paths
from hearthlink.storage.csv_files import write_csv
from hearthlink.storage.keyed_table import KeyedTable
from hearthlink.storage.scratch import materialize, new_scratch_dir
from hearthlink.storage.survey_folders import SurveyFolders

# Default cutoff for two-batch loads: rows loaded at or after this time form the incremental batch.
SECOND_QUARTER = datetime(2025, 4, 1, tzinfo=UTC)


def harmonize_modules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union all module tables using the common column names defined by ``settings.modules``."""
    return Inputs(spark, data_dir, settings).persons.select(LITERACY_RECORD_COLUMNS)


def link_surveys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each survey's modules on the person key and write ``persons``, partitioned by survey.

    Surveys with too few modules are listed in ``reports/unlinked_surveys``. A survey is marked
    finished only after its partition is fully written, and reruns skip finished surveys.
    """
    out_dir = out_dir or new_scratch_dir(spark, "linkage")
    tables = Inputs(spark, data_dir, settings).module_tables
    counts = count_modules(tables)
    finished = KeyedTable(
        spark, f"{out_dir}/state/linked", "survey_id string", ["survey_id"]
    )
    surveys = counts.join(
        finished.read().withColumn("finished", F.lit(True)), "survey_id", "left"
    )
    has_min_modules = F.col("n_modules") >= settings.min_modules
    needs_linking = has_min_modules & F.col("finished").isNull()
    surveys = materialize(surveys.withColumn("wanted", needs_linking), "surveys")
    unlinked = surveys.filter(~has_min_modules).select(counts.columns)
    persons, _ = run_concurrently(
        spark,
        lambda: write_linked_surveys(tables, surveys, out_dir, settings),
        lambda: write_csv(unlinked, f"{out_dir}/reports/unlinked_surveys"),
    )
    finished.merge(surveys.filter("wanted"))
    return persons


def relink_changed_surveys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    since: datetime = SECOND_QUARTER,
) -> DataFrame:
    """Link the rows loaded before ``since``, then overwrite only the surveys that have later rows.

    Returns each stored survey's row count before and after the update. The initial load runs once
    per output folder. Use ``relink_touched_surveys`` to run only the incremental update.
    """
    out_dir = out_dir or new_scratch_dir(spark, "linkage")
    tables = Inputs(spark, data_dir, settings).module_tables
    initial_counts_path = f"{out_dir}/state/first_load"
    is_initial = load_batch_filters(since)[0]

    def run_initial_load() -> None:
        initial = {code: table.filter(is_initial) for code, table in tables.items()}
        is_linkable = F.col("n_modules") >= settings.min_modules
        surveys = materialize(
            count_modules(initial).withColumn("wanted", is_linkable), "surveys"
        )
        persons = write_linked_surveys(initial, surveys, out_dir, settings)
        _count_survey_rows(persons, "n_before").write.parquet(
            initial_counts_path, mode="overwrite"
        )

    paths.write_once(spark, initial_counts_path, run_initial_load)
    persons, affected_surveys = relink_touched_surveys(tables, out_dir, since, settings)
    return (
        _count_survey_rows(persons, "n_after")
        .join(spark.read.parquet(initial_counts_path), "survey_id", "left")
        .join(affected_surveys.withColumn("touched", F.lit(True)), "survey_id", "left")
        .fillna({"touched": False, "n_before": 0})
        .select("survey_id", "touched", "n_before", "n_after")
    )


def relink_touched_surveys(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    since: datetime,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Fully relink each survey that has a row loaded at or after ``since``.

    A survey is skipped if no such rows have arrived since it was last relinked. Returns the full
    ``persons`` table and the affected surveys.
    """
    load_times = union_all(
        table.select("survey_id", "loaded_at") for table in tables.values()
    )
    load_stats = F.struct(
        F.count("*").alias("n_rows"), F.max("loaded_at").alias("until")
    )
    incremental_stats = (
        load_times.filter(load_batch_filters(since)[1])
        .groupBy("survey_id")
        .agg(load_stats.alias("arrived"))
    )
    state_path = f"{out_dir}/state/relinked"
    state = KeyedTable(
        load_times.sparkSession, state_path, incremental_stats.schema, ["survey_id"]
    )
    is_affected = F.col("arrived").isNotNull() & (
        F.col("n_modules") >= settings.min_modules
    )
    surveys = (
        count_modules(tables)
        .join(incremental_stats, "survey_id", "left")
        .join(state.read().toDF("survey_id", "applied"), "survey_id", "left")
        .withColumn(
            "wanted", is_affected & ~F.col("arrived").eqNullSafe(F.col("applied"))
        )
    )
    surveys = materialize(surveys, "surveys")
    persons = write_linked_surveys(tables, surveys, out_dir, settings)
    state.merge(surveys.filter("wanted"))
    return persons, surveys.filter(is_affected).select("survey_id")


def upsert_person_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = SECOND_QUARTER,
) -> DataFrame:
    """Upsert the latest record for each person and module into ``person_records``.

    Rows loaded before ``since`` are merged first, then the rest. Rows with an incomplete key
    are written to ``quarantine/person_rows``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "records")
    records = Inputs(spark, data_dir).persons.select(
        *LITERACY_RECORD_COLUMNS, "loaded_at"
    )
    path = f"{out_dir}/person_records"
    table = KeyedTable(spark, path, records.schema, RECORD_KEY, latest_records)
    write_csv(records.filter(~has_complete_key()), f"{out_dir}/quarantine/person_rows")
    for batch_filter in load_batch_filters(since):
        table.merge(records.filter(batch_filter & has_complete_key()))
    return table.read()


def load_batch_filters(since: datetime) -> tuple[Column, Column]:
    """Return predicates for rows loaded before ``since`` and for rows loaded at or after it."""
    return F.col("loaded_at") < since, F.col("loaded_at") >= since


def write_linked_surveys(
    tables: Mapping[str, DataFrame],
    surveys: DataFrame,
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Link the surveys flagged ``wanted``, overwrite their partitions and return the full table.

    ``surveys`` lists every survey, flagged or not.
    """
    modules = {
        m.code: standardize_module_keys(tables[m.code], m) for m in settings.modules
    }
    linked = join_modules(modules, PERSON_KEY, keep=make_survey_filter(surveys))
    store = SurveyFolders(
        linked.sparkSession, f"{out_dir}/persons", linked.schema, "survey_id"
    )
    store.replace(linked)
    return store.read()


def _count_survey_rows(linked: DataFrame, name: str) -> DataFrame:
    return linked.groupBy("survey_id").agg(F.count("*").alias(name))
