"""Streaming jobs that incrementally update keyed tables.

Each job processes the files that reached the inbox since its last run with the same ``out_dir``
and returns the stored table. No watermarks are set, so late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.functions.persons import in_module
from hearthlink.operators import attempts
from hearthlink.operators.catalog import FILE_KEY
from hearthlink.operators.citations import (
    CITATION_KEY,
    strict_citations,
    with_country_code,
)
from hearthlink.operators.key_checks import ROW_COUNT_COLUMNS
from hearthlink.operators.modules import union_modules
from hearthlink.session import batched_file_listing, small_tasks
from hearthlink.settings import DEFAULTS, MODULES, PERSON_KEY, Settings
from hearthlink.sources.catalog_pages import catalog_entries, find_invalid_pages
from hearthlink.storage.csv_files import write_csv
from hearthlink.storage.keyed_table import KeyedTable, make_aggregate_combiner
from hearthlink.storage.scratch import materialize
from hearthlink.streaming.inbox import process_available, read_inbox


def update_held_periods(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    countries: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each cited period's citation count and first and last citation times."""
    submissions_df = read_inbox(spark, inbox, "submissions")
    counts_df = (
        strict_citations(submissions_df, settings.marker, settings.aliases)
        .groupBy(CITATION_KEY)
        .agg(
            F.count("*").alias("n_notes"),
            F.min("submitted_at").alias("first_cited_at"),
            F.max("submitted_at").alias("last_cited_at"),
        )
    )
    periods_df = with_country_code(counts_df, countries).select(
        *CITATION_KEY, "iso3", *counts_df.columns[2:]
    )
    table = KeyedTable(
        spark, f"{out_dir}/held_periods", periods_df.schema, CITATION_KEY
    )
    _process_available_updates(periods_df, f"{out_dir}/state/held_periods", table.merge)
    return table.read()


def update_failure_rates(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Update the read failure rate per UTC day and format, deduplicating attempts by ID."""
    is_failed = F.col("error_text").isNotNull()
    daily_df = (
        read_inbox(spark, inbox, "read_log")
        .select(
            "attempt_id",
            "logged_at",
            "file_format",
            "n_rows",
            is_failed.alias("failed"),
        )
        .dropDuplicates(["attempt_id"])
        .groupBy(
            F.window("logged_at", "1 day")["start"].alias("day_start"), "file_format"
        )
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if("failed").alias("n_failed"),
            (F.count_if("failed") / F.count("*")).alias("failure_rate"),
            F.coalesce(
                F.sum(F.when(~F.col("failed"), F.col("n_rows"))), F.lit(0)
            ).alias("n_rows_read"),
        )
    )
    table = KeyedTable(
        spark, f"{out_dir}/failure_rates", daily_df.schema, ["day_start", "file_format"]
    )
    _process_available_updates(daily_df, f"{out_dir}/state/failure_rates", table.merge)
    return table.read()


def update_survey_status(
    spark: SparkSession, inbox: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each survey's status per format.

    Streaming state holds the latest attempt per file rather than all files per survey, so surveys
    with many files don't cause skew.
    """

    def summarize_status(latest_df: DataFrame) -> DataFrame:
        status_df = attempts.summarize_status_by_format(latest_df, settings.min_modules)
        return status_df.drop("linkable", "last_logged_at")

    status_key = ["survey_key", "file_format"]
    latest_df = attempts.latest_attempts(read_inbox(spark, inbox, "read_log"))
    attempts_table = KeyedTable(
        spark, f"{out_dir}/latest_attempts", latest_df.schema, attempts.FILE_IN_FORMAT
    )
    status_table = KeyedTable(
        spark,
        f"{out_dir}/survey_status",
        summarize_status(attempts_table.read()).schema,
        status_key,
    )

    def upsert_batch(updates_df: DataFrame) -> None:
        attempts_table.merge(updates_df)
        status_table.merge(
            summarize_status(
                attempts_table.read().join(updates_df, status_key, "left_semi")
            )
        )

    _process_available_updates(
        latest_df, f"{out_dir}/state/survey_status", upsert_batch
    )
    return status_table.read()


def update_catalog_files(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Update each published file's latest metadata, listing count and first- and last-seen times.

    Invalid pages are written to ``quarantine/streamed_pages``.
    """
    metadata_cols = ["survey_id", "file_type", "period_label"]

    def extract_listings(pages_df: DataFrame) -> DataFrame:
        return (
            catalog_entries(pages_df)
            .dropna(subset=FILE_KEY)
            .select(
                *FILE_KEY,
                F.struct("fetched_at", "page_id", "entry_no", *metadata_cols).alias(
                    "latest"
                ),
                F.lit(1).cast("bigint").alias("n_listings"),
                F.col("fetched_at").alias("first_seen_at"),
            )
        )

    pages_df = read_inbox(spark, inbox, "catalog_pages")
    combiner = make_aggregate_combiner(
        FILE_KEY, {"latest": F.max, "n_listings": F.sum, "first_seen_at": F.min}
    )
    table = KeyedTable(
        spark,
        f"{out_dir}/catalog_files",
        extract_listings(pages_df).schema,
        FILE_KEY,
        combiner,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_csv(
            find_invalid_pages(batch_df),
            f"{out_dir}/quarantine/streamed_pages/batch_id={batch_id}",
        )
        table.merge(extract_listings(batch_df), batch_id)

    process_available(pages_df, f"{out_dir}/state/catalog_files", upsert_batch)
    return table.read().select(
        *FILE_KEY,
        *(F.col("latest")[name].alias(name) for name in metadata_cols),
        "n_listings",
        "first_seen_at",
        F.col("latest.fetched_at").alias("last_seen_at"),
    )


def update_person_links(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Update each person's row count per module and when they first appeared in a second module.

    The stored table is the only state: also keeping all persons in the state store would double it.
    """
    streams = {
        module.code: read_inbox(spark, inbox, module.table) for module in MODULES
    }
    first_seen_cols = [f"first_{module.code}_at" for module in MODULES]
    records_df = union_modules(streams, MODULES).select(
        *PERSON_KEY,
        *(
            in_module(m).cast("bigint").alias(name)
            for m, name in zip(MODULES, ROW_COUNT_COLUMNS)
        ),
        *(
            F.when(in_module(m), F.col("loaded_at")).alias(name)
            for m, name in zip(MODULES, first_seen_cols)
        ),
    )
    agg_funcs = dict.fromkeys(ROW_COUNT_COLUMNS, F.sum) | dict.fromkeys(
        first_seen_cols, F.min
    )
    combiner = make_aggregate_combiner(PERSON_KEY, agg_funcs)
    table = KeyedTable(
        spark, f"{out_dir}/person_links", records_df.schema, PERSON_KEY, combiner
    )
    with small_tasks(spark), batched_file_listing(spark):
        process_available(records_df, f"{out_dir}/state/person_links", table.merge)
    sorted_load_times = F.sort_array(F.array_compact(F.array(*first_seen_cols)))
    return table.read().select(
        *PERSON_KEY,
        *ROW_COUNT_COLUMNS,
        F.least(*first_seen_cols).alias("first_loaded_at"),
        F.get(sorted_load_times, 1).alias("linked_at"),
    )


def _process_available_updates(
    agg_df: DataFrame, checkpoint_dir: str, upsert_batch: Callable[[DataFrame], None]
) -> None:
    """Process a streaming aggregation, materializing each micro-batch to avoid recomputation."""
    process_available(
        agg_df, checkpoint_dir, lambda df, _: upsert_batch(materialize(df, "changes"))
    )
