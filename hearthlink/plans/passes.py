"""The ingest output folder, populated by a Stata pass and an optional SAS fallback pass."""

import zlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.operators import ingest, reading
from hearthlink.operators.manifest import (
    needed_files,
    filter_by_surveys,
    build_sas_manifest,
)
from hearthlink.operators.reading import ModuleStore, was_read
from hearthlink.relational import lookup_join
from hearthlink.settings import SAS, STATA, Settings
from hearthlink.sources.decoding import WideLayout
from hearthlink.storage.csv_files import write_csv
from hearthlink.storage.dictionary import merge_entries
from hearthlink.storage.keyed_table import KeyedTable
from hearthlink.storage.scratch import materialize
from hearthlink.storage.survey_folders import SurveyFolders


class IngestFolder:
    """Ingest output: linked persons partitioned by survey, dictionaries, reports and survey state.

    Each archive is decoded once, and a survey is relinked only if its source file copies have
    changed. State is committed after the rows are written, so if a run is interrupted, the next
    run reprocesses the survey and overwrites any partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings,
        format_columns: Sequence[str] = ("source_format",),
    ):
        self.spark = spark
        self.path = path
        self.settings = settings
        layout = WideLayout(settings.variables, "labels")
        self.modules = ModuleStore(spark, f"{path}/state/module_rows", layout)
        schema = ingest.build_linked_schema(settings, *format_columns)
        self.persons = SurveyFolders(spark, f"{path}/persons", schema, "survey_key")
        state_path = f"{path}/state/surveys"
        self.states = KeyedTable(spark, state_path, ingest.STATE_SCHEMA, ["survey_key"])
        # Hash the config so surveys written with other settings aren't skipped as up to date.
        config_repr = repr((settings.modules, settings.min_modules, schema))
        self._rule = (
            F.lit(zlib.crc32(config_repr.encode())).cast("bigint").alias("rule")
        )

    def run_passes(
        self, manifest: DataFrame, archives: DataFrame, fall_back: bool
    ) -> DataFrame:
        """Ingest the surveys in a persisted manifest and return its required files.

        With ``fall_back``, if any of a survey's Stata files can't be read, all its files are
        retried in SAS format and used for linking where possible. Both formats are read before
        any rows are overwritten. The reports always cover the whole manifest.
        """
        files = self._with_progress(needed_files(manifest))
        files = materialize(files, "needed-files") if fall_back else files
        attempted = selected = stata = self.modules.read(
            files, archives, STATA, F.col("finished")
        )
        failed = stata.filter(~was_read())
        reports = {
            "retry_manifest": build_sas_manifest(filter_by_surveys(manifest, failed)),
            "reports/stata_files": reading.build_status_report(stata),
        }
        if fall_back:
            sas = self.modules.read(
                filter_by_surveys(files, failed), archives, SAS, F.col("finished")
            )
            attempted = stata.unionByName(sas)
            selected = ingest.apply_sas_fallback(stata, sas, self.settings.min_modules)
            reports["reports/sas_files"] = reading.build_status_report(sas)
            reports["reports/unread_surveys"] = ingest.unread_surveys(attempted)
        self.publish(selected, attempted, reports)
        return files

    def publish(
        self, selected: DataFrame, attempted: DataFrame, reports: dict[str, DataFrame]
    ) -> None:
        """Link the selected files, record metadata for all attempted files and write the reports.

        ``reports`` is keyed by path relative to the output folder.
        """
        reports = reports | {
            "reports/lost_values": reading.build_cast_loss_report(attempted)
        }
        run_concurrently(
            self.spark,
            lambda: self.store_persons(selected),
            lambda: self.merge_dictionaries(attempted),
            *(
                partial(write_csv, df, f"{self.path}/{name}")
                for name, df in reports.items()
            ),
        )

    def store_persons(self, status: DataFrame) -> None:
        """Update the partitions of the given surveys based on the read status of all their files.

        If too few of a survey's files were read, any rows from earlier runs are deleted.
        """
        states = ingest.compute_survey_states(status, self.settings.min_modules).select(
            "*", self._rule
        )
        join_keys = ["survey_key", "copies", "rule"]
        pending_states = states.join(self.states.read(), join_keys, "left_anti")
        has_rows = F.col("source_format").isNotNull() & (F.col("n_records") > 0)
        files_to_link = filter_by_surveys(status, pending_states.filter(has_rows))
        changed_states, linked = run_concurrently(
            self.spark,
            lambda: materialize(pending_states, "states"),
            lambda: ingest.link_records(
                self.modules.records(files_to_link), self.settings
            ),
        )
        self.persons.clear(changed_states.filter(~has_rows))
        self.persons.replace(linked)
        self.states.merge(changed_states)

    def merge_dictionaries(self, status: DataFrame) -> None:
        """Merge the variables and value labels of the files read into the stored dictionaries."""
        value_labels = reading.get_value_labels(status, self.settings.variables)
        merge_entries(
            reading.get_variable_descriptions(status),
            f"{self.path}/dictionary/variables",
        )
        merge_entries(value_labels, f"{self.path}/dictionary/values")

    def summary(self, surveys: DataFrame) -> DataFrame:
        """Backfill any missing person counts, then return the state of the given surveys."""
        linked = self.states.read().filter(F.col("n_read") >= self.settings.min_modules)
        missing_counts = linked.filter(F.col("n_persons").isNull())
        with_counts = missing_counts.join(
            self.persons.sizes(missing_counts), "survey_key", "left"
        )
        self.states.merge(
            with_counts.withColumn("n_persons", F.coalesce("n_rows", F.lit(0)))
        )
        columns = [
            "survey_key",
            "n_files",
            "n_read",
            "source_format",
            "n_persons",
            "status",
        ]
        return filter_by_surveys(self.states.read(), surveys).select(columns)

    def _with_progress(self, files: DataFrame) -> DataFrame:
        """Flag files as ``finished`` if their survey completed with the same files and settings."""
        digests = files.groupBy("survey_key").agg(
            ingest.files_digest().alias("files"), self._rule
        )
        complete = self.states.read().filter(F.col("status") == "complete")
        finished = complete.join(digests, digests.columns, "left_semi")
        flags = finished.select("survey_key", F.lit(True).alias("finished"))
        return lookup_join(files, flags, ["survey_key"], "left").fillna(
            {"finished": False}
        )
