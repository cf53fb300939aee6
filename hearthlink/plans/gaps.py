"""Jobs that analyze coverage gaps: published periods that the submission doesn't cite."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.operators import reconcile
from hearthlink.operators.catalog import get_published_periods
from hearthlink.operators.manifest import with_storage_keys
from hearthlink.operators.periods import compute_gap_recency
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, Settings
from hearthlink.storage.csv_files import publish_csv, write_csv
from hearthlink.storage.scratch import materialize, new_scratch_dir


def gap_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the files to download to close every gap, with their target directories.

    Writes the list to ``manifest``. Entries that can't be ingested are reported in
    ``reports/unknown_modules`` and ``reports/gaps_without_code``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "gaps")
    files = materialize(Inputs(spark, data_dir, settings).uncovered_files, "uncovered")
    manifest = with_storage_keys(files, settings.modules)
    unknown_modules = manifest.filter(F.col("module").isNull())
    gaps_without_iso3 = get_published_periods(files.filter(F.col("iso3").isNull()))
    published_manifest, *_ = run_concurrently(
        spark,
        lambda: publish_csv(manifest, f"{out_dir}/manifest"),
        lambda: write_csv(unknown_modules, f"{out_dir}/reports/unknown_modules"),
        lambda: write_csv(gaps_without_iso3, f"{out_dir}/reports/gaps_without_code"),
    )
    return published_manifest


def gaps_after_overlap_matching(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gaps left after matching each unresolved label to its best-overlapping period."""
    inputs = Inputs(spark, data_dir, replace(settings, pair_overlaps=True))
    coverage = reconcile.compute_period_coverage(
        inputs.catalog, inputs.held, inputs.overrides
    )
    return coverage.filter("is_gap").drop("is_gap")


def false_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps cited in notes that strict parsing misses, which cause unnecessary downloads."""
    inputs = Inputs(spark, data_dir, settings)
    return reconcile.find_cited_gaps(
        inputs.manifest, inputs.lenient_citations, inputs.overrides
    )


def coverage_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the submission's coverage of published periods by country, region and overall."""
    inputs = Inputs(spark, data_dir, settings)
    coverage = reconcile.compute_period_coverage(
        inputs.catalog, inputs.held, inputs.overrides
    )
    return reconcile.compute_coverage_totals(
        coverage, inputs.table("catalog_countries")
    )


def outdated_citations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each gap with its previous covered period, flagged if no later period is covered."""
    inputs = Inputs(spark, data_dir, settings)
    return compute_gap_recency(
        reconcile.compute_period_coverage(inputs.catalog, inputs.held, inputs.overrides)
    )
