"""Jobs that reconcile the submission with the catalog and support analyst review of the result."""

from pyspark.sql import DataFrame, SparkSession

from hearthlink.operators import periods, reconcile
from hearthlink.operators.catalog import get_published_periods
from hearthlink.plans.catalog import SNAPSHOT_FOLDER
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, Settings
from hearthlink.storage.csv_files import publish_csv
from hearthlink.storage.scratch import new_scratch_dir

REVIEW_SHEET = "review_sheet"
REVIEWED_SHEET = "reviewed_sheet"


def reconciliation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a full outer join of cited and published periods on ISO3 code and period label.

    Writes the sheet to ``review_sheet`` and the distinct catalog rows to ``catalog_snapshot``.
    """
    inputs = Inputs(spark, data_dir, settings)
    out_dir = out_dir or new_scratch_dir(spark, "reconciliation")
    snapshot = publish_csv(inputs.catalog, f"{out_dir}/{SNAPSHOT_FOLDER}")
    sheet = reconcile.review_sheet(inputs.held, get_published_periods(snapshot))
    return publish_csv(sheet, f"{out_dir}/{REVIEW_SHEET}")


def apply_match_overrides(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the analyst's match overrides and write the resulting sheet to ``reviewed_sheet``."""
    inputs = Inputs(spark, data_dir, settings)
    out_dir = out_dir or new_scratch_dir(spark, "reconciliation")
    sheet = reconcile.review_sheet(
        inputs.held, get_published_periods(inputs.catalog), inputs.overrides
    )
    return publish_csv(sheet, f"{out_dir}/{REVIEWED_SHEET}")


def audit_overrides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each match override, for review before overrides are used to select downloads."""
    inputs = Inputs(spark, data_dir, settings)
    return reconcile.validate_overrides(
        inputs.table("match_overrides"), inputs.held, inputs.catalog
    )


def derive_period_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cited or published period label with its sources and its start and end years."""
    inputs = Inputs(spark, data_dir, settings)
    return periods.outer_join_periods(
        inputs.citations, inputs.entries, ["period_label"]
    )


def match_periods_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose the best-overlapping published period as the match for each cited period."""
    inputs = Inputs(spark, data_dir, settings)
    return periods.match_periods_by_overlap(inputs.held, inputs.catalog)


def period_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each country's transitively overlapping periods to identify ambiguous matches."""
    inputs = Inputs(spark, data_dir, settings)
    return periods.group_overlapping_periods(inputs.held, inputs.catalog)
