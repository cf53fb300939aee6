"""Jobs that compute literacy estimates, the end product of survey ingestion."""

from pyspark.sql import DataFrame, SparkSession

from hearthlink.estimates import archive_rates, models, rates, uncertainty
from hearthlink.estimates.small_area import estimate_area_rates
from hearthlink.operators.catalog import get_survey_periods
from hearthlink.operators.reading import ModuleStore, build_cast_loss_report
from hearthlink.plans.inputs import Inputs
from hearthlink.settings import DEFAULTS, Settings
from hearthlink.storage.csv_files import publish_csv, write_csv
from hearthlink.storage.scratch import new_scratch_dir


def literacy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted literacy rate of women and of men in each survey."""
    return rates.compute_rates_by(Inputs(spark, data_dir).interviews, rates.SAMPLE_KEY)


def gap_literacy_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the rates missing from the submission directly from the archives.

    Writes ``literacy_rates``. Non-integer codes and weights are counted in ``reports/lost_values``.
    """
    inputs = Inputs(spark, data_dir, settings)
    out_dir = out_dir or new_scratch_dir(spark, "literacy")
    store = ModuleStore(
        spark, f"{out_dir}/state/module_rows", archive_rates.SCORING_VARIABLES
    )
    files = archive_rates.filter_interview_files(inputs.needed_files)
    status = store.read_best_format(files, inputs.archives)
    write_csv(build_cast_loss_report(status), f"{out_dir}/reports/lost_values")
    gap_rates = archive_rates.compute_rates_from_archives(store, status)
    return publish_csv(gap_rates, f"{out_dir}/literacy_rates")


def literacy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survey's rates by residence, age group and schooling, with all subtotals."""
    return rates.build_rate_cube(Inputs(spark, data_dir).interviews)


def literacy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute female-to-male and rural-to-urban youth literacy ratios for each survey."""
    return rates.compute_youth_parity(Inputs(spark, data_dir).interviews)


def literacy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each country's rate between consecutive survey periods."""
    inputs = Inputs(spark, data_dir)
    return rates.compute_rate_trend(
        inputs.interviews, get_survey_periods(inputs.catalog)
    )


def household_literacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households and members by whether all, some or no assessed adults are literate."""
    return rates.count_households_by_literacy(Inputs(spark, data_dir).persons)


def lowest_literacy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sample clusters with the lowest literate share in each survey."""
    return rates.find_lowest_literacy_clusters(Inputs(spark, data_dir).interviews)


def literacy_by_mother(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute literacy rates grouped by whether the respondent's mother is literate."""
    return rates.compute_rates_by_mother_literacy(Inputs(spark, data_dir).persons)


def literacy_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate and its linearized standard error under the stratified cluster design."""
    return uncertainty.compute_linearized_errors(Inputs(spark, data_dir).interviews)


def literacy_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate with a cluster bootstrap standard error and confidence interval."""
    return uncertainty.compute_bootstrap_errors(Inputs(spark, data_dir).interviews)


def small_area_literacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rates and intervals by region and residence, partially pooling small samples."""
    inputs = Inputs(spark, data_dir)
    return estimate_area_rates(inputs.interviews, inputs.members)


def literacy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of literacy on age, residence, schooling and sex to all surveys."""
    return models.fit_literacy_regression(Inputs(spark, data_dir).interviews)


def impute_literacy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each adult member's probability of being literate using only the household roster.

    The prediction error on held-out clusters is written to ``reports/imputation_error``.
    """
    imputed = models.imputed_literacy(Inputs(spark, data_dir).persons)
    path = f"{out_dir or new_scratch_dir(spark, 'literacy')}/reports/imputation_error"
    write_csv(models.evaluate_predictions(imputed), path)
    return imputed
