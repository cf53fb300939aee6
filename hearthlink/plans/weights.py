"""Jobs that inspect and adjust the sampling weights."""

from pyspark.sql import DataFrame, SparkSession

from hearthlink.estimates.models import compute_response_weights
from hearthlink.estimates.profiles import compute_weight_quantiles
from hearthlink.estimates.weights import compute_raking_factors, trimmed_weights
from hearthlink.plans.inputs import Inputs


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight percentiles per survey and module to detect scaling errors and outliers."""
    return compute_weight_quantiles(Inputs(spark, data_dir).persons)


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors that rake women's weights to household roster totals by residence and age."""
    return compute_raking_factors(Inputs(spark, data_dir).persons)


def trim_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap interview weights at 3.5 times their mean and redistribute the excess to the rest."""
    return trimmed_weights(Inputs(spark, data_dir).interviews)


def nonresponse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each eligible member's response propensity and nonresponse adjustment factor."""
    return compute_response_weights(Inputs(spark, data_dir).persons)
