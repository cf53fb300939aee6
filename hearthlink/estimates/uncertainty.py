"""Sampling errors of literacy rates. Both methods work on cluster totals, not on interviews."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.estimates.rates import SAMPLE_KEY, filter_scored_interviews, weight_sums
from hearthlink.relational import lookup_join

# Standard errors below this threshold are floating-point noise.
NEGLIGIBLE_ERROR = 1e-12

# A block holds up to 2**10 consecutive cluster numbers.
BLOCK_BITS = 10


def _aggregate_by_unit(interviews: DataFrame, unit_cols: list[str]) -> DataFrame:
    total_weight, literate_weight = weight_sums()
    return (
        filter_scored_interviews(interviews)
        .groupBy(*SAMPLE_KEY, *unit_cols)
        .agg(total_weight.alias("total"), literate_weight.alias("readers"))
    )


def compute_linearized_errors(interviews: DataFrame) -> DataFrame:
    """Compute Taylor-linearized standard errors for clusters stratified by region and residence."""
    stratum_cols = ["region", "residence"]
    units = _aggregate_by_unit(interviews, [*stratum_cols, "cluster_no"])
    samples = units.groupBy(SAMPLE_KEY).agg(
        F.sum("total").alias("sample_total"),
        (F.sum("readers") / F.sum("total")).alias("literacy_rate"),
    )
    z = (F.col("readers") - F.col("literacy_rate") * F.col("total")) / F.col(
        "sample_total"
    )
    std_error = F.sqrt(F.sum("variance"))
    return (
        lookup_join(units, samples, SAMPLE_KEY)
        .groupBy(*SAMPLE_KEY, *stratum_cols)
        .agg(
            F.count("*").alias("n_units"),
            F.max("literacy_rate").alias("literacy_rate"),
            (F.count("*") * F.var_samp(z)).alias("variance"),
        )
        .groupBy(SAMPLE_KEY)
        .agg(
            F.count("*").alias("n_strata"),
            F.sum("n_units").alias("n_units"),
            F.max("literacy_rate").alias("literacy_rate"),
            F.when(std_error >= NEGLIGIBLE_ERROR, std_error)
            .otherwise(0.0)
            .alias("std_error"),
        )
    )


def compute_bootstrap_errors(
    interviews: DataFrame, n_resamples: int = 300, seed: int = 0
) -> DataFrame:
    """Compute standard errors and 95% confidence intervals with a Poisson cluster bootstrap.

    Each cluster gets an independent Poisson(1) weight in each resample, so large surveys can be
    resampled block by block. Seeds are derived from the data, making reruns deterministic. Empty
    resamples are skipped; even with only two clusters, well over 200 of the default 300 remain.
    """

    def resample_block(clusters: pa.Table) -> pa.Table:
        """Return a block's totals for the original sample, followed by those for each resample."""
        clusters = clusters.sort_by("cluster_no")
        rng = np.random.default_rng([seed, clusters["block"][0].as_py() % 2**64])
        draws = np.vstack(
            [np.ones(len(clusters)), rng.poisson(1, (n_resamples, len(clusters)))]
        )
        sums = {
            name: [(draws * clusters[name].to_numpy()).sum(1)]
            for name in ("total", "readers")
        }
        return pa.table(
            {
                **clusters.select(SAMPLE_KEY)[:1].to_pydict(),
                "n": [len(clusters)],
                **sums,
            }
        )

    schema = "survey_id string, module string, n bigint, total array<double>, readers array<double>"
    is_original = F.col("pos") == 0
    resampled_rate = F.when(~is_original & (F.col("n_clusters") > 1), F.col("rate"))
    return (
        _aggregate_by_unit(interviews, ["cluster_no"])
        .withColumn(
            "block", F.xxhash64(*SAMPLE_KEY, F.shiftright("cluster_no", BLOCK_BITS))
        )
        .groupBy(*SAMPLE_KEY, "block")
        .applyInArrow(resample_block, schema)
        .select(*SAMPLE_KEY, "n", F.posexplode(F.arrays_zip("total", "readers")))
        .groupBy(*SAMPLE_KEY, "pos")
        .agg(
            F.sum("n").alias("n_clusters"),
            F.try_divide(F.sum("col.readers"), F.sum("col.total")).alias("rate"),
        )
        .groupBy(SAMPLE_KEY)
        .agg(
            F.max("n_clusters").alias("n_clusters"),
            F.max(F.when(is_original, F.col("rate"))).alias("literacy_rate"),
            F.sort_array(F.collect_list(resampled_rate)).alias("rates"),
            F.percentile(resampled_rate, [0.025, 0.975]).alias("interval"),
        )
        .select(
            *SAMPLE_KEY,
            "n_clusters",
            "literacy_rate",
            _standard_deviation(F.col("rates"), F.col("literacy_rate")).alias(
                "std_error"
            ),
            F.col("interval")[0].alias("ci_low"),
            F.col("interval")[1].alias("ci_high"),
        )
    )


def _standard_deviation(values: Column, centre: Column) -> Column:
    """Compute the sample standard deviation, summing in array order for bitwise reproducibility."""
    n = F.size(values)
    sum_deviations = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - centre))
    sum_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - centre) ** 2
    )
    return F.when(n > 1, F.sqrt(F.abs(sum_squares - sum_deviations**2 / n) / (n - 1)))
