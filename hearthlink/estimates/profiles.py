"""Single-pass profiling of the person tables using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.estimates.rates import SAMPLE_KEY
from hearthlink.relational import all_of
from hearthlink.settings import CLUSTER_KEY, HOUSEHOLD_KEY, PERSON_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_survey_sizes(persons: DataFrame) -> DataFrame:
    """Count rows and estimate distinct clusters, households and persons per survey.

    The grand total row has a null ``survey_id``.
    """
    keys_by_metric = {
        "n_clusters": CLUSTER_KEY,
        "n_households": HOUSEHOLD_KEY,
        "n_persons": PERSON_KEY,
    }
    sketches = [
        F.hll_sketch_agg(
            F.when(all_of(F.col(col).isNotNull() for col in key), F.xxhash64(*key)),
            SKETCH_BITS,
        ).alias(name)
        for name, key in keys_by_metric.items()
    ]
    return (
        persons.groupBy("survey_id")
        .agg(F.count("*").alias("n_rows"), *sketches)
        .rollup("survey_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys_by_metric
            ),
        )
    )


def compute_weight_quantiles(
    persons: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of the sampling weights per survey and module."""
    quantiles = F.percentile_approx(
        "weight", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        persons.filter(F.col("weight").isNotNull())
        .groupBy(SAMPLE_KEY)
        .agg(F.count("*").alias("n_rows"), quantiles.alias("weights"))
        .select(
            *SAMPLE_KEY, "n_rows", F.posexplode("weights").alias("position", "weight")
        )
        .select(
            *SAMPLE_KEY,
            F.get(F.lit(list(percentiles)), "position").alias("percentile"),
            "n_rows",
            "weight",
        )
    )
