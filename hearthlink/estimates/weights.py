"""Raking and trimming of sampling weights."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.estimates.rates import SAMPLE_KEY
from hearthlink.functions.persons import in_module, is_eligible
from hearthlink.relational import lookup_join
from hearthlink.settings import COUNTRYSIDE, MEMBERS, TOWN, WOMEN
from hearthlink.storage.scratch import materialize

AGE_BAND_WIDTH = 5

# Distinct weights are ranked within bands of 2**16 values.
BAND_BITS = 16


def compute_raking_factors(persons: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Compute raking factors that calibrate women's weights to the household roster's margins.

    Each round of iterative proportional fitting scales by residence, then by age group. A single
    aggregation produces a 14-cell grid per survey, and all iterations run on batches of grids.
    """
    margins = {
        "residence": (TOWN, COUNTRYSIDE),
        "age_group": range(*WOMEN.ages, AGE_BAND_WIDTH),
    }
    grid = list(product(*margins.values()))
    shape = (-1, *map(len, margins.values()))

    @F.pandas_udf("array<double>")
    def rake(weight_sums: pd.Series, targets: pd.Series) -> pd.Series:
        weights, target_weights = (
            np.stack(column).reshape(shape) for column in (weight_sums, targets)
        )
        factors = np.ones(weights.shape)
        for axis in (2, 1) * n_iterations:
            target = target_weights.sum(axis, keepdims=True)
            current = (weights * factors).sum(axis, keepdims=True)
            factors *= np.divide(
                target, current, np.ones(target.shape), where=target * current > 0
            )
        return pd.Series(list(factors.reshape(len(factors), -1)))

    def sum_by_cell(name: str) -> Column:
        cells = ((F.col("residence") == r) & (F.col("age_group") == a) for r, a in grid)
        return F.array(
            *(F.sum(F.when(cell, F.col(name)).otherwise(0)) for cell in cells)
        )

    is_listed = in_module(MEMBERS) & is_eligible(WOMEN)
    is_interviewed = in_module(WOMEN)
    labels = [
        F.lit(list(values)).alias(name) for name, values in zip(margins, zip(*grid))
    ]
    return (
        persons.where((is_listed | is_interviewed) & (F.col("weight") > 0))
        .withColumn("age_group", F.col("age") - F.col("age") % AGE_BAND_WIDTH)
        .groupBy("survey_id", *margins)
        .agg(
            F.sum(F.when(is_interviewed, F.col("weight")).otherwise(0)).alias(
                "weight_sum"
            ),
            F.sum(F.when(is_listed, F.col("weight")).otherwise(0.0)).alias("target"),
        )
        .groupBy("survey_id")
        .agg(
            sum_by_cell("weight_sum").alias("weight_sum"),
            sum_by_cell("target").alias("target"),
        )
        .select(
            "survey_id",
            *labels,
            "weight_sum",
            rake("weight_sum", "target").alias("factor"),
        )
        .select("survey_id", F.inline(F.arrays_zip(*margins, "weight_sum", "factor")))
        .where(F.col("weight_sum") > 0)
    )


def trimmed_weights(interviews: DataFrame, cap_ratio: float = 3.5) -> DataFrame:
    """Cap weights at a multiple of their mean and rescale the rest to preserve the total.

    Iterative capping and redistribution converges to a single scale factor. If all weights above
    a candidate cutoff are capped, the factor that restores the total is a lower bound on that
    limit, and equals it at the correct cutoff. Taking the maximum over all cutoffs therefore
    gives the limit without iterating.
    """
    grouped_by_weight = interviews.where(F.col("weight") > 0).groupBy(
        *SAMPLE_KEY, "weight"
    )
    weights = materialize(
        grouped_by_weight.agg(F.count("*").alias("n_rows")), "weights"
    )
    banded_weights = weights.withColumns(
        {
            "mass": F.col("weight").cast("double") * F.col("n_rows"),
            "band": F.shiftright("weight", BAND_BITS),
        }
    )

    # Compute running sums in two stages so no window partition holds all of a large survey's weights.
    sample_window = Window.partitionBy(SAMPLE_KEY)
    band_totals = (
        banded_weights.groupBy(*SAMPLE_KEY, "band")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("mass").alias("mass"))
        .select(
            *SAMPLE_KEY,
            "band",
            (
                F.sum("n_rows").over(sample_window.orderBy("band")) - F.col("n_rows")
            ).alias("n_before"),
            (F.sum("mass").over(sample_window.orderBy("band")) - F.col("mass")).alias(
                "mass_before"
            ),
            F.sum("n_rows").over(sample_window).alias("n_total"),
            F.sum("mass").over(sample_window).alias("mass_total"),
        )
    )
    band_window = Window.partitionBy(*SAMPLE_KEY, "band").orderBy("weight")
    n_capped = F.col("n_total") - F.col("n_before") - F.sum("n_rows").over(band_window)
    uncapped_mass = F.col("mass_before") + F.sum("mass").over(band_window)
    cap = cap_ratio * F.col("mass_total") / F.col("n_total")
    trim_params = (
        banded_weights.join(band_totals, [*SAMPLE_KEY, "band"])
        .withColumn("scale", (F.col("mass_total") - cap * n_capped) / uncapped_mass)
        .groupBy(SAMPLE_KEY)
        .agg(F.max(cap).alias("cap"), F.max("scale").alias("scale"))
    )
    return lookup_join(weights, trim_params, SAMPLE_KEY).select(
        *weights.columns,
        F.least("cap", F.col("scale") * F.col("weight")).alias("trimmed_weight"),
    )
