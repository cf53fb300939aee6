"""Small area estimation of literacy rates with the Fay-Herriot (1979) area-level model.

An area is one region and residence type within a survey module. Its direct estimate is shrunk
towards a synthetic estimate based on the survey mean, residence and schooling; smaller samples
are shrunk more. Regression coefficients and variance components are pooled across all surveys.
Rates are arcsine square-root transformed, so their sampling variance depends only on sample size.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.estimates.rates import SAMPLE_KEY, filter_scored_interviews, weight_sums
from hearthlink.functions.persons import is_eligible, known_schooling, residence_name
from hearthlink.settings import INTERVIEW_MODULES
from hearthlink.storage.scratch import materialize

AREA_KEY = [*SAMPLE_KEY, "region", "residence"]
COVARIATES = ["town", "schooling"]
Z_95 = 1.959964

# Variance of a uniform distribution on [0, pi/2], the uninformative prior for an angle.
UNIFORM_VARIANCE = math.pi**2 / 48


def estimate_area_rates(interviews: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate ``literacy_rate`` and a 95% interval for every area, even without interviews.

    ``direct_rate`` is the area's direct estimate, ``synthetic_rate`` is the model prediction, and
    ``direct_share`` is the weight given to the direct estimate. A survey module with no scored
    interviews uses the pooled intercept of the others, and its intervals include the
    between-survey variance. Rates are null only if no survey has a scored interview.
    """
    areas = _aggregate_interviews_by_area(interviews).join(
        _mean_schooling_by_area(members), AREA_KEY, "full"
    )
    areas = materialize(areas, "areas")

    design_effect = 1 + (
        F.col("cluster_size") - 1
    ) * _estimate_intracluster_correlation(areas)
    areas = areas.withColumns(
        {
            "town": (F.col("residence") == "town").cast("int"),
            "angle": F.asin(F.sqrt("direct_rate")),
            "precision": 4 * F.col("n_effective") / design_effect,
        }
    )
    areas = materialize(_centre_by_survey(areas), "areas")
    covariates = [F.col(name) for name in COVARIATES]
    slopes = _fit_weighted_least_squares(
        areas, covariates, F.col("angle") - F.col("level")
    )
    areas = _with_pooled_intercept(areas, slopes)
    predicted = F.col("level") + sum(
        slope * value for slope, value in zip(slopes, covariates)
    )
    areas = areas.withColumns(
        {"predicted": predicted, "residual": F.col("angle") - predicted}
    )

    area_variance, noise_fraction = _estimate_variance_components(areas)
    signal_to_noise = F.coalesce(
        area_variance * F.col("precision") / noise_fraction, F.lit(0.0)
    )
    direct_share = signal_to_noise / (1 + signal_to_noise)
    angle = F.col("predicted") + direct_share * F.coalesce("residual", F.lit(0.0))
    level_variance = area_variance * F.col("concentration") + noise_fraction / F.col(
        "survey_precision"
    )
    level_variance = F.coalesce(level_variance, "between_surveys")
    covariate_variance = (1 - noise_fraction) / F.coalesce(
        "precision", 4 * F.col("n_listed")
    )
    variance = (
        (1 - direct_share) * area_variance
        + (1 - direct_share) ** 2 * level_variance
        + covariate_variance
    )
    margin = Z_95 * F.sqrt(variance)
    return areas.select(
        *AREA_KEY,
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        "direct_rate",
        _angle_to_rate(F.col("predicted")).alias("synthetic_rate"),
        direct_share.alias("direct_share"),
        _angle_to_rate(angle).alias("literacy_rate"),
        _angle_to_rate(angle - margin).alias("ci_low"),
        _angle_to_rate(angle + margin).alias("ci_high"),
    )


def _angle_to_rate(angle: Column) -> Column:
    return F.sin(F.least(F.greatest(angle, F.lit(0.0)), F.lit(math.pi / 2))) ** 2


def _with_area_key(df: DataFrame) -> DataFrame:
    return df.withColumn("residence", residence_name()).dropna(subset=AREA_KEY)


def _aggregate_interviews_by_area(interviews: DataFrame) -> DataFrame:
    total_weight, literate_weight = weight_sums()
    clusters = (
        _with_area_key(filter_scored_interviews(interviews))
        .groupBy(*AREA_KEY, "cluster_no")
        .agg(
            F.count("*").alias("n"),
            F.sum("score").alias("n_readers"),
            total_weight.alias("total"),
            literate_weight.alias("readers"),
            F.sum(F.col("weight") ** 2).alias("squares"),
        )
    )
    n, n_readers = F.sum("n"), F.sum("n_readers")
    return clusters.groupBy(AREA_KEY).agg(
        n.alias("n_scored"),
        F.count("*").alias("n_clusters"),
        (F.sum("readers") / F.sum("total")).alias("direct_rate"),
        (F.sum("total") ** 2 / F.sum("squares")).alias("n_effective"),
        (F.sum(F.col("n") ** 2) / n).alias("cluster_size"),
        (F.sum(F.col("n_readers") ** 2 / F.col("n")) - n_readers**2 / n).alias(
            "between_clusters"
        ),
        F.try_divide(n_readers - n_readers**2 / n, n - 1).alias("score_variance"),
    )


def _mean_schooling_by_area(members: DataFrame) -> DataFrame:
    """Compute the mean schooling of each area's eligible members, interviewed or not."""
    module = F.coalesce(*(F.when(is_eligible(m), m.code) for m in INTERVIEW_MODULES))
    eligible = _with_area_key(members.withColumn("module", module))
    return eligible.groupBy(AREA_KEY).agg(
        F.avg(known_schooling()).alias("schooling"), F.count("*").alias("n_listed")
    )


def _estimate_intracluster_correlation(areas: DataFrame) -> float:
    """Estimate the intracluster correlation (ICC) of scores by the method of moments."""
    variance = F.col("score_variance")
    dof = F.col("n_clusters") - 1
    numerator = F.sum(F.col("between_clusters") - variance * dof)
    denominator = F.sum(variance * (F.col("n_scored") - F.col("cluster_size") - dof))
    return min(
        1.0, max(0.0, areas.agg(F.try_divide(numerator, denominator)).first()[0] or 0.0)
    )


def _centre_by_survey(areas: DataFrame) -> DataFrame:
    """Add each survey's mean angle as ``level`` and centre the covariates on their survey means.

    Surveys with no scored interviews get a null level, and their covariates are not centred.
    """
    precision = F.col("precision")

    def weighted_mean(name: str) -> Column:
        return F.sum(precision * F.col(name)) / F.sum(
            F.when(F.col(name).isNotNull(), precision)
        )

    survey_stats = (
        areas.filter(precision.isNotNull())
        .groupBy(SAMPLE_KEY)
        .agg(
            weighted_mean("angle").alias("level"),
            F.sum(precision).alias("survey_precision"),
            (F.sum(precision**2) / F.sum(precision) ** 2).alias("concentration"),
            *(weighted_mean(name).alias(f"mean_{name}") for name in COVARIATES),
        )
    )
    global_means = areas.agg(
        *(F.coalesce(F.avg(name), F.lit(0.0)) for name in COVARIATES)
    ).first()
    centred = {
        name: F.when(F.col("level").isNull(), F.coalesce(name, F.lit(value))).otherwise(
            F.coalesce(F.col(name) - F.col(f"mean_{name}"), F.lit(0.0))
        )
        for name, value in zip(COVARIATES, global_means)
    }
    default_means = {
        f"mean_{name}": value for name, value in zip(COVARIATES, global_means)
    }
    return (
        areas.join(survey_stats, SAMPLE_KEY, "left")
        .withColumns(centred)
        .fillna(default_means)
    )


def _with_pooled_intercept(areas: DataFrame, slopes: list[float]) -> DataFrame:
    """Fill null survey levels with the mean intercept and add the between-survey variance."""
    covariate_effect = sum(
        slope * F.col(f"mean_{name}") for slope, name in zip(slopes, COVARIATES)
    )
    intercepts = areas.groupBy(SAMPLE_KEY).agg(
        F.max(F.col("level") - covariate_effect).alias("own")
    )
    n, mean, variance = intercepts.agg(
        F.count("own"), F.avg("own"), F.variance("own")
    ).first()
    between_variance = variance * (1 + 1 / n) if n > 1 else UNIFORM_VARIANCE
    level = F.coalesce("level", F.lit(mean))
    return areas.withColumns(
        {"level": level, "between_surveys": F.lit(between_variance)}
    )


def _fit_weighted_least_squares(
    areas: DataFrame, predictors: list[Column], target: Column
) -> list[float]:
    """Fit precision-weighted regression coefficients from one aggregated row of cross products."""
    agg_exprs = [
        F.sum(F.col("precision") * x * y)
        for x in predictors
        for y in [*predictors, target]
    ]
    cross_products = np.nan_to_num(
        np.array(areas.agg(*agg_exprs).first(), float)
    ).reshape(len(predictors), -1)
    return np.linalg.lstsq(cross_products[:, :-1], cross_products[:, -1])[0].tolist()


def _estimate_variance_components(areas: DataFrame) -> tuple[float, float]:
    """Estimate the area random-effect variance and the unexplained fraction of sampling variance.

    Schooling is measured in the same households as the interviews, so the prediction absorbs part
    of their sampling error. The two components of the residual variance are identifiable because
    only the sampling variance decreases with an area's sample size.

    Both estimates maximise an adjusted likelihood (Li and Lahiri, 2010). The adjustment factors
    vanish when the variance is zero or the fraction is zero or one, preventing boundary estimates.
    """
    dof = 1 - F.col("precision") / F.col("survey_precision")
    precision_bin = F.rint(8 * F.log("precision"))
    agg_exprs = F.avg(1 / F.col("precision")), F.sum(dof), F.sum(F.col("residual") ** 2)
    bin_stats = (
        areas.dropna(subset="precision")
        .groupBy(precision_bin)
        .agg(*agg_exprs)
        .collect()
    )
    _, sampling_variance, dof, rss = np.array(sorted(bin_stats), float).reshape(-1, 4).T

    area_variance, odds = UNIFORM_VARIANCE, 1.0
    for _ in range(20_000):
        noise_fraction = odds / (1 + odds)
        variance = area_variance + noise_fraction * sampling_variance
        observed = rss / variance**2
        expected = dof / variance
        area_variance *= math.sqrt(
            (observed.sum() + 2 / area_variance)
            / (expected.sum() + 2 / UNIFORM_VARIANCE)
        )
        odds *= math.sqrt(
            (observed @ sampling_variance + 2 / noise_fraction)
            / (expected @ sampling_variance + 2 * (1 + odds))
        )
    return area_variance, odds / (1 + odds)
