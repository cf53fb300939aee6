"""Logistic regression models for literacy and response propensity.

All predictors have low cardinality, so Spark aggregates the rows to counts per combination of
values. That table's size is independent of the input size, and fitting needs no further scan.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.estimates.rates import (
    SAMPLE_KEY,
    filter_scored_interviews,
    with_literacy_score,
)
from hearthlink.functions.persons import (
    has_complete_key,
    in_module,
    is_eligible,
    known_residence,
    known_schooling,
    known_sex,
)
from hearthlink.functions.text import lookup
from hearthlink.operators.survey_lookups import make_survey_lookup
from hearthlink.session import small_tasks
from hearthlink.settings import (
    CLUSTER_KEY,
    INTERVIEW_MODULES,
    KEY_PARTS,
    MEMBERS,
    MEN,
    PERSON_KEY,
    TOWN,
)
from hearthlink.storage.scratch import materialize

ADULT_AGES = (15, 97)
MIN_RESPONSE_PROPENSITY = 0.05

N_FOLDS = 5

# Shrinkage strength: a survey's observed rate gets 50% weight at this many observations.
PRIOR_SAMPLE_SIZE = 50


def fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray, ridge: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression to grouped outcomes by Newton's method and return coefficients."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probability = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        gradient = design.T @ (successes - trials * probability) - ridge * coefficients
        hessian = (design.T * trials * probability * (1 - probability)) @ design
        step = np.linalg.lstsq(hessian + ridge * np.eye(len(gradient)), gradient)[0]
        coefficients += step
        if np.abs(step).max() < 1e-12:
            break
    return coefficients


def fit_literacy_regression(interviews: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood logistic model of literacy on age, residence, schooling and sex."""
    terms = {
        "intercept": F.lit(1),
        "age": F.when(F.col("age").between(*MEN.ages), F.col("age") / 10),
        "town": (known_residence() == TOWN).cast("int"),
        "schooling": known_schooling(),
        "man": in_module(MEN).cast("int"),
    }
    names = list(terms)

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(names)
        trials = cells["n"].to_numpy()
        successes = cells["readers"].to_numpy()
        coefficients = fit_logistic(cells[names].to_numpy(float), trials, successes)
        return pd.DataFrame(
            {"term": names, "coefficient": coefficients, "n_train": trials.sum()}
        )

    # At most 720 cells: 45 ages x 2 residence types x 4 schooling levels x 2 sexes.
    return (
        filter_scored_interviews(interviews)
        .select("score", *(value.alias(name) for name, value in terms.items()))
        .dropna()
        .groupBy(names)
        .agg(F.count("*").alias("n"), F.sum("score").alias("readers"))
        .groupBy()
        .applyInPandas(fit, "term string, coefficient double, n_train bigint")
    )


def with_out_of_fold_probability(
    df: DataFrame,
    outcome: Column,
    predictors: Mapping[str, Column],
    group_keys: Sequence[str],
) -> DataFrame:
    """Add ``chance``, the out-of-fold predicted probability that a binary outcome is 1.

    Predictors are low-cardinality integer categories, with null as its own category. Sample
    clusters are hashed into folds, so a row's own cluster is never in its training set. Each fold
    is predicted from the other folds only, using one regression pooled over all surveys plus an
    intercept adjustment per ``group_keys`` group. Rows with a null outcome also get a prediction.
    """
    levels = {
        f"_{name}": F.coalesce(v.cast("int"), F.lit(-1))
        for name, v in predictors.items()
    }
    fold = F.pmod(F.xxhash64(*CLUSTER_KEY), F.lit(N_FOLDS)).cast("int")
    prepared = materialize(df, "examples").withColumns({"_fold": fold, **levels})
    cells = materialize(
        prepared.where(outcome.isNotNull())
        .groupBy(*group_keys, "_fold", *levels)
        .agg(F.count("*").alias("n"), F.sum(outcome.cast("int")).alias("hits")),
        "cells",
    )
    # One row per fold and category combination: a few thousand, regardless of input size.
    pooled = cells.groupBy("_fold", *levels).agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")
    )
    log_odds = _log_odds_by_fold(pooled.toPandas(), list(levels))

    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(N_FOLDS - 1)), F.col("_fold")
    )
    expected = F.sum(F.col("n") * _expit(log_odds)) / F.sum("n")
    observed = (F.sum("hits") + PRIOR_SAMPLE_SIZE * expected) / (
        F.sum("n") + PRIOR_SAMPLE_SIZE
    )
    intercept_shifts = materialize(
        cells.withColumn("_fold", F.explode(other_folds))
        .groupBy(*group_keys, "_fold")
        .agg((_logit(observed) - _logit(expected)).alias("_shift")),
        "shifts",
    )
    return make_survey_lookup(intercept_shifts, [*group_keys, "_fold"], "left")(
        prepared
    ).select(
        *df.columns, _expit(log_odds + F.coalesce("_shift", F.lit(0.0))).alias("chance")
    )


def _log_odds_by_fold(cells: pd.DataFrame, feature_cols: list[str]) -> Column:
    """Build a log-odds expression that scores each ``_fold`` with a model fitted on the others."""
    cells = cells.sort_values(["_fold", *feature_cols])
    terms = [
        (name, int(value))
        for name in feature_cols
        for value in sorted(set(cells[name]))
    ]
    indicators = [(cells[name] == value).to_numpy(float) for name, value in terms]
    design = np.column_stack([np.ones(len(cells)), *indicators])
    trials = cells["n"].to_numpy(float)
    successes = cells["hits"].to_numpy(float)
    train_masks = [(cells["_fold"] != fold).to_numpy(bool) for fold in range(N_FOLDS)]
    coefs = np.array(
        [
            fit_logistic(design[m], trials[m], successes[m], ridge=0.5)
            for m in train_masks
        ]
    )

    log_odds, *effects = (
        F.get(F.lit(term_coefs.tolist()), "_fold") for term_coefs in coefs.T
    )
    for name in feature_cols:
        by_level = {
            value: effect for (col, value), effect in zip(terms, effects) if col == name
        }
        log_odds += F.coalesce(lookup(F.col(name), by_level), F.lit(0.0))
    return log_odds


def _expit(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def imputed_literacy(persons: DataFrame) -> DataFrame:
    """Return ``observed_score``, if any, and predicted ``p_literate`` for each roster adult."""
    is_adult = in_module(MEMBERS) & F.col("age").between(*ADULT_AGES)
    features = {
        "age": F.col("age"),
        "sex": known_sex(),
        "residence": known_residence(),
        "schooling": known_schooling(),
    }
    adults = (
        with_literacy_score(persons)
        .where(has_complete_key() & (is_adult | F.col("score").isNotNull()))
        .groupBy(PERSON_KEY)
        .agg(
            F.max("score").alias("observed_score"),
            *(
                F.max(F.when(is_adult, value)).alias(name)
                for name, value in features.items()
            ),
        )
        .where(F.col("age").isNotNull())
    )
    predictors = {name: F.col(name) for name in features}
    # Nobody above the men's age limit is interviewed, so cap older adults at the last age band.
    predictors["age"] = F.floor(F.least("age", F.lit(MEN.ages[1])) / 5)
    with small_tasks(persons.sparkSession, persons):
        predicted = with_out_of_fold_probability(
            adults, F.col("observed_score"), predictors, ["survey_id"]
        )
    return predicted.select(
        *PERSON_KEY, "observed_score", F.col("chance").alias("p_literate")
    )


def evaluate_predictions(imputed: DataFrame) -> DataFrame:
    """Return one row of metrics comparing out-of-fold predictions with observed scores."""
    score = F.col("observed_score")
    probability = F.col("p_literate")
    return imputed.where(score.isNotNull()).agg(
        F.count("*").alias("n_observed"),
        F.avg((probability - score) ** 2).alias("mean_squared_error"),
        F.var_pop(score).alias("score_variance"),
        F.avg(probability - score).alias("bias"),
    )


def compute_response_weights(persons: DataFrame) -> DataFrame:
    """Estimate each eligible member's response propensity and weight respondents by its inverse."""
    is_member = in_module(MEMBERS)
    module_statuses = [
        F.struct(
            F.lit(module.code).alias("module"),
            F.bool_or(is_member & is_eligible(module)).alias("eligible"),
            F.bool_or(in_module(module)).alias("interviewed"),
        )
        for module in INTERVIEW_MODULES
    ]
    features = [
        F.min(F.when(is_member, F.col(n))).alias(n)
        for n in ("age", "residence", "schooling")
    ]
    fielded = materialize(
        persons.where(~is_member).select(SAMPLE_KEY).distinct(), "fielded"
    )
    eligible = (
        persons.where(has_complete_key())
        .groupBy(PERSON_KEY)
        .agg(F.array(*module_statuses).alias("roles"), *features)
        .select("*", F.inline("roles"))
        .where("eligible")
        .drop("roles", "eligible")
    )
    eligible = make_survey_lookup(fielded, SAMPLE_KEY, "left_semi")(eligible)
    is_male = in_module(MEN).cast("int")
    is_young = (F.col("age") < 25).cast("int")
    predictors = {
        "cell": 100 * is_male + 10 * is_young + F.coalesce(known_residence(), F.lit(0)),
        "schooling": 10 * is_male + known_schooling(),
    }
    propensity = F.greatest("chance", F.lit(MIN_RESPONSE_PROPENSITY))
    with small_tasks(persons.sparkSession, persons):
        predicted = with_out_of_fold_probability(
            eligible, F.col("interviewed"), predictors, SAMPLE_KEY
        )
    return predicted.select(
        *SAMPLE_KEY,
        *KEY_PARTS,
        "interviewed",
        propensity.alias("p_response"),
        F.when(F.col("interviewed"), 1 / propensity).alias("weight_factor"),
    )
