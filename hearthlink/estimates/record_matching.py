"""Probabilistic record linkage of interviews with broken keys to unmatched members in their cluster.

Agreement on sex, age and schooling is scored following Fellegi and Sunter (1969), with weights
estimated from interviews whose keys are intact. Those always agree on household, so the household
weight is estimated from interviews with broken keys, as a three-component mixture: the member is
in the stated household, anywhere in the cluster, or not on the roster.

Candidate pairs are never generated. Members are counted in blocks, one per subset of their field
values, and each interview probes at most 48 blocks that agree with it. The counts give its best
candidate and the exact total weight of all candidates, regardless of cluster size.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.functions.bits import fingerprint
from hearthlink.functions.persons import (
    has_complete_key,
    interviewed_sex,
    known_age,
    known_schooling,
    known_sex,
)
from hearthlink.operators.key_checks import parse_case_id
from hearthlink.operators.modules import RECORD_KEY
from hearthlink.relational import (
    anti_join,
    greatest_by,
    lookup_join,
    repartition_by_row_count,
)
from hearthlink.session import small_tasks
from hearthlink.settings import AGE_TOLERANCE, CLUSTER_KEY, PERSON_KEY
from hearthlink.storage.scratch import materialize

# Maximum absolute difference that still counts as partial agreement, per comparison field.
TOLERANCES = {"sex": 0, "age": AGE_TOLERANCE, "schooling": 0}

INTERVIEW = [*RECORD_KEY, "case_id", *TOLERANCES]
MEMBER_PLACE = ["member_household_no", "member_line_no"]
MEMBER = [*CLUSTER_KEY, *MEMBER_PLACE]
BLOCK = ["block_household", *(f"block_{name}" for name in TOLERANCES)]

# A match probability above 0.5 guarantees that no other candidate is as likely.
MIN_PROBABILITY = 0.5

# Each interview explodes into one row per probed block, and its task buffers all of those rows.
INTERVIEWS_PER_TASK = 20_000


@dataclass(frozen=True)
class FieldWeights:
    """Likelihood ratios for one comparison field.

    ``by_gap[g]`` applies at an absolute difference of g, and ``otherwise`` beyond the tolerance.
    """

    by_gap: list[float]
    otherwise: float


def match_unlinked_records(interviews: DataFrame, members: DataFrame) -> DataFrame:
    """Link unmatched interviews to members one-to-one, returning one row per link.

    ``match_weight`` is the log2 likelihood ratio of the comparison fields. ``match_probability`` is
    the posterior probability that the interview belongs to this member rather than another or none.
    When interviews compete for a member, the most probable link is kept and the others are
    rematched against the remaining members. A missing cluster number is parsed from the case id.
    Members of any age are candidates.
    """
    with small_tasks(members.sparkSession, interviews, members):
        return _match_records(interviews, members)


def unlinked_interviews(
    interviews: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Return interviews with neither an exact key match nor a link, along with the ``reason``."""
    deduped = _deduplicate_interviews(interviews)
    roster = members.filter(has_complete_key())
    unmatched = deduped.filter(has_complete_key()).join(roster, PERSON_KEY, "left_anti")
    to_link = unmatched.unionByName(
        _with_recovered_cluster(deduped.filter(~has_complete_key()))
    )
    unlinked = anti_join(
        to_link.distinct(), links.withColumn("sex", interviewed_sex()), INTERVIEW
    )
    reason = F.when(F.col("cluster_no").isNull(), "no_cluster").otherwise(
        "no_probable_member"
    )
    with small_tasks(members.sparkSession, interviews, members):
        return materialize(
            unlinked.select(*INTERVIEW, reason.alias("reason")), "unlinked"
        )


def _match_records(interviews: DataFrame, members: DataFrame) -> DataFrame:
    fields = _comparison_fields()
    roster = (
        members.filter(has_complete_key())
        .groupBy(PERSON_KEY)
        .agg(
            F.struct(*(F.max(value).alias(n) for n, value in fields.items())).alias(
                "member"
            )
        )
    )
    # Exclude incomplete keys from the join: they never match and would cause skew.
    deduped = _deduplicate_interviews(interviews)
    joined = materialize(
        roster.join(deduped.filter(has_complete_key()), PERSON_KEY, "full"), "paired"
    )
    incomplete = _with_recovered_cluster(deduped.filter(~has_complete_key()))

    weights = _estimate_field_weights(joined.dropna(subset=["member", "module"]))
    unmatched = joined.filter(F.col("member").isNull()).select(INTERVIEW)
    to_link = materialize(unmatched.unionByName(incomplete).distinct(), "seeking")
    candidates = joined.filter(F.col("module").isNull()).select(*PERSON_KEY, "member.*")
    candidates = candidates.toDF(*MEMBER, *TOLERANCES)

    scores = materialize(_score_candidates(to_link, candidates, weights), "evidence")
    priors = _estimate_match_priors(scores)
    links = None
    while True:
        proposed = _select_best_candidates(scores, *priors)
        accepted = greatest_by(proposed, MEMBER, ["match_probability"])
        links = materialize(
            accepted if links is None else links.unionByName(accepted), "links"
        )
        to_retry = materialize(
            anti_join(proposed, links, INTERVIEW).select(INTERVIEW), "outbid"
        )
        if to_retry.isEmpty():
            return links.drop("sex")
        remaining_candidates = candidates.join(links, MEMBER, "left_anti")
        scores = materialize(
            _score_candidates(to_retry, remaining_candidates, weights), "evidence"
        )


def _comparison_fields() -> dict[str, Column]:
    return {"sex": known_sex(), "age": known_age(), "schooling": known_schooling()}


def _deduplicate_interviews(interviews: DataFrame) -> DataFrame:
    fields = _comparison_fields() | {"sex": interviewed_sex()}
    return interviews.withColumns(fields).select(INTERVIEW).distinct()


def _with_recovered_cluster(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "cluster_no", F.coalesce("cluster_no", parse_case_id()["cluster_no"])
    )


def _estimate_field_weights(intact: DataFrame) -> dict[str, FieldWeights]:
    """Estimate each field's m/u likelihood ratios from exact key matches.

    m is the frequency of each absolute difference among true matches, and u is the probability
    that two interviews agree by chance.
    """
    comparisons = [
        F.struct(
            F.lit(name).alias("trait"),
            F.col(name).alias("value"),
            F.abs(F.col(name).cast("bigint") - F.col(f"member.{name}")).alias("gap"),
        )
        for name in TOLERANCES
    ]
    gaps = range(max(TOLERANCES.values()) + 1)
    field_stats = (
        intact.select(F.inline(F.array(*comparisons)))
        .dropna()
        .groupBy("trait", "value")
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(F.col("gap") == g).alias(f"n{g}") for g in gaps),
        )
        .groupBy("trait")
        .agg(
            F.sum("n").alias("n"),
            (F.sum(F.col("n") ** 2) / (F.sum("n") + 1) ** 2).alias("by_chance"),
            F.array(*(F.sum(f"n{gap}") for gap in gaps)).alias("at_gap"),
        )
    )
    weights = {
        name: FieldWeights([1.0] * (gap + 1), 1.0) for name, gap in TOLERANCES.items()
    }
    for row in field_stats.collect():
        tolerance = TOLERANCES[row.trait]
        m_probs = (np.array(row.at_gap[: tolerance + 1]) + 1) / (row.n + tolerance + 2)
        # Each nonzero difference covers two values, one on either side.
        u_probs = row.by_chance * np.array([1] + [2] * tolerance)
        disagreement_ratio = (1 - m_probs.sum()) / max(
            1 - u_probs.sum(), 1 - m_probs.sum()
        )
        agreement_ratios = np.maximum(m_probs / u_probs, disagreement_ratio)
        weights[row.trait] = FieldWeights(
            agreement_ratios.tolist(), float(disagreement_ratio)
        )
    return weights


def _score_candidates(
    to_link: DataFrame, candidates: DataFrame, weights: dict[str, FieldWeights]
) -> DataFrame:
    """Summarize each interview's household (``at_home``) and cluster (``in_cluster``) candidates."""
    to_link = repartition_by_row_count(
        to_link, INTERVIEW, to_link.count(), INTERVIEWS_PER_TASK
    )
    probes = to_link.withColumn("at_home", F.explode(F.lit([True, False])))
    probes = probes.withColumn(
        "block_household", F.when(F.col("at_home"), F.col("household_no"))
    )
    blocks = _build_member_blocks(candidates, probes)
    for name, weight in weights.items():
        probes = probes.select("*", F.inline(_blocking_values(name, weight)))

    # A member appears in every block it agrees with. To avoid double counting, each block
    # contributes only its gain over the disagreement ratio.
    ratio = math.prod(F.col(f"ratio_{name}") for name in TOLERANCES)
    gain = math.prod(F.col(f"gain_{name}") for name in TOLERANCES)
    summary = F.struct(
        F.max("n").alias("n"),
        (F.sum(F.col("n") * gain) / F.max("n")).alias("mean_ratio"),
        F.max(F.struct(ratio.alias("ratio"), *MEMBER_PLACE)).alias("best"),
    )
    return (
        probes.withColumn("block", fingerprint(*BLOCK))
        .join(blocks.hint("merge"), [*CLUSTER_KEY, "block"])
        .groupBy(*INTERVIEW, "at_home")
        .agg(summary.alias("summary"))
        .groupBy(INTERVIEW)
        .agg(
            F.max(F.when(F.col("at_home"), F.col("summary"))).alias("at_home"),
            F.max(F.when(~F.col("at_home"), F.col("summary"))).alias("in_cluster"),
        )
    )


def _build_member_blocks(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    """Count members per block within the probed households and clusters.

    The ``MEMBER_PLACE`` columns are only meaningful for single-member blocks.
    """

    def explode_with_wildcard(name: str) -> Column:
        return F.explode(
            F.array_distinct(F.array(F.col(name).cast("bigint"), F.lit(None)))
        )

    scope_key = fingerprint("block_household").alias("place")
    scopes = probes.select(*CLUSTER_KEY, scope_key).distinct()
    members = candidates.withColumn(
        "block_household", explode_with_wildcard("member_household_no")
    )
    members = lookup_join(
        members.select("*", scope_key), scopes, scopes.columns, "left_semi"
    )
    for name in TOLERANCES:
        members = members.withColumn(f"block_{name}", explode_with_wildcard(name))
    return members.groupBy(*CLUSTER_KEY, fingerprint(*BLOCK).alias("block")).agg(
        F.count("*").alias("n"), *(F.min(name).alias(name) for name in MEMBER_PLACE)
    )


def _blocking_values(name: str, weight: FieldWeights) -> Column:
    """Return the blocking key values to probe for one field, with null as a wildcard."""

    def make_probe(value: Column, ratio: float, gain: float) -> Column:
        return F.struct(
            value.cast("bigint").alias(f"block_{name}"),
            F.lit(ratio).alias(f"ratio_{name}"),
            F.lit(gain).alias(f"gain_{name}"),
        )

    probes = [make_probe(F.lit(None), weight.otherwise, weight.otherwise)]
    for offset in range(-TOLERANCES[name], TOLERANCES[name] + 1):
        ratio = weight.by_gap[abs(offset)]
        probes.append(
            make_probe(
                F.col(name).cast("bigint") + offset, ratio, ratio - weight.otherwise
            )
        )
    neutral_probes = F.array(make_probe(F.lit(None), 1.0, 1.0))
    return F.when(F.col(name).isNull(), neutral_probes).otherwise(F.array(*probes))


def _estimate_match_priors(scores: DataFrame) -> list[float]:
    """Estimate the three mixture priors by expectation-maximization over a bounded histogram."""
    means = [F.col(f"{scope}.mean_ratio") for scope in ("at_home", "in_cluster")]
    binned = [
        F.coalesce(F.exp(F.rint(4 * F.log(mean)) / 4), F.lit(0.0)) for mean in means
    ]
    histogram = np.array(
        sorted(scores.groupBy(*binned).count().collect()), float
    ).reshape(-1, 3)
    likelihoods = np.column_stack([histogram[:, :2], np.ones(len(histogram))])
    priors = np.full(3, 1 / 3)
    for _ in range(200):
        joint = likelihoods * priors
        counts = 1 + histogram[:, 2] @ (joint / joint.sum(axis=1, keepdims=True))
        priors = counts / counts.sum()
    return priors.tolist()


def _select_best_candidates(
    scores: DataFrame,
    household_prior: float,
    cluster_prior: float,
    unlisted_prior: float,
) -> DataFrame:
    """Return each interview's best candidate if its probability exceeds ``MIN_PROBABILITY``."""
    household = F.col("at_home")
    cluster = F.col("in_cluster")
    normalizer = (
        household_prior * F.coalesce(household["mean_ratio"], F.lit(0.0))
        + cluster_prior * cluster["mean_ratio"]
        + unlisted_prior
    )

    def make_candidate(best: Column, prior: Column) -> Column:
        return F.struct(
            F.bround(prior * best["ratio"] / normalizer, 9).alias("match_probability"),
            F.log2(best["ratio"]).alias("match_weight"),
            *(best[name].alias(name) for name in MEMBER_PLACE),
        )

    cluster_member_prior = cluster_prior / cluster["n"]
    best_candidate = F.greatest(
        make_candidate(
            household["best"], household_prior / household["n"] + cluster_member_prior
        ),
        make_candidate(cluster["best"], cluster_member_prior),
    )
    match_cols = [*MEMBER_PLACE, "match_weight", "match_probability"]
    return (
        scores.withColumn("choice", best_candidate)
        .select(*INTERVIEW, *(F.col("choice")[name].alias(name) for name in match_cols))
        .filter(F.col("match_probability") > MIN_PROBABILITY)
    )
