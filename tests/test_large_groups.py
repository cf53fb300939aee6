"""Tests that splitting a large group does not change an operator's result."""

import numpy as np

from hearthlink.estimates.rates import count_households_by_literacy
from hearthlink.estimates.weights import trimmed_weights
from hearthlink.operators.archives import build_copy_history
from hearthlink.operators.kinship import resolve_mother_chains
from hearthlink.sources.tables import SCHEMAS
from tests.support.builders import PERSON_SCHEMA, day, make_df, make_person
from tests.support.compare import assert_rows


def test_resolves_mother_chains_in_large_household(spark):
    valid_links = {line: line - 1 for line in range(1, 1001)}
    cyclic_links = {line: line + 1 for line in range(2000, 2400)} | {
        2400: 2000,
        2500: 2200,
    }
    dangling_links = {line: line + 1 for line in range(3000, 3300)}
    rows = [
        make_person("hhm", line_no=n, mother_line=m)
        for n, m in (valid_links | cyclic_links | dangling_links).items()
    ]
    chains_df = resolve_mother_chains(make_df(spark, rows, PERSON_SCHEMA))
    assert_rows(
        chains_df.drop("survey_id", "cluster_no", "household_no"),
        [(line, "ok", 1, line - 1) for line in valid_links]
        + [(line, "loop", None, None) for line in cyclic_links]
        + [(line, "broken", None, None) for line in dangling_links],
    )


def test_counts_distinct_line_numbers_across_bigint_range(spark):
    line_numbers = [*range(-70, 200), 2**40, 2**63 - 1, -(2**63)]
    rows = [
        make_person("hhm", line_no=line)
        for line in [*line_numbers, *line_numbers, None]
    ]
    households_df = count_households_by_literacy(make_df(spark, rows, PERSON_SCHEMA))
    assert_rows(households_df, [("S", "unassessed", 1, len(line_numbers))])


def test_copy_history_for_archive_spanning_all_buckets(spark):
    copies = [
        (archive_id, "a.zip", day(0), bytes([archive_id // 3]))
        for archive_id in range(600)
    ]
    archives_df = make_df(
        spark, [*copies, (600, "b.zip", day(0), b"")], SCHEMAS["landed_archives"]
    )
    revisions = ["first"] + [
        "same" if archive_id % 3 else "changed" for archive_id in range(1, 600)
    ]
    assert_rows(
        build_copy_history(archives_df),
        [
            (n, "A.ZIP", n + 1, 1, revision, n == 599)
            for n, revision in enumerate(revisions)
        ],
    )


def test_weight_trimming_matches_iterative_capping_and_redistribution(spark):
    weights = np.unique(np.random.default_rng(0).lognormal(13, 1.5, 2000).astype(int))
    expected = weights.astype(float)
    cap = 3.5 * weights.mean()
    for _ in range(500):
        expected = np.minimum(cap, expected * weights.sum() / expected.sum())
    df = make_df(
        spark,
        [make_person("wo", weight=weight) for weight in weights.tolist()],
        PERSON_SCHEMA,
    )
    trimmed_df = trimmed_weights(df).select("weight", "trimmed_weight")
    assert_rows(trimmed_df, zip(weights.tolist(), expected.tolist()))
