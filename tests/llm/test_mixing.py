"""Tests for mixing sources according to target weights."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthlink.llm import queries
from hearthlink.llm.mixing import MixConfig, mix_sources
from hearthlink.llm.splitting_tree import hypergeometric, split_quotas
from tests.llm.corpus import (
    SCHEMAS,
    assert_columns_preserved,
    make_edge_case_documents,
    words_in,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_job_meets_capped_targets_with_whole_documents(spark, corpus, corpus_dir):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source, _ in corpus[0]:
        sizes[source] += len(words_in(text))
    targets = reference_targets(sizes)
    assert any(targets[source] == 3 * size for source, size in sizes.items())

    rows = sorted(queries.source_mix(spark, corpus_dir).collect())
    for row, (doc_id, text, _, source, _) in zip(rows, corpus[0], strict=True):
        assert row[:3] == (doc_id, len(words_in(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in [copies * row.size for copies in range(4)]
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=60)


def test_shards_are_balanced_mixed_and_independent_of_partitioning(spark):
    rows = [(n, "word " * 10, None, "ab"[n % 4 == 0], 0) for n in range(4000)]
    config = MixConfig({"a": 1, "b": 1}, block_words=20, blocks_per_shard=100)
    mixed = mix_sources(make_df(spark, rows, SCHEMAS["documents"]), config).toArrow()
    shards = defaultdict(list)
    for row in mixed.to_pylist():
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(20))
    for shard_rows in shards.values():
        assert sorted(row["position"] for row in shard_rows) == list(range(200))
        assert 60 < sum(row["source"] == "a" for row in shard_rows) < 140
    copies = Counter(zip(mixed["source"].to_pylist(), mixed["copy_no"].to_pylist()))
    assert copies == {("a", 0): 2000, ("b", 0): 1000, ("b", 1): 1000}

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_rows(
        mix_sources(make_df(session, rows[::-1], SCHEMAS["documents"]), config), mixed
    )


def test_samples_follow_hypergeometric_distribution(spark):
    total, successes, draws, n = 30, 12, 22, 20_000
    sample_col = hypergeometric(
        *(F.lit(x).cast("long") for x in (total, successes, draws)), F.col("id")
    )
    observed = dict(
        spark.range(n).select(sample_col.alias("k")).groupBy("k").count().collect()
    )
    assert min(observed) >= draws + successes - total
    for k in range(successes + 1):
        n_outcomes = math.comb(successes, k) * math.comb(total - successes, draws - k)
        assert observed.get(k, 0) / n == pytest.approx(
            n_outcomes / math.comb(total, draws), abs=0.012
        )


def test_split_quotas_assigns_each_item_once_with_full_shuffle_variance(spark):
    quotas, n_shards = [20_000, 0, 9_000, 1_001], 300
    ranges = (
        split_quotas(spark, quotas, n_shards, seed=3).toPandas().sort_values("first")
    )
    for kind, group in ranges.groupby("kind"):
        assert [*group["first"], quotas[kind]] == [0, *group["n_items"].cumsum()]
    sizes = ranges.groupby("shard")["n_items"].sum()
    assert list(sizes.index) == list(range(n_shards)) and set(sizes) == {100, 101}
    variance = np.var(ranges[ranges["kind"] == 0]["n_items"])
    assert variance == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.25)


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    rows = mix_sources(
        make_edge_case_documents(spark, "a b c"), MixConfig({"web": 1}, share=2)
    ).collect()
    copies = Counter((row.doc_id, row.copy_no) for row in rows)
    assert copies == {(1, 0): 2, (1, 1): 2, (None, 0): 1, (None, 1): 1}
    assert_columns_preserved(rows, "size", "shard", "position")
