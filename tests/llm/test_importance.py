"""Tests for importance resampling."""

import math
import re
from collections import Counter

import pytest

from hearthlink.llm import queries
from hearthlink.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    add_importance_weights,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows


def extract_ngrams(text: str | None) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    return [*tokens, *zip(tokens, tokens[1:])]


def test_log_weights_match_ngram_log_likelihood_ratios(spark):
    target = ["the cat sat.", "the dog sat, and the cat left."]
    raw = [*target, "BUY!! BUY!! now", "the café", "", None]
    n_buckets = 100_003
    raw_counts, target_counts = (
        Counter(g for t in texts for g in extract_ngrams(t)) for texts in (raw, target)
    )

    def log_ratio(ngram) -> float:
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + n_buckets * p_raw)
            / (target_counts.total() + n_buckets)
            / p_raw
        )

    docs = documents(spark, raw)
    weighted_df = add_importance_weights(
        docs, fit_log_ratios(docs, documents(spark, target), n_buckets)
    )
    expected = [(text, math.fsum(map(log_ratio, extract_ngrams(text)))) for text in raw]
    assert_rows(weighted_df.select("text", "log_weight"), expected)


def test_gumbel_top_k_samples_k_rows_proportionally_to_weight(spark):
    df = spark.range(90_000).selectExpr("id AS doc_id", "ln(id % 3 + 1) AS log_weight")
    counts_df = gumbel_top_k(df, 3000).filter("kept").groupBy("log_weight").count()
    counts = [n for _, n in sorted(counts_df.collect())]
    assert sum(counts) == 3000 and counts == pytest.approx([500, 1000, 1500], rel=0.12)


@pytest.mark.parametrize(("k", "kept"), [(0, [False] * 3), (9, [True, True, False])])
def test_gumbel_top_k_handles_extreme_k_and_null_weights(spark, k, kept):
    df = make_df(
        spark, [(0, 1.0), (1, -1e9), (2, None)], "doc_id long, log_weight double"
    )
    assert_rows(gumbel_top_k(df, k).select("doc_id", "kept"), enumerate(kept))


def test_job_selection_matches_quality_labels_on_held_out_documents(
    spark, corpus, corpus_dir
):
    rows = {
        row.doc_id: row
        for row in queries.quality_selection(spark, corpus_dir).collect()
    }
    correct = [
        rows[doc_id].kept == label
        for doc_id, label, _ in corpus[1][:-2]
        if rows[doc_id].held_out
    ]
    assert (
        len(rows) == len(corpus[0])
        and len(correct) > 50
        and sum(correct) >= 0.95 * len(correct)
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_target(spark):
    docs = make_edge_case_documents(spark, "some words")
    rows = gumbel_top_k(
        add_importance_weights(docs, fit_log_ratios(docs, docs.limit(0))), 2
    ).collect()
    assert [row.log_weight for row in rows] == [0] * 5
    assert len({(row.doc_id, row.kept) for row in rows}) == 3
    assert sum(row.kept for row in rows) in (2, 3)
    assert_columns_preserved(rows, "log_weight", "sampling_key", "kept")
