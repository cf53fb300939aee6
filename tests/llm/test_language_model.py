"""Tests for the hierarchical Pitman-Yor language model: sampler, probabilities and scoring job."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthlink.llm import blocks, queries, seating, token_chunks
from hearthlink.llm.language_model import train_language_model
from hearthlink.llm.perplexity import score_documents
from hearthlink.llm.seating import sample_table_counts, log_stirling_numbers
from hearthlink.llm.token_chunks import chunk_documents
from tests.llm.corpus import make_edge_case_documents, documents, lower_ascii, words_in
from tests.support.compare import assert_rows

END_TOKEN = " "


def tokenize(text: str | None) -> list[str]:
    return [*words_in(lower_ascii(text)), END_TOKEN]


def test_job_matches_reference_counts_and_beats_unigram_baseline(
    spark, texts, corpus_dir
):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        t
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for t in tokenize(text)
    )
    n, expected = counts.total(), []
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (n + len(counts) + 1)) for count in freqs
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(freqs),
                np.count_nonzero(freqs),
                n,
                base_score,
            )
        )

    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.8 * sum(
        row.base_score for row in held_out_rows
    )


def test_conditional_probabilities_sum_to_one(spark):
    """Check normalization using only document scores.

    For all u and w, p("u w") / p("w") = p(w | u) p(u | start) / p(w | start).
    """
    training = ["a b a b a c", "b b a", "c a b a b", "a", "A B"] * 3
    words = ["a", "b", "c", "unseen"]
    probes = ["", *words, *map(" ".join, product(words, words))]
    docs = documents(spark, [*training, *probes]).repartition(3)
    chunks = chunk_documents(docs, F.col("doc_id") >= len(training))
    model = train_language_model(chunks, burn_in=1, n_samples=2, tokens_per_shard=9)
    scores = sorted(score_documents(chunks, model).filter("held_out").collect())
    p = {probe: 10**row.score for probe, row in zip(probes, scores, strict=True)}

    # An unseen context backs off to the parent distribution, whose out-of-vocabulary (OOV)
    # probability has a closed form.
    summary = model.summary
    parent = model.summary.parent
    p_oov = [
        (parent.strength + 4 * parent.discount) / (1 + n)
        for n in summary.parent_customers
    ]
    multiplicity = {"a": 1, "b": 1, "c": 1, "unseen": summary.n_words + 1}
    assert model.n_shards > summary.n_words == 4
    assert p["unseen unseen"] / p["unseen"] == pytest.approx(
        np.mean(p_oov) / multiplicity["unseen"]
    )

    # Solve for p(w | start). If every context's distribution is normalized, this one must be too.
    ratios = np.array(
        [[multiplicity[w] * p[f"{u} {w}"] / p[w] for w in words] for u in words]
    )
    p_given_start = np.linalg.solve(np.eye(4) - ratios, [p[u] for u in words])
    assert p[""] + p_given_start @ list(multiplicity.values()) == pytest.approx(
        1, abs=1e-9
    )


def test_scores_are_independent_of_chunk_size_and_compression(
    spark, texts, monkeypatch
):
    def train_and_score(docs):
        chunks = chunk_documents(docs, F.col("doc_id") % 5 == 0)
        model = train_language_model(
            chunks, burn_in=1, n_samples=1, tokens_per_shard=30_000
        )
        return score_documents(chunks, model).toArrow()

    docs = documents(spark, texts.values())
    baseline = train_and_score(docs.coalesce(1))
    monkeypatch.setattr(token_chunks, "CHUNK_BYTES", 50_000)
    monkeypatch.setattr(blocks, "MIN_COMPRESSED_VALUES", 600)
    assert_rows(train_and_score(docs.repartition(3)), baseline)


def test_gibbs_sampler_converges_to_exact_table_count_posterior():
    discount = 0.6
    strength = 1.0
    parent_probs = np.array([0.3, 0.05])
    n = 100_000
    exact = Counter({(0, 0): 1.0})
    for position, word in enumerate(words := [0, 0, 1, 0, 1, 0]):
        previous, exact = exact, Counter()
        for tables, weight in previous.items():
            exact[tables] += weight * (
                words[:position].count(word) - discount * tables[word]
            )
            next_state = tuple(t + (w == word) for w, t in enumerate(tables))
            exact[next_state] += (
                weight * (strength + discount * sum(tables)) * parent_probs[word]
            )

    rng, tables = np.random.default_rng(0), np.ones((n, 2))
    for _ in range(8):
        table_weights = (
            rng.gamma(strength / discount + tables.sum(axis=1))[:, None] * parent_probs
        )
        tables = sample_table_counts(
            np.tile([4, 2], n), table_weights.ravel(), discount, rng
        ).reshape(n, 2)
    sampled = Counter(map(tuple, tables.tolist()))
    for state, weight in exact.items():
        assert sampled[state] / n == pytest.approx(weight / exact.total(), abs=0.006)


@pytest.mark.parametrize("appeal", [1e-9, 8.0, 100.0, 3000.0, 1e12])
def test_large_count_approximation_matches_exact_distribution(appeal):
    n_customers = seating.MAX_TABULATED + 1
    discount = 0.8
    counts = np.arange(n_customers + 1)
    log_weights = log_stirling_numbers(discount, n_customers)[
        n_customers
    ] + counts * np.log(discount * appeal)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(counts, weights=weights)
    std = np.sqrt(np.average((counts - mean) ** 2, weights=weights))
    ones = np.ones(20_000, np.int64)
    samples = sample_table_counts(
        n_customers * ones, appeal * ones, discount, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, abs=0.3 * std + 1e-3)
    assert samples.std() == pytest.approx(std, rel=0.15, abs=0.01)


def test_handles_duplicates_null_ids_column_collisions_and_empty_training_set(spark):
    chunks = chunk_documents(make_edge_case_documents(spark, "a b"), F.lit(True))
    scores = score_documents(
        chunks, train_language_model(chunks, burn_in=1, n_samples=1)
    )
    token_counts = [(1, 3), (1, 3), (None, 3), (2, 1), (None, 1)]
    assert_rows(
        scores, [(doc_id, True, n, 0, 0.0, 0.0, 1.0) for doc_id, n in token_counts]
    )
