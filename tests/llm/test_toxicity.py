"""Tests for k-nearest-neighbour toxicity scoring. The insults are synthetic nonsense words."""

import random
import zlib
from functools import partial

import numpy as np
import pytest

from hearthlink.llm import queries
from hearthlink.llm.block_max import BlockMaxIndex
from hearthlink.llm.logistic import fit_sigmoid, sigmoid
from hearthlink.llm.neighbour_votes import (
    PRIOR_VOTE_WEIGHT,
    VOTE_POWER,
    KnnClassifier,
    TermCounts,
)
from hearthlink.llm.toxicity import (
    N_FOLDS,
    _out_of_fold_vote_shares,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    SCHEMAS,
    assert_columns_preserved,
    make_edge_case_documents,
    documents,
    append_insults,
    generate_prose,
    write_corpus,
)
from tests.support.builders import make_df


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs, labels = corpus
    return train_toxicity_model(
        make_df(spark, docs, SCHEMAS["documents"]),
        make_df(spark, labels, SCHEMAS["labels"]),
    )


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_index_search_matches_full_scan(k):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (1500, 60)) * (rng.random((1500, 60)) < 0.05) / 4
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix > 0], 60)
    for query in matrix[:100]:
        scores = matrix @ query
        expected = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i] > 0]
        top_ids, top_scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert list(top_ids) == expected and list(top_scores) == list(scores[expected])


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        np.arange(1280), np.zeros(1280, int), np.linspace(0.1, 1, 1280), 1
    )
    scanned, score_blocks = [], index._score_blocks
    monkeypatch.setattr(
        index, "_score_blocks", lambda *a: scanned.extend(a[2]) or score_blocks(*a)
    )
    assert list(index.search(np.array([0]), np.array([1.0]), 2)[0]) == [1279, 1278]
    assert len(scanned) == 16


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.random(50_000)
    fitted = fit_sigmoid(scores, rng.random(50_000) < sigmoid(6 * scores - 4))
    assert (fitted.slope, fitted.intercept) == pytest.approx((6, -4), abs=0.15)


def test_out_of_fold_vote_shares_match_full_scan(spark):
    rng = np.random.default_rng(0)
    n_texts = 80
    n_terms = 12
    matrix = rng.integers(1, 4, (n_texts, n_terms)) * (
        rng.random((n_texts, n_terms)) < 0.2
    )
    counts = TermCounts(*matrix.nonzero(), matrix[matrix > 0], n_texts)
    labels = rng.integers(0, 2, n_texts)
    idf = 1 + rng.random(n_terms)
    # The last fold has no examples.
    folds = rng.integers(0, N_FOLDS - 1, n_texts)
    term_masks = list(rng.random((2, n_terms, N_FOLDS + 1)) < 0.7)
    make_classifier = partial(KnnClassifier, labels=labels, idf=idf, k=n_texts)

    def reference_vote_share(mask: np.ndarray, i: int) -> float:
        vectors = (matrix > 0) * (1 + np.log(matrix.clip(1))) * idf * mask[:, folds[i]]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
        votes = (vectors @ vectors[i]) ** VOTE_POWER * (folds != folds[i])
        return votes @ labels / (votes.sum() + PRIOR_VOTE_WEIGHT)

    expected = np.array(
        [[reference_vote_share(mask, i) for i in range(n_texts)] for mask in term_masks]
    )
    assert _out_of_fold_vote_shares(
        spark, counts, folds, term_masks, make_classifier
    ) == pytest.approx(expected)


def test_job_classifies_held_out_rows_without_label_leakage(
    spark, corpus, corpus_dir, tmp_path
):
    docs, labels = corpus
    held_out = {
        doc_id for doc_id, *_ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, corpus_dir).collect()
    }
    assert (
        len(rows) == len(docs)
        and {doc_id for doc_id in rows if rows[doc_id].held_out} == held_out
    )
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    assert all(
        rows[doc_id].predicted == toxic
        for doc_id, _, toxic in labels[:-2]
        if doc_id in held_out
    )

    flipped = [
        (doc_id, 1, 1 - (toxic or 0) if doc_id in held_out else toxic)
        for doc_id, _, toxic in labels
    ]
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped)
    )
    assert {row.doc_id: row for row in rescored_df.collect()} == rows


def test_detects_toxicity_at_end_of_long_text_and_returns_evidence(
    spark, corpus, model
):
    rng = random.Random(5)
    long_text = generate_prose(rng, 50_000)
    docs = documents(
        spark, [append_insults(rng, long_text).upper() + "!", long_text, "", None]
    )
    toxic_row, *clean_rows = score_toxicity(docs, model).collect()
    assert toxic_row.score > 0.9 and all(row.score < 0.1 for row in clean_rows)
    toxic_ids = {doc_id for doc_id, _, label in corpus[1] if label}
    assert (
        len(toxic_row.evidence) == 15
        and {vote.doc_id for vote in toxic_row.evidence} <= toxic_ids
    )
    cosines = [vote.cosine for vote in toxic_row.evidence]
    assert cosines == sorted(cosines, reverse=True) and cosines[0] == pytest.approx(1)


def test_handles_duplicates_null_ids_and_column_collisions(spark, model):
    rows = score_toxicity(
        make_edge_case_documents(spark, "grobnik zibbit dulgar"), model
    ).collect()
    assert [row.score > 0.5 for row in rows] == [True] * 3 + [False] * 2
    assert_columns_preserved(rows, "score", "evidence")


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1, 0), (1, 1, 0)], 1 / 3)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    docs = make_edge_case_documents(spark, "some words")
    model = train_toxicity_model(docs, make_df(spark, labels, SCHEMAS["labels"]))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert scores == pytest.approx([score] * 5)
