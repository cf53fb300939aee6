"""Weighted k-nearest-neighbour classification over TF-IDF vectors."""

from dataclasses import dataclass

import numpy as np

from hearthlink.llm.block_max import BlockMaxIndex

# Each neighbour's vote is weighted by its cosine similarity raised to this power.
VOTE_POWER = 2
# Weight of the prior for label 0, so that a few distant neighbours can't determine the result.
PRIOR_VOTE_WEIGHT = 0.25


@dataclass(frozen=True)
class TermCounts:
    """Sparse term counts for ``n_texts`` texts, with entries sorted by text and term."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_texts: int

    def only(self, mask: np.ndarray) -> "TermCounts":
        """Return the entries selected by ``mask``."""
        columns = self.texts, self.terms, self.counts
        return TermCounts(*(column[mask] for column in columns), self.n_texts)

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Compute TF-IDF weights with sublinear term frequency, L2-normalized per text."""
        weights = (1 + np.log(self.counts)) * idf[self.terms]
        return weights / np.sqrt(np.bincount(self.texts, weights**2))[self.texts]


@dataclass(frozen=True)
class KnnVotes:
    """Each text's vote share for label 1, its k neighbours and their cosine similarities.

    A similarity of zero marks a missing neighbour.
    """

    shares: np.ndarray
    neighbours: np.ndarray
    cosines: np.ndarray


class KnnClassifier:
    """A k-nearest-neighbour text classifier backed by an index of labelled examples."""

    def __init__(
        self, examples: TermCounts, labels: np.ndarray, idf: np.ndarray, k: int
    ):
        self.labels, self._idf, self._k = labels, idf, k
        self._index = BlockMaxIndex(
            examples.texts, examples.terms, examples.weights(idf), len(idf)
        )

    def vote(self, queries: TermCounts) -> KnnVotes:
        """Find each text's nearest neighbours and aggregate their weighted votes."""
        neighbours = np.zeros((queries.n_texts, self._k), np.int64)
        similarities = np.zeros(neighbours.shape)
        positive_votes = np.zeros(queries.n_texts)
        weights = queries.weights(self._idf)
        text_ids, starts = np.unique(queries.texts, return_index=True)
        for text_id, text_slice in zip(
            text_ids, map(slice, starts, [*starts[1:], None])
        ):
            hits, scores = self._index.search(
                queries.terms[text_slice], weights[text_slice], self._k
            )
            neighbours[text_id, : len(hits)], similarities[text_id, : len(hits)] = (
                hits,
                scores,
            )
            positive_votes[text_id] = scores**VOTE_POWER @ self.labels[hits]
        total_votes = (similarities**VOTE_POWER).sum(axis=1) + PRIOR_VOTE_WEIGHT
        return KnnVotes(positive_votes / total_votes, neighbours, similarities)
