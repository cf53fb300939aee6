"""A block-max inverted index for exact top-k cosine similarity search that skips most postings."""

import numpy as np

from hearthlink.llm.batches import lengths_to_offsets, concat_ranges

# Scores are rounded to this precision so that summation order cannot affect ties.
DECIMALS = 12


class BlockMaxIndex:
    """Posting lists for sparse non-negative vectors, split into blocks of consecutive vector IDs.

    The index stores each term's maximum weight per block, which gives an upper bound on the
    block's scores. A search visits blocks in descending order of that bound and stops when no
    remaining block can change the top k.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        n_blocks: int = 128,
    ):
        self._n_blocks = n_blocks
        term_block_ids = term_ids * n_blocks + vector_ids * n_blocks // (
            vector_ids.max(initial=0) + 1
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * n_blocks)
        )
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k vector IDs and their positive inner products; lower IDs win ties."""
        upper_bounds = (weights @ self._maxima[term_ids]) + 10.0**-DECIMALS
        pending_blocks = np.argsort(-upper_bounds, kind="stable")
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 16
        while len(pending_blocks):
            batch_ids, batch_scores = self._score_blocks(
                term_ids, weights, pending_blocks[:batch_size]
            )
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            pending_blocks = pending_blocks[
                upper_bounds[pending_blocks]
                > (scores[-1] if len(top_k) == k else 10.0**-DECIMALS)
            ]
            batch_size *= 2
        return top_ids, scores

    def _score_blocks(
        self, term_ids: np.ndarray, weights: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (term_ids[:, None] * self._n_blocks + block_ids).ravel()
        lengths = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = concat_ranges(self._starts[term_block_ids], lengths)
        products = self._weights[postings] * np.repeat(
            np.repeat(weights, len(block_ids)), lengths
        )
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(inverse, products).round(DECIMALS)
