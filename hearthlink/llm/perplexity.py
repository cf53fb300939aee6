"""Score documents with a hierarchical Pitman-Yor model, averaged over sampled seating arrangements.

The model is as large as its corpus and is never broadcast. Each chunk sends the shards one lookup
per distinct word and bigram, so frequent words and bigrams don't cause skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.llm import blocks
from hearthlink.llm.batches import lengths_to_offsets
from hearthlink.llm.blocks import Blocks, Inbox
from hearthlink.llm.language_model import LanguageModel, ModelSummary
from hearthlink.llm.token_chunks import Chunk, Bigrams

_SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, unigram_score double, score double
"""


def score_documents(chunks: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document from ``chunk_documents``, one row per document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
    (the log10 probability of the text), ``perplexity`` and ``unigram_score`` (a unigram baseline
    with add-one smoothing). The parent distribution's out-of-vocabulary probability is split evenly
    across V + 1 unseen words, where V is the vocabulary size.

    Null or empty text is scored as just the end token, and long text is never truncated. Duplicate
    rows and rows with a null id are each counted and scored, and identical texts score the same.
    Empty input gives no rows. Without training text, every score is 0. Other columns are ignored.
    """
    word_requests = blocks.flat_map(
        chunks, partial(_request_word_counts, model.n_shards)
    )
    bigram_requests = blocks.flat_map(
        chunks, partial(_request_bigram_counts, model.n_shards)
    )
    word_requests = word_requests.union(
        blocks.filter_by_kind(model.seatings, "word_seating")
    )
    bigram_requests = bigram_requests.union(
        blocks.filter_by_kind(model.seatings, "pair_seating")
    )
    n_samples = len(model.summary.parent_customers)
    word_responses = blocks.cogroup_to_blocks(
        model.words, word_requests, partial(_serve_word_lookups, n_samples)
    )
    responses = word_responses.union(
        blocks.cogroup_to_blocks(
            model.pairs, bigram_requests, partial(_serve_bigram_lookups, n_samples)
        )
    )
    scores = blocks.cogroup_to_rows(
        chunks, responses, partial(_score_chunk, model.summary), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _request_word_counts(
    n_shards: int, origin: int, columns: list[np.ndarray]
) -> Blocks:
    return blocks.scatter("questions", origin, n_shards, Chunk(*columns).hashes)


def _request_bigram_counts(
    n_shards: int, origin: int, columns: list[np.ndarray]
) -> Blocks:
    chunk = Chunk(*columns)
    return blocks.scatter("questions", origin, n_shards, chunk.pairs(chunk.tokens).keys)


def _get_stored_columns(inbox: Inbox, kind: str) -> list[np.ndarray]:
    return inbox[kind].values if kind in inbox else [np.zeros(0, np.int64)] * 2


def _serve_lookups(
    inbox: Inbox, kind: str, keys: np.ndarray, *columns: np.ndarray
) -> Iterator[Blocks]:
    """Reply with the values of the requested keys, using zeros for missing keys."""
    if requests := inbox.get("questions"):
        (requested_keys,) = requests.values
        indices = keys.searchsorted(requested_keys)
        indices[np.append(keys, 0)[indices] != requested_keys] = len(keys)
        yield requests.reply(
            kind, *(np.append(column, 0)[indices] for column in columns)
        )


def _serve_word_lookups(n_samples: int, _shard: int, inbox: Inbox) -> Iterator[Blocks]:
    context_reuses, word_reuses = (
        np.split(column, n_samples)
        for column in _get_stored_columns(inbox, "word_seating")
    )
    return _serve_lookups(
        inbox,
        "words",
        *_get_stored_columns(inbox, "words"),
        *context_reuses,
        *word_reuses,
    )


def _serve_bigram_lookups(
    n_samples: int, _shard: int, inbox: Inbox
) -> Iterator[Blocks]:
    keys, counts = _get_stored_columns(inbox, "pairs")
    table_reuses = np.zeros_like(counts)
    table_reuses[counts > 1] = sum(
        np.split(_get_stored_columns(inbox, "pair_seating")[0], n_samples)
    )
    return _serve_lookups(inbox, "pairs", keys, counts, table_reuses)


def _score_chunk(model: ModelSummary, _shard: int, inbox: Inbox) -> pa.Table:
    chunk = Chunk(*inbox["chunk"].values)
    bigrams = chunk.pairs(chunk.tokens)
    word_counts, *table_reuses = inbox.pop("words").values
    bigram_probs = _predictive_probabilities(
        model, bigrams, word_counts, table_reuses, *inbox.pop("pairs").values
    )
    unigram_probs = (word_counts + 1) / (model.n_tokens + model.n_words + 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(chunk.lengths)[:-1])

    return pa.table(
        {
            "doc_id": pa.array(chunk.doc_ids, mask=chunk.unnamed > 0),
            "held_out": chunk.held_out > 0,
            "n_tokens": chunk.lengths,
            "n_known": sum_by_document(np.sign(word_counts)[chunk.tokens]),
            "unigram_score": sum_by_document(np.log10(unigram_probs)[chunk.tokens]),
            "score": sum_by_document(np.log10(bigram_probs)[bigrams.of_token]),
        }
    )


def _predictive_probabilities(
    model: ModelSummary,
    bigrams: Bigrams,
    word_counts: np.ndarray,
    table_reuses: list[np.ndarray],
    bigram_counts: np.ndarray,
    bigram_reuses: np.ndarray,
) -> np.ndarray:
    """Compute P(word | context) for each bigram, averaged over the seating arrangements.

    The reuse arrays count customers who joined an existing table in the Chinese restaurant process.
    """
    context_prior = model.contexts
    parent_prior = model.parent
    n_samples = len(model.parent_customers)
    oov_weight = (parent_prior.strength + parent_prior.discount * model.n_words) / (
        model.n_words + 1
    )
    weight = bigram_counts - context_prior.discount * (
        bigram_counts - bigram_reuses / n_samples
    )
    samples = zip(
        table_reuses[:n_samples], table_reuses[n_samples:], model.parent_customers
    )
    for context_reuses, word_reuses, n_customers in samples:
        parent_probs = np.where(
            word_counts > 0,
            word_counts - word_reuses - parent_prior.discount,
            oov_weight,
        )
        parent_probs /= (parent_prior.strength + n_customers) * n_samples
        backoff_weights = context_prior.strength + context_prior.discount * (
            word_counts - context_reuses
        )
        weight += backoff_weights[bigrams.contexts] * parent_probs[bigrams.words]
    return weight / (context_prior.strength + word_counts[bigrams.contexts])
