"""Train a hierarchical Pitman-Yor bigram model on a full corpus by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each of its tables sends one customer to a parent restaurant shared by all
contexts. The parent draws new words from an open vocabulary, so it has one table per word.

Words and bigrams are pre-aggregated per chunk and then sharded by their own hashes, so even the
most frequent word's restaurant is spread across all shards. A Gibbs sweep has two steps:

1. Given the table counts, the word shards sample each restaurant's auxiliary variable and each
   word's probability under the parent.
2. Given those samples, the bigram shards sample each bigram's table count.

A bigram seen once has exactly one table, so only repeated bigrams are sampled. Shards exchange
counts of *joiners*, customers seated at an existing table: tables = customers - joiners.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from hearthlink.llm import blocks
from hearthlink.llm.batches import Ragged, hash_bigrams
from hearthlink.llm.blocks import Blocks, Inbox
from hearthlink.llm.ranking import get_shuffle_partitions
from hearthlink.llm.seating import sample_table_counts, estimate_discount
from hearthlink.llm.token_chunks import Chunk
from hearthlink.relational import union_all
from hearthlink.session import eager_shuffle_cleanup
from hearthlink.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_bucketed,
)

# Per-shard masses are summed as integer multiples of this unit, so the sum is order-independent.
_MASS_UNIT = 2**-14


@dataclass(frozen=True)
class LevelParams:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float


@dataclass(frozen=True)
class ModelSummary:
    """Corpus statistics and model hyperparameters.

    ``parent_customers`` holds the total table count across all contexts for each sampled seating.
    """

    n_tokens: int
    n_words: int
    contexts: LevelParams
    parent: LevelParams
    parent_customers: tuple[int, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Corpus counts and sampled seating arrangements, stored as DataFrames of blocks."""

    words: DataFrame
    pairs: DataFrame
    seatings: DataFrame
    n_shards: int
    summary: ModelSummary


@dataclass(frozen=True)
class _Sweep:
    """Parameters of one Gibbs sweep. Burn-in sweeps have a negative ``number``.

    ``total_mass`` normalizes the masses sampled in the previous sweep into parent probabilities.
    """

    number: int
    seed: int
    n_shards: int
    contexts: LevelParams
    parent: LevelParams
    total_mass: float = 0.0

    def chance(self, shard: int, step: int) -> np.random.Generator:
        """Return a deterministically seeded RNG, so a retried task draws the same values."""
        return np.random.default_rng([self.seed, self.number % 2**32, shard, step])


def train_language_model(
    chunks: DataFrame,
    burn_in: int = 4,
    n_samples: int = 3,
    strength: float = 1.0,
    tokens_per_shard: int = 2_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on all tokens in ``chunks`` except those of held-out documents, without pruning.

    The seatings of ``n_samples`` sweeps are kept after ``burn_in`` sweeps. Each level's discount is
    estimated from its counts of counts. The model depends on the seed, but not on the partitioning.
    """
    if n_samples < 1 or burn_in < 1:
        raise ValueError("the sampler needs a sweep of burn-in and a sample")
    spark = chunks.sparkSession
    with eager_shuffle_cleanup(spark):
        (n_tokens,) = blocks.sum_over_blocks(
            chunks, lambda b: [len(Chunk(*b.values).training_tokens())], 1
        )
        n_shards = n_tokens // tokens_per_shard + 1
        n_buckets = min(2 * n_shards - 1, get_shuffle_partitions(spark))

        def materialize_by_shard(df: DataFrame, label: str) -> DataFrame:
            return materialize_bucketed(df, label, "shard", n_buckets)

        def aggregate_counts(
            count_fn: Callable, merge_fn: Callable, label: str
        ) -> DataFrame:
            counts = blocks.flat_map(chunks, partial(count_fn, n_shards)).repartition(
                n_buckets, "shard"
            )
            return materialize_by_shard(blocks.map_shards(counts, merge_fn), label)

        words = aggregate_counts(_count_words, _merge_word_counts, "words")
        bigrams = aggregate_counts(_count_bigrams, _merge_bigram_counts, "pairs")
        repeated_bigrams = materialize_by_shard(
            blocks.filter_by_kind(bigrams, "repeats"), "repeats"
        )
        bigrams = blocks.filter_by_kind(bigrams, "pairs")
        n_words, *word_count_of_counts = blocks.sum_over_blocks(
            words, _count_of_counts, 3
        )
        _, *bigram_count_of_counts = blocks.sum_over_blocks(
            bigrams, _count_of_counts, 3
        )
        context_params = LevelParams(
            estimate_discount(*bigram_count_of_counts), strength
        )
        parent_params = LevelParams(estimate_discount(*word_count_of_counts), strength)

        first_sweep = _Sweep(-burn_in, seed, n_shards, context_params, parent_params)
        seatings = _run_sampler(words, repeated_bigrams, first_sweep, n_samples)
        drop_materialized(repeated_bigrams)
        word_seatings = blocks.filter_by_kind(seatings, "word_seating")
        joiners = blocks.sum_over_blocks(
            word_seatings, partial(_count_joiners_by_sample, n_samples), n_samples
        )
    summary = ModelSummary(
        n_tokens,
        n_words,
        context_params,
        parent_params,
        tuple(n_tokens - n for n in joiners),
    )
    return LanguageModel(words, bigrams, seatings, n_shards, summary)


def _run_sampler(
    words: DataFrame, repeated_bigrams: DataFrame, first_sweep: _Sweep, n_samples: int
) -> DataFrame:
    """Run the Gibbs sweeps, each starting from the materialized result of the previous one."""
    results, mass = [], 0
    for number in range(first_sweep.number, n_samples):
        sweep = replace(first_sweep, number=number, total_mass=mass * _MASS_UNIT)
        draws = blocks.filter_by_kind(results[-1] if results else words, "draws")
        bigram_samples = blocks.cogroup_to_blocks(
            repeated_bigrams, draws, partial(_sample_bigram_tables, sweep)
        )
        sweep_result = blocks.cogroup_to_blocks(
            words, bigram_samples, partial(_sample_word_params, sweep)
        )
        results.append(materialize(sweep_result, "sweep"))
        (mass,) = blocks.sum_over_blocks(
            blocks.filter_by_kind(results[-1], "mass"), lambda block: block.values[0], 1
        )
        if first_sweep.number < number <= 0:
            drop_materialized(results.pop(0))
    seatings = blocks.filter_by_kind(union_all(results), "word_seating", "pair_seating")
    seatings = materialize(seatings, "seatings")
    for result in results:
        drop_materialized(result)
    return seatings


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _count_of_counts(block: Blocks) -> list[int]:
    _, counts = block.values
    return [len(counts), np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)]


def _count_joiners_by_sample(n_samples: int, block: Blocks) -> np.ndarray:
    return (np.arange(n_samples) == block.origins[0]) * block.values[0].sum()


def _dictionary_encode_bigrams(
    contexts: np.ndarray, words: np.ndarray
) -> list[np.ndarray]:
    """Encode bigrams as a dictionary of distinct words plus context and word indices into it."""
    dictionary, indices = np.unique(np.append(contexts, words), return_inverse=True)
    return [dictionary, *indices.reshape(2, -1)]


def _count_words(n_shards: int, origin: int, columns: list[np.ndarray]) -> Blocks:
    chunk = Chunk(*columns)
    counts = np.bincount(chunk.training_tokens(), minlength=len(chunk.hashes))
    return blocks.scatter(
        "counts", origin, n_shards, chunk.hashes[counts > 0], counts[counts > 0]
    )


def _merge_word_counts(shard: int, inbox: Inbox) -> Iterator[Blocks]:
    hashes, counts = inbox["counts"].values
    hashes, indices = np.unique(hashes, return_inverse=True)
    yield blocks.make_block(
        "words", shard, shard, hashes, _sum_by_index(indices, counts, len(hashes))
    )


def _count_bigrams(n_shards: int, origin: int, columns: list[np.ndarray]) -> Blocks:
    """Count a chunk's bigrams, dictionary-encoding each block against its distinct word hashes."""
    chunk = Chunk(*columns)
    bigrams = chunk.pairs(chunk.training_tokens())
    n_words = len(chunk.hashes)
    scattered = blocks.scatter("counts", origin, n_shards, bigrams.keys)
    block_ids = scattered.columns[0].owners
    offsets = scattered.columns[0].offsets
    dictionary, *indices = _dictionary_encode_bigrams(
        *(block_ids * n_words + [bigrams.contexts, bigrams.words])
    )
    starts = dictionary.searchsorted(np.arange(len(offsets)) * n_words)
    entries = [
        *(column - starts[block_ids] for column in indices),
        np.bincount(bigrams.of_token),
    ]
    context_order = np.argsort(indices[0])
    hashes = Ragged(chunk.hashes[dictionary % n_words], starts)
    return replace(
        scattered,
        columns=[
            hashes,
            *(Ragged(column[context_order], offsets) for column in entries),
        ],
    )


def _decode_bigrams(encoded: Blocks) -> list[np.ndarray]:
    hashes, *indices, counts = encoded.columns
    starts = hashes.offsets[counts.owners]
    return [
        *(hashes.values[starts + column.values] for column in indices),
        counts.values,
    ]


def _merge_bigram_counts(shard: int, inbox: Inbox) -> Iterator[Blocks]:
    contexts, words, counts = _decode_bigrams(inbox.pop("counts"))
    keys, indices = np.unique(hash_bigrams(contexts, words), return_inverse=True)
    counts = _sum_by_index(indices, counts, len(keys))
    yield blocks.make_block("pairs", shard, shard, keys, counts)
    representative_indices = np.zeros(len(keys), np.int64)
    representative_indices[indices] = np.arange(len(indices))
    repeated_indices = representative_indices[counts > 1]
    encoded = _dictionary_encode_bigrams(
        contexts[repeated_indices], words[repeated_indices]
    )
    yield blocks.make_block("repeats", shard, shard, *encoded, counts[counts > 1])


def _sample_bigram_tables(sweep: _Sweep, shard: int, inbox: Inbox) -> Iterator[Blocks]:
    """Sample table counts for a shard's repeated bigrams and send joiner counts to word shards."""
    hashes, contexts, words, customers = inbox["repeats"].values
    discount = sweep.contexts.discount
    if "draws" in inbox:
        auxiliary, mass = (column.view(np.float64) for column in inbox["draws"].values)
        new_table_weights = auxiliary[contexts] * mass[words] / sweep.total_mass
        tables = sample_table_counts(
            customers, new_table_weights, discount, sweep.chance(shard, 0)
        )
    else:
        tables = np.rint(customers**discount).astype(np.int64)
    joiners = customers - tables
    yield blocks.make_block("pair_seating", shard, sweep.number, joiners)
    joiners_by_word = (
        _sum_by_index(indices, joiners, len(hashes)) for indices in (contexts, words)
    )
    yield blocks.scatter("joiners", shard, sweep.n_shards, hashes, *joiners_by_word)


def _sample_word_params(sweep: _Sweep, shard: int, inbox: Inbox) -> Iterator[Blocks]:
    """Sample each word's auxiliary variable as a context and its unnormalized parent mass."""
    if "pair_seating" in inbox:
        yield inbox["pair_seating"]
    if "words" not in inbox:
        return
    hashes, counts = inbox["words"].values
    received_hashes, *joiners = (
        inbox["joiners"].values if "joiners" in inbox else [hashes[:0]] * 3
    )
    indices = hashes.searchsorted(received_hashes)
    context_joiners, word_joiners = (
        _sum_by_index(indices, column, len(hashes)) for column in joiners
    )
    yield blocks.make_block(
        "word_seating", shard, sweep.number, context_joiners, word_joiners
    )

    rng = sweep.chance(shard, 1)
    context_params = sweep.contexts
    parent_params = sweep.parent
    auxiliary = rng.gamma(
        context_params.strength / context_params.discount + counts - context_joiners
    )
    mass = rng.gamma(counts - word_joiners - parent_params.discount)
    unseen_mass = rng.gamma(
        parent_params.strength / sweep.n_shards + parent_params.discount * len(hashes)
    )
    yield blocks.make_block(
        "mass", shard, shard, np.rint([(mass.sum() + unseen_mass) / _MASS_UNIT])
    )
    if "joiners" in inbox:
        draws = (column[indices].view(np.int64) for column in (auxiliary, mass))
        yield inbox["joiners"].reply("draws", *draws)
