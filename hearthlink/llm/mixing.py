"""Mix sources to target weights and distribute the result across shuffled shards.

Each source's documents are concatenated in random order and repeated until its target is reached.
That stream is split into blocks with a fixed word count. A splitting tree allocates each source's
exact block quota across the shards. Each shard takes its ranges from a permutation of the blocks
and shuffles its own documents, so no global sort is needed.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlink.llm.columns import (
    nest_row,
    array_literal,
    lot,
    text_or_empty,
    unnest_row,
    word_count,
)
from hearthlink.llm.ranking import running_total
from hearthlink.llm.splitting_tree import split_quotas
from hearthlink.storage.scratch import materialize

# A mapping from source to weight, or a function that returns weights for the sorted sources.
SourceWeights = (
    Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
)

# Bounded because the config holds one weight per source and each tree node one count per source.
MAX_SOURCES = 50_000
# A source's tail is filled from documents within this many words of the end of its stream.
TAIL_WORDS = 2**15
# Maximum number of candidate tail documents, and the number of starting offsets to try.
N_FILLERS, N_ATTEMPTS = 256, 32

_PLAN_NUMERIC_FIELDS = ["kind", "source_size", "passes", "rest", "quota", "stride"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``share`` is the size of the mix as a multiple of the corpus size, and ``max_repeats`` is the
    maximum number of copies of a document. Sources without a weight are excluded.
    """

    weights: SourceWeights
    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 8192
    blocks_per_shard: int = 256
    seed: int = 0

    def weigh(self, sources: Sequence[str | None]) -> Sequence[float]:
        """Return the weights for ``sources``, which must be sorted by code point, null last."""
        if callable(self.weights):
            return self.weights(sources)
        return [self.weights.get(source, 0) for source in sources]


def allocate_capped_budget(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget in proportion to the weights, redistributing any excess over a cap."""
    allocations = [Fraction(0)] * len(caps)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        allocations[i] = min(
            Fraction(caps[i]), budget * positive_weights[i] / remaining_weight
        )
        budget -= allocations[i]
        remaining_weight -= positive_weights[i]
    return allocations


def mix_sources(
    docs: DataFrame, config: MixConfig, keep_unused: bool = False
) -> DataFrame:
    """Sample documents by source weight and return one row per sampled copy.

    ``docs`` requires ``doc_id``, ``text`` and ``source``. Adds ``size`` (word count),
    ``source_size``, ``target`` (the source's target word count), ``copy_no`` (zero-based), ``shard``
    and ``position`` (zero-based within the shard). Documents are never split, so a source misses
    its target by at most half a document, and usually by far less. With ``keep_unused``, each
    unsampled document gets one row with the last three columns null. The result is deterministic
    regardless of partitioning.

    A null source is treated as a separate source. Null or empty text has size 0 and is never
    sampled; a very long document is assigned entirely to the block where it starts. Duplicate rows
    and rows with a null id count as separate documents, with ties broken by size. Empty input gives
    an empty mix. Other columns are preserved unless an output column has the same name.
    """
    sized_docs = nest_row(
        docs,
        source=F.col("source"),
        size=word_count(text_or_empty()),
        lot=lot(config.seed, "doc_id", "text"),
    )
    sizes = materialize(sized_docs.drop("row"), "mix-sizes")
    source_plans, quotas = _build_source_plans(sizes, config)

    def join_plans(df: DataFrame) -> DataFrame:
        join_condition = F.col("source").eqNullSafe(F.col("name"))
        return df.join(F.broadcast(source_plans), join_condition).drop("source", "name")

    def add_offsets(df: DataFrame) -> DataFrame:
        return running_total(
            join_plans(df), "kind", F.col("size"), ["size"], join_plans(sizes)
        )

    # Small enough to broadcast: one row per source, like the plans.
    tails = F.broadcast(_select_tail_documents(add_offsets(sizes)))
    copies = _replicate_documents(
        add_offsets(sized_docs).join(tails, "kind", "left"), config, keep_unused
    )
    assigned = _assign_copies_to_shards(
        copies, _assign_blocks_to_shards(docs.sparkSession, quotas, config), config
    )
    return unnest_row(
        assigned, "size", "source_size", "target", "copy_no", "shard", "position"
    )


def _build_source_plans(
    sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, list[int]]:
    """Compute each source's target, as full passes plus remaining words, and its block quota."""
    source_rows = (
        sizes.groupBy("source").agg(F.sum("size").alias("size")).take(MAX_SOURCES + 1)
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"a recipe can weigh {MAX_SOURCES} sources at most; group them first"
        )
    source_rows.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in source_rows]
    totals = [row.size for row in source_rows]
    caps = [config.max_repeats * total for total in totals]
    targets = allocate_capped_budget(
        Fraction(config.share) * sum(totals), config.weigh(names), caps
    )
    passes = [round(target) // max(total, 1) for target, total in zip(targets, totals)]
    remainders = [
        round(target) % max(total, 1) for target, total in zip(targets, totals)
    ]
    quotas = [math.ceil(round(target) / config.block_words) for target in targets]
    rng = random.Random(config.seed)
    numeric_rows = zip(
        count(),
        totals,
        passes,
        remainders,
        quotas,
        (_random_coprime(n, rng) for n in quotas),
    )
    plans = [
        {
            "name": name,
            "target": float(target),
            **dict(zip(_PLAN_NUMERIC_FIELDS, values)),
        }
        for name, target, values in zip(names, targets, numeric_rows)
    ]
    fields = ", ".join(
        ["name string", "target double", *(f"{n} long" for n in _PLAN_NUMERIC_FIELDS)]
    )
    rows = F.inline(array_literal(plans, f"array<struct<{fields}>>"))
    return sizes.sparkSession.range(1, numPartitions=1).select(rows), quotas


def _random_coprime(quota: int, rng: random.Random) -> int:
    stride = rng.randint(1, max(quota, 1))
    while math.gcd(stride, quota) > 1:
        stride += 1
    return stride


def _select_tail_documents(docs_with_offsets: DataFrame) -> DataFrame:
    """Select the documents near the end of each source's stream that best match its target size.

    Candidates are scanned in their random order from several starting offsets. Each scan greedily
    takes every document that fits, then adds the smallest skipped one if that reduces the error.
    Returns the tail's start offset (``ending``) and the selected documents' offsets (``fillers``).
    """
    size = F.col("size")
    offset = F.col("before")
    remainder = F.col("rest")
    distance = F.greatest(offset - remainder, remainder - offset - size)
    distance_rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(distance, offset)
    )
    candidates = (
        docs_with_offsets.filter((size > 0) & (distance <= TAIL_WORDS))
        .withColumn("turn", distance_rank)
        .filter(F.col("turn") <= N_FILLERS)
        .groupBy("kind", "rest")
        .agg(
            F.min(offset).alias("ending"),
            F.sort_array(F.collect_list(F.struct("before", "size"))).alias("queue"),
        )
    )

    def make_state(gap: Column, selected: Column, smallest_skipped: Column) -> Column:
        return F.struct(
            gap.alias("gap"), selected.alias("taken"), smallest_skipped.alias("spare")
        )

    def add_document(state: Column, doc: Column) -> Column:
        selected = F.array_append(state.taken, doc.before)
        return make_state(F.abs(state.gap - doc.size), selected, state.spare)

    def add_if_fits(state: Column, doc: Column) -> Column:
        by_size = F.struct(doc.size.alias("size"), doc.before.alias("before"))
        skipped_state = make_state(
            state.gap, state.taken, F.least(state.spare, by_size)
        )
        return F.when(doc.size <= state.gap, add_document(state, doc)).otherwise(
            skipped_state
        )

    def add_skipped_if_closer(state: Column) -> Column:
        return F.when(
            state.spare.size < 2 * state.gap, add_document(state, state.spare)
        ).otherwise(state)

    def fill_greedily(attempt: Column) -> Column:
        start_index = F.floor(attempt * F.size("queue") / N_ATTEMPTS).cast("int") + 1
        rotated = F.slice(F.concat("queue", "queue"), start_index, F.size("queue"))
        null_doc = F.lit(None).cast("struct<size long, before long>")
        initial_state = make_state(
            remainder - F.col("ending"), F.array().cast("array<long>"), null_doc
        )
        return F.aggregate(rotated, initial_state, add_if_fits, add_skipped_if_closer)

    best_attempt = F.array_min(
        F.transform(F.sequence(F.lit(0), F.lit(N_ATTEMPTS - 1)), fill_greedily)
    )
    return candidates.select("kind", "ending", best_attempt.taken.alias("fillers"))


def _replicate_documents(
    docs_with_offsets: DataFrame, config: MixConfig, keep_unused: bool
) -> DataFrame:
    """Explode to one row per copy, adding ``draw``, its block's permuted index in the source."""
    size = F.col("size")
    offset = F.col("before")
    copy_no = F.col("copy_no")
    in_last_pass = (offset < F.col("ending")) | F.array_contains("fillers", offset)
    n_copies = F.col("passes") + F.when(in_last_pass, 1).otherwise(0)
    copy_numbers = F.when(
        (size > 0) & (n_copies > 0), F.sequence(F.lit(0), n_copies.cast("int") - 1)
    )
    copies = docs_with_offsets.withColumn("copy_no", F.explode_outer(copy_numbers))

    # Tail documents that start past the end of the stream are assigned to its last block.
    last_word = F.col("passes") * F.col("source_size") + F.col("rest") - 1
    first_word = F.least(copy_no * F.col("source_size") + offset, last_word)
    block = F.call_function("div", first_word, F.lit(config.block_words))
    permuted = block.cast("decimal(19, 0)") * F.col("stride") % F.col("quota")
    block_key = F.when(copy_no.isNotNull(), permuted.cast("long")).alias("draw")
    copies = copies.select(
        "row", "size", "source_size", "target", "kind", "lot", "copy_no", block_key
    )
    return copies if keep_unused else copies.filter(copy_no.isNotNull())


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], config: MixConfig
) -> DataFrame:
    n_shards = max(math.ceil(sum(quotas) / config.blocks_per_shard), 1)
    ranges = split_quotas(spark, quotas, n_shards, config.seed)
    block_keys = F.sequence("first", F.col("first") + F.col("n_items") - 1)
    blocks = ranges.select(
        F.col("kind").cast("long"), F.explode(block_keys).alias("draw"), "shard"
    )
    return materialize(blocks, "mix-blocks")


def _assign_copies_to_shards(
    copies: DataFrame, block_shards: DataFrame, config: MixConfig
) -> DataFrame:
    # Salt the null keys of unused documents so they don't all end up in one task.
    salt_key = -1 - F.floor(F.col("lot") * 2**40)
    assigned = copies.withColumn("draw", F.coalesce("draw", salt_key))
    assigned = assigned.join(block_shards, ["kind", "draw"], "left")
    shard_window = Window.partitionBy(F.coalesce("shard", salt_key))
    shard_window = shard_window.orderBy(
        lot(config.seed, "lot", "copy_no"), "kind", "draw"
    )
    position = F.row_number().over(shard_window).cast("long") - 1
    return assigned.withColumn("position", F.when(F.col("shard").isNotNull(), position))
