"""Allocate exact quotas to shards using a tree of multivariate hypergeometric draws.

The result has the same distribution as shuffling all items and splitting them into equal shards,
but the cost scales with the number of shards rather than the number of items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.columns import array_sum, array_literal, let, lot

LEVELS_PER_STAGE = 8


def hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``total`` items.

    Iterates over the PMF using the ratio of consecutive terms and picks an outcome with the
    Gumbel-max trick. By Hoeffding's bound, the truncated tails hold less than 1e-21 of the
    probability mass. The result is deterministic for a given ``key``.
    """
    mean = draws * (successes / F.greatest(total, F.lit(1)))
    half_width = 5 * F.sqrt(F.least(draws, successes))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - half_width)
    )
    upper_bound = F.least(draws, successes, F.ceil(mean + half_width))

    def make_state(log_p: Column, best: Column) -> Column:
        return F.struct(log_p.alias("log_p"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        score = acc.log_p - F.log(-F.log(lot(0, key, k)))
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        return make_state(
            acc.log_p + F.log(ratio), F.greatest(acc.best, make_candidate(score, k))
        )

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), lower_bound)
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc.best.outcome,
    )


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement from ``counts``."""

    def make_state(items: Column, to_draw: Column, drawn: Column) -> Column:
        return F.struct(
            items.alias("items"), to_draw.alias("to_draw"), drawn.alias("drawn")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        category_key = F.xxhash64(key, F.size(acc.drawn))
        return let(
            hypergeometric(acc.items, count, acc.to_draw, category_key),
            lambda n: make_state(
                acc.items - count, acc.to_draw - n, F.array_append(acc.drawn, n)
            ),
        )

    initial_state = make_state(
        array_sum(counts), draws.cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(counts, initial_state, sample_category, lambda acc: acc.drawn)


def split_quotas(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Distribute each category's items, indexed from 0 up to its quota, across equal-sized shards.

    Returns ``shard``, ``kind`` (the index into ``quotas``), ``first`` and ``n_items``. A category's
    ranges are disjoint and cover its quota. Shard sizes differ by at most one item.
    """
    counts = array_literal(list(quotas), "array<long>")
    nodes = spark.range(1, numPartitions=1).select(
        F.col("id").alias("shard"),
        F.lit(n_shards).cast("long").alias("n_shards"),
        F.transform(counts, lambda count: count * 0).alias("firsts"),
        counts.alias("counts"),
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).filter(F.col("n_shards") > 0)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(spark.sparkContext.defaultParallelism, "shard")
    ranges = nodes.select("shard", F.posexplode(F.arrays_zip("firsts", "counts")))
    ranges = ranges.select("shard", "pos", "col.*").toDF(
        "shard", "kind", "first", "n_items"
    )
    return ranges.filter(F.col("n_items") > 0)


def _split_node(seed: int) -> Column:
    shard, n_shards, offsets, counts = map(
        F.col, ["shard", "n_shards", "firsts", "counts"]
    )
    n_left_shards = F.shiftright(n_shards, 1)
    draws = F.call_function("div", array_sum(counts) * n_left_shards, n_shards)

    def make_node(*values: Column) -> Column:
        names = ["shard", "n_shards", "firsts", "counts"]
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def make_children(left_counts: Column) -> Column:
        right_offsets = F.zip_with(
            offsets, left_counts, lambda offset, left_count: offset + left_count
        )
        right_counts = F.zip_with(
            counts, left_counts, lambda count, left_count: count - left_count
        )
        return F.array(
            make_node(shard, n_left_shards, offsets, left_counts),
            make_node(
                shard + n_left_shards,
                n_shards - n_left_shards,
                right_offsets,
                right_counts,
            ),
        )

    key = F.xxhash64(F.lit(seed), shard, n_shards)
    return let(multivariate_hypergeometric(counts, draws, key), make_children)
