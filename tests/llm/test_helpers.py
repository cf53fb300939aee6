"""Tests for running totals, order statistics, sampling and batch tokenization."""

import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthlink.llm.batches import iter_batch_slices, split_words
from hearthlink.llm.columns import lot, prefix_sums
from hearthlink.llm.ranking import bounded_sample, kth_largest, running_total
from tests.llm.corpus import EDGE_CASE_TEXTS, words_in
from tests.support.builders import make_df


def test_prefix_sums_across_chunk_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 700)]
    df = make_df(spark, [(values,) for values in arrays], "values array<int>")
    sums = [row[0] for row in df.select(prefix_sums(F.col("values"))).collect()]
    assert sums == [list(accumulate(values)) for values in arrays]


def test_running_total_distributes_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    group_col = F.greatest(F.col("id") % 6, F.lit(3)).alias("group")
    df = session.range(6000).select("id", group_col, lot(0, "id").alias("lot"))
    result = running_total(df, "group", F.col("id")).withColumn(
        "task", F.spark_partition_id()
    )
    result = result.toPandas().sort_values("lot")
    assert result["before"].equals(
        result.groupby("group")["id"].cumsum() - result["id"]
    )
    assert result["task"].value_counts().max() < 2000


@pytest.mark.parametrize("k", [0, 1, 400, 1500, 2990, 3000, 3001])
def test_kth_largest_is_exact_with_many_ties(spark, k):
    rng = random.Random(0)
    values = [rng.gauss(0, 1) for _ in range(2000)] + [0.0] * 1000
    expected = [math.inf, *sorted(values, reverse=True), -math.inf][k]
    assert (
        kth_largest(make_df(spark, zip(values), "x double"), "x", k, max_collected=40)
        == expected
    )


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 9000, 1, n), lot(0, "id"), 50) for n in (1, 7)
    )
    assert first_df.count() == 50 and first_df.collect() == second_df.collect()


def test_split_words_matches_reference_across_batch_slices():
    texts, actual = pa.array(EDGE_CASE_TEXTS * 2), []
    for batch_slice in iter_batch_slices(texts, max_bytes=20):
        words = split_words(texts[batch_slice])
        decoded_words = words.vocabulary.take(words.codes.values).to_numpy(
            zero_copy_only=False
        )
        actual += map(list, np.split(decoded_words, words.codes.offsets[1:-1]))
    assert actual == [words_in(text) for text in EDGE_CASE_TEXTS * 2]
