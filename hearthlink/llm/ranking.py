"""Running totals, order statistics and sampling that avoid moving a whole group into one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(
    df: DataFrame,
    group_col: str,
    value: Column,
    tiebreakers: Sequence[str] = (),
    narrow_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group, ordered by ``lot``.

    ``lot`` is uniform between 0 and 1, so range bucketing splits even the largest group evenly.
    Each bucket is summed independently and offset by the totals of the preceding buckets. The
    result doesn't depend on the bucket count. ``narrow_df`` holds just the same groups, ``lot``
    keys and values, and avoids a second scan of ``df``.
    """
    n_buckets = 2 * get_shuffle_partitions(df.sparkSession)
    bucket_id = F.floor(F.col("lot") * n_buckets)
    totals = (df if narrow_df is None else narrow_df).groupBy(
        group_col, bucket_id.alias("slice")
    )
    totals = totals.agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - F.col("total")
    bucket_offsets = totals.select(group_col, "slice", offset.alias("slice_start"))

    running_window = Window.partitionBy(group_col, "slice").orderBy("lot", *tiebreakers)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn("slice", bucket_id)
        .join(bucket_offsets, [group_col, "slice"])
        .withColumn(
            "before", F.col("slice_start") + F.sum(value).over(running_window) - value
        )
        .drop("slice", "slice_start")
    )


def kth_largest(
    df: DataFrame, column: str, k: int, max_collected: int = 50_000
) -> float:
    """Return the exact k-th largest value of a double column, counting duplicates.

    Each pass buckets the values by approximate quantiles and keeps the bucket containing the
    answer, until few enough remain to sort on the driver. Returns infinity for k = 0 and negative
    infinity if there are fewer than k values.
    """
    values, value = df.select(F.col(column).alias("value")), F.col("value")
    n_remaining = values.count()
    if not 0 < k <= n_remaining:
        return math.inf if k <= 0 else -math.inf
    while n_remaining > max_collected:
        splits = sorted(
            set(values.approxQuantile("value", [i / 64 for i in range(1, 64)], 0.001))
        )
        # Odd buckets hold the split points themselves, so a heavily repeated value ends the search.
        splits_array = F.array([F.lit(split) for split in splits])
        n_splits_below = F.size(F.filter(splits_array, lambda split: split < value))
        bucket_expr = 2 * n_splits_below + F.array_contains(splits_array, value).cast(
            "int"
        )
        for bucket_id, n_remaining in sorted(
            values.groupBy(bucket_expr).count().collect(), reverse=True
        ):
            if k <= n_remaining:
                break
            k -= n_remaining
        if bucket_id % 2:
            return splits[bucket_id // 2]
        low, high = [-math.inf, *splits, math.inf][bucket_id // 2 : bucket_id // 2 + 2]
        values = values.filter((value > low) & (value < high))
    return sorted((row.value for row in values.collect()), reverse=True)[k - 1]


def bounded_sample(df: DataFrame, sort_key: Column, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows by ``sort_key``, which must be uniform between 0 and 1."""
    oversample_size = max_rows + 6 * math.sqrt(max_rows) + 10
    candidates = df.filter(sort_key < oversample_size / max(df.count(), 1))
    return candidates.orderBy(sort_key).limit(max_rows)
