"""DataFrame helpers shared by the operators and the storage layer."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution uses the sizes of the two shuffles that directly feed a join to split
    skewed partitions or switch to a broadcast join. An aggregate on the join keys would sit between
    its shuffle and the join and prevent that, so the rebalance hint adds a separate shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def greatest_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, ranking nulls lowest.

    Uses an aggregate instead of a window, so partial aggregation reduces skewed keys before the
    shuffle. The remaining columns break ties, which makes the result deterministic.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in [*keys, *order_by]),
    ]
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_best"))
    return max_df.select(*keys, "_best.*").select(df.columns)


def least_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key, sorting nulls last."""
    sort_cols = []
    for name in order_by:
        sort_cols += [F.col(name).isNull().alias(f"_no_{name}"), name]
    sort_cols += [name for name in df.columns if name not in [*keys, *order_by]]
    min_df = df.groupBy(*keys).agg(F.min(F.struct(*sort_cols)).alias("_best"))
    return min_df.select(*keys, "_best.*").select(df.columns)


def cube_within(
    df: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> GroupedData:
    """Group by the keys and by every subset of the dimensions."""
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        [*keys, *dims] for size in sizes for dims in combinations(dimensions, size)
    ]
    return df.groupingSets(grouping_sets, *keys, *dimensions)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores if its partitions would use at most half of them.

    Intended for expensive per-row work. Larger scans are returned unchanged to avoid a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition ``n_rows`` rows on nearly unique keys, up to about ``rows_per_task`` per task."""
    n_tasks = -(-n_rows // rows_per_task)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_tasks, cores), *keys) if n_tasks > 1 else df
