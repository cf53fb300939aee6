"""Skew-tolerant full outer join of a survey's modules on the person key."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.relational import anti_join, null_safe_join, union_all
from hearthlink.storage.scratch import materialize

ROWS_PER_SALT_BUCKET = 2_000

# A key is hot if it is sampled at least this often. The sampling fraction is chosen so that one
# full salt bucket yields this many hits on average.
PROBE_HITS = 20
MAX_BROADCAST_KEYS = 100_000


def join_modules(
    modules: Mapping[str, DataFrame],
    keys: Sequence[str],
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Full outer join the modules on ``keys`` using null-safe equality.

    Each key yields every combination of its rows across modules, with nulls for modules that lack
    it. Column names shared by several modules are suffixed with the module code. List the largest
    module first: it is joined last, and so shuffled only once.

    Spark can't split a skewed full outer join, and blank keys are common in real files. Keys with
    more than about ``rows_per_bucket`` rows are therefore detected by sampling and salted. Sampling
    only affects a key's join strategy, never the result. It runs before the ``keep`` filter is
    applied, so that any join in that filter isn't executed twice.
    """
    renames = resolve_column_names(
        {code: table.drop(*keys).columns for code, table in modules.items()}
    )
    tables = [
        table.withColumnsRenamed(renames[code]) for code, table in modules.items()
    ]
    columns = [
        *keys,
        *(name for table in tables for name in table.columns if name not in keys),
    ]
    hot_keys = _find_hot_keys(tables, keys, rows_per_bucket)
    tables = list(map(keep, tables))
    if hot_keys is None:
        return _outer_join(tables, keys).select(columns)
    unsalted = _outer_join([anti_join(table, hot_keys, keys) for table in tables], keys)
    hot_rows = [null_safe_join(table, hot_keys, keys, "left_semi") for table in tables]
    salted = _salted_join(hot_rows, keys, rows_per_bucket)
    return unsalted.select(columns).unionByName(salted.select(columns))


def resolve_column_names(
    payloads: Mapping[str, Sequence[str]],
) -> dict[str, dict[str, str]]:
    """Map each module's columns to output names, suffixing the module code on name collisions."""
    name_counts = Counter(name for names in payloads.values() for name in names)
    return {
        code: {
            name: f"{name}_{code}" if name_counts[name] > 1 else name for name in names
        }
        for code, names in payloads.items()
    }


def _outer_join(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return reduce(
        lambda left, right: null_safe_join(left, right, keys, "full"), reversed(tables)
    )


def _find_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_bucket: int
) -> DataFrame | None:
    """Return the sampled hot keys, if any: broadcast when few enough, otherwise materialized."""
    min_hits = min(PROBE_HITS, rows_per_bucket)
    sample = union_all(
        table.select(*keys).sample(min_hits / rows_per_bucket, seed=0)
        for table in tables
    )
    hot_keys = (
        sample.groupBy(*keys).count().filter(F.col("count") >= min_hits).select(*keys)
    )
    collected = hot_keys.take(MAX_BROADCAST_KEYS + 1)
    if len(collected) > MAX_BROADCAST_KEYS:
        return materialize(hot_keys, "hot-keys")
    return (
        F.broadcast(hot_keys.sparkSession.createDataFrame(collected, hot_keys.schema))
        if collected
        else None
    )


def _salted_join(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Full outer join on a grid of salt buckets with one axis per module.

    Each row is assigned one bucket on its module's axis and replicated along the other axes, so
    every combination of rows matches in exactly one cell. Row ids are materialized first to keep
    the salts stable across task retries.
    """
    spark = tables[0].sparkSession
    max_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    axes = range(len(tables))
    tables_with_ids = [
        materialize(
            table.withColumn(f"_serial{axis}", F.monotonically_increasing_id()),
            "hot-rows",
        )
        for axis, table in enumerate(tables)
    ]
    bucket_counts = [
        F.least(F.ceil(F.count(f"_serial{axis}") / rows_per_bucket), F.lit(max_buckets))
        for axis in axes
    ]
    salt_grids = (
        union_all(tables_with_ids)
        .groupBy(*keys)
        .agg(F.array(*bucket_counts).alias("_grid"))
    )
    salt_grids = materialize(salt_grids, "grids")

    def add_salt_columns(table_axis: int) -> DataFrame:
        df = null_safe_join(tables_with_ids[table_axis], salt_grids, keys)
        for axis in axes:
            n_buckets = F.greatest(F.col("_grid")[axis], F.lit(1))
            all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
            salt = (
                F.col(f"_serial{axis}") % n_buckets if axis == table_axis else all_salts
            )
            df = df.withColumn(f"_cell{axis}", salt)
        return df

    salted_keys = [*keys, "_grid", *(f"_cell{axis}" for axis in axes)]
    joined = _outer_join([add_salt_columns(axis) for axis in axes], salted_keys)
    for axis in axes:
        # Drop rows from empty buckets, which would wrongly suggest that the module lacks the key.
        joined = joined.filter(
            F.col(f"_serial{axis}").isNotNull() | (F.col("_grid")[axis] == 0)
        )
    return joined
