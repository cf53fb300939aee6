"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hearthlink.session import is_local
from hearthlink.storage import paths

_scoped_table_paths: ContextVar[list[str]] = ContextVar("tables_of_scope")
_path_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    Only a local session that names no such folder falls back on a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthlink-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates lineage, freezes nondeterministic results and gives Spark accurate size stats.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, prefix)
    df.write.parquet(path)
    return _register_table(spark.read.schema(df.schema).parquet(path), path)


def materialize_bucketed(
    df: DataFrame, prefix: str, key: str, n_buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed so that joins and aggregations on ``key`` avoid a shuffle.

    Bucketing requires a catalog table. The catalog entry is dropped immediately; the files remain.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, prefix)
    table_name = f"scratch_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    df.write.bucketBy(n_buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _register_table(bucketed_df, path)


def drop_materialized(df: DataFrame) -> None:
    """Delete a table materialized by this run. It must not be read afterwards."""
    paths.remove(df.sparkSession, _path_by_table.pop(df))


def _register_table(df: DataFrame, path: str) -> DataFrame:
    _scoped_table_paths.get([]).append(path)
    _path_by_table[df] = path
    return df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were materialized inside the block.

    A job's result may depend on those tables, so save it before the block exits.
    """
    table_paths: list[str] = []
    token = _scoped_table_paths.set(table_paths)
    try:
        yield
    finally:
        _scoped_table_paths.reset(token)
        for path in table_paths:
            paths.remove(spark, path)


def choose_join_strategy(df: DataFrame, max_rows: int) -> str:
    """Return a materialized table's join hint: ``broadcast`` up to ``max_rows``, else ``merge``."""
    return "broadcast" if df.count() <= max_rows else "merge"
