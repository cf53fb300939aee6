"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Survey codes compress so well that file sizes alone would let Spark broadcast large tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Ingestion runs many short queries, so reduce the planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by bytes on disk, where a person row takes about 4, versus 100+ in a hash table.
SMALL_TASK_CONFIG = {
    "spark.sql.files.maxPartitionBytes": 4 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 256 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. If omitted, spark-submit sets ``master``."""
    builder = SparkSession.builder.appName("hearthlink")
    builder = builder.config(map={**SESSION_DEFAULTS, **(config or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_conf_if_unset(spark, get_local_defaults(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_local_defaults(spark: SparkSession) -> dict[str, int]:
    """Return local-mode defaults. One shuffle partition per core outperforms Spark's 200."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    changed_keys = _set_conf_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager:
    """Run parallel file listing with one task per core instead of one per directory."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return preferring(spark, {key: spark.sparkContext.defaultParallelism})


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files when each query ends instead of waiting for garbage collection."""
    return preferring(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def small_tasks(spark: SparkSession, *scans: DataFrame) -> Iterator[None]:
    """Cap partition sizes for actions inside the block, so the task count scales with the input.

    Intended for tasks that hold all their rows in memory, such as grouping on a nearly unique key.
    Shuffles get one partition per input split of ``scans``. Existing settings that already produce
    smaller tasks are preserved.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    original_conf = {
        key: spark.conf.get(key, None) for key in [*SMALL_TASK_CONFIG, partitions_key]
    }
    changed_keys = [
        key
        for key, limit in SMALL_TASK_CONFIG.items()
        if _parse_byte_size(spark.conf.get(key)) > limit
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, SMALL_TASK_CONFIG[key])
        n_splits = sum(scan.select().rdd.getNumPartitions() for scan in scans)
        if n_splits > int(spark.conf.get(partitions_key)):
            changed_keys.append(partitions_key)
            spark.conf.set(partitions_key, n_splits)
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _set_conf_if_unset(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
