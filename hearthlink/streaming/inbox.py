"""Streaming from an inbox: a landing zone for Parquet files with one directory per input table."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.concurrency import run_concurrently
from hearthlink.session import get_local_defaults, preferring, small_tasks
from hearthlink.sources.tables import SCHEMAS, read_table
from hearthlink.storage import paths
from hearthlink.storage.scratch import new_scratch_dir, scratch_scope

# These streams have no watermark, so state never expires and must be kept off the heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Split a larger backlog into micro-batches, so committed progress survives a later failure.
BYTES_PER_BATCH = 64 * 1024**3


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read the files under ``<inbox>/<table>`` as a stream with the table's declared schema."""
    paths.make_folder(spark, f"{inbox}/{table}")
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    )
    return reader.schema(SCHEMAS[table]).parquet(f"{inbox}/{table}")


def process_available(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``process_batch`` on all data that has arrived since the last checkpoint, then stop.

    Streaming aggregations emit only the updated groups. After a failure, the last micro-batch is
    replayed with the same batch ID, so ``process_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with preferring(spark, STATE_ON_DISK | get_local_defaults(spark)):
        query = (
            writer.trigger(availableNow=True)
            .foreachBatch(scratch_scope(spark)(process_batch))
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    arrival_times: Mapping[str, str],
    catch_up: Callable[[SparkSession, str, str], DataFrame],
    n_deliveries: int = 3,
) -> DataFrame:
    """Replay entire stored tables through a streaming job and return its final table.

    ``arrival_times`` maps each table to its timestamp column. Months are assigned round-robin to
    ``n_deliveries`` deliveries, and ``catch_up`` restarts from its checkpoint after each one. A
    rerun moves only the pending deliveries, and the stream can continue with new files in
    ``<out_dir>/inbox``.
    """
    out_dir = out_dir or new_scratch_dir(spark, "stream")
    inbox = f"{out_dir}/inbox"
    staging_dir = f"{out_dir}/state/undelivered"

    def stage_table(table: str) -> None:
        delivery = F.pmod(F.month(arrival_times[table]), F.lit(n_deliveries))
        df = read_table(spark, data_dir, table).withColumn("delivery", delivery)
        writer = df.write.mode("overwrite").partitionBy("delivery")
        path = f"{staging_dir}/{table}"
        paths.write_once(spark, path, lambda: writer.parquet(path))
        paths.make_folder(spark, f"{inbox}/{table}")

    # Keep tasks small, because each one sorts all of its rows by delivery before writing.
    with small_tasks(spark):
        run_concurrently(
            spark, *(partial(stage_table, table) for table in arrival_times)
        )
    for delivery in range(n_deliveries):
        for table in arrival_times:
            staged_path = f"{staging_dir}/{table}/delivery={delivery}"
            if paths.exists(spark, staged_path):
                paths.rename(spark, staged_path, f"{inbox}/{table}/delivery-{delivery}")
        result_df = catch_up(spark, inbox, out_dir)
    return result_df
