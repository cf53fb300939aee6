"""Find the latest copy, the contents and the change history of landed archives.

Archives are either a table with a ``zip_bytes`` column or a listing with each file's ``location``.
A job that needs only a subset passes a request table, a materialized table of archive ids.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.functions.bits import bit_mask
from hearthlink.functions.names import catalog_file_name, data_format, file_role
from hearthlink.operators.manifest import module_rows
from hearthlink.relational import lookup_join, repartition_small_scan
from hearthlink.sources.archives import list_members
from hearthlink.storage.file_tree import with_content
from hearthlink.storage.scratch import choose_join_strategy, materialize

# The Bloom filter has one 64-bit word per request, up to this limit; each request sets three bits.
# The false positive rate is about 0.1% at 10 million requests and 10% at 100 million.
FILTER_WORDS = 2**23

# Request rows are about 200 bytes each.
MAX_BROADCAST_WISHES = 1_000_000


def with_source_file_hash(table: DataFrame) -> DataFrame:
    """Add ``holder``, a hash of each row's Parquet file path. Filters on it prune whole files."""
    return table.withColumn("holder", F.xxhash64("_metadata.file_path"))


def get_latest_copies(archives: DataFrame) -> DataFrame:
    """Return ``n_copies`` and the latest copy's id and landing time per upper-cased name.

    Does not read archive bytes.
    """
    latest = F.max(F.struct("landed_at", "archive_id"))
    return (
        archives.groupBy(F.upper("archive_name").alias("archive_name"))
        .agg(latest.alias("last"), F.count("*").alias("n_copies"))
        .select("archive_name", "last.*", "n_copies")
    )


def resolve_archive_requests(wishes: DataFrame, archives: DataFrame) -> DataFrame:
    """Left join each request to the latest copy of its ``archive_name``, then materialize."""
    return materialize(
        wishes.join(get_latest_copies(archives), "archive_name", "left"), "wishes"
    )


def fetch(wishes: DataFrame, archives: DataFrame) -> DataFrame:
    """Read the bytes of every requested ``archive_id``, possibly with a few false positives.

    Only files containing a requested archive are opened. Archives are too large to shuffle and the
    request table may be too large to broadcast, so the scan uses a Bloom filter of bounded size.
    ``join_to_requests`` drops any rows that came from false positives.
    """
    requested = archives.join(wishes.select("archive_id"), "archive_id", "left_semi")
    if "location" in archives.columns:
        return read_archive_bytes(requested)
    if "holder" in archives.columns and len(archives.inputFiles()) > 1:
        # Safe to collect: at most one hash per file, and the driver has already listed every file.
        file_hashes = [
            f"{row.holder}L" for row in requested.select("holder").distinct().collect()
        ]
        archives = archives.filter(
            f"holder IN ({', '.join(file_hashes)})" if file_hashes else "false"
        )

    id_hash = F.xxhash64("archive_id")
    word_index = F.pmod(F.shiftright(id_hash, 18), F.lit(FILTER_WORDS))
    mask1, mask2, mask3 = (
        bit_mask(F.shiftright(id_hash, shift)) for shift in (0, 6, 12)
    )
    bits = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom_filter = wishes.groupBy(word_index.alias("word")).agg(
        F.bit_or(bits).alias("bits")
    )
    return (
        read_archive_bytes(archives)
        .join(F.broadcast(bloom_filter), word_index == F.col("word"))
        .filter(F.col("bits").bitwiseAND(bits) == bits)
        .drop("word", "bits")
    )


def fetch_in_batches(wishes: DataFrame, archives: DataFrame) -> Iterator[DataFrame]:
    """Yield the bytes of exactly the requested archives, each with its request rows as ``wishes``.

    A request table too large to broadcast is split into batches, so the bytes are never shuffled.
    If the archive table has enough files to split evenly, each file is opened in only one batch.
    """
    n_batches = -(-wishes.count() // MAX_BROADCAST_WISHES)
    batch_by_file = (
        "holder" in archives.columns and len(archives.inputFiles()) > 100 * n_batches
    )
    batch_col = F.pmod(
        F.xxhash64("holder" if batch_by_file else "archive_id"), F.lit(n_batches)
    )
    request_list = F.collect_list(F.struct(*wishes.columns)).alias("wishes")
    for batch_id in range(n_batches):
        batch_archives = archives.filter(batch_col == batch_id)
        batch_requests = (
            wishes.join(batch_archives, "archive_id", "left_semi")
            .groupBy("archive_id")
            .agg(request_list)
        )
        yield fetch(batch_requests, batch_archives).join(
            F.broadcast(batch_requests), "archive_id"
        )


def join_to_requests(extracted: DataFrame, wishes: DataFrame) -> DataFrame:
    """Inner join rows extracted from archives to a materialized request table on ``archive_id``."""
    return extracted.join(
        wishes.hint(choose_join_strategy(wishes, MAX_BROADCAST_WISHES)), "archive_id"
    )


def read_archive_bytes(archives: DataFrame) -> DataFrame:
    """Return each archive's id, upper-cased name and bytes, partitioned for parallel extraction."""
    columns = ["archive_id", F.upper("archive_name").alias("archive_name"), "zip_bytes"]
    if "location" in archives.columns:
        return with_content(archives, "zip_bytes").select(columns)
    return repartition_small_scan(archives.select(columns), "archive_id")


def classified_members(archives: DataFrame, digests: bool = False) -> DataFrame:
    """List every archive member with its role and format. A corrupt archive produces one row."""
    return list_members(read_archive_bytes(archives), digests).withColumns(
        {
            "intact": F.col("cause").isNull(),
            "file_role": file_role(F.col("member_path")),
            "data_format": data_format(F.col("member_path")),
        }
    )


def identify_data_files(members: DataFrame, files: DataFrame) -> DataFrame:
    """Left join data file members to the required files by name, flagging matches as ``listed``."""
    named_members = members.withColumn(
        "file_name", catalog_file_name(F.col("member_path"))
    )
    joined = lookup_join(
        named_members.dropna(subset="data_format"), files, ["file_name"], "left"
    )
    return joined.withColumn("listed", F.col("module").isNotNull())


def find_missing_downloads(manifest: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the manifest's archives that haven't landed or whose latest copy can't be unpacked."""
    required = (
        module_rows(manifest)
        .groupBy(F.col("file_name").alias("archive_name"))
        .agg(F.min("survey_key").alias("survey_key"), F.min("url").alias("url"))
    )
    requests = resolve_archive_requests(required, archives)
    corrupt = list_members(fetch(requests, archives)).dropna(subset="cause")
    missing = requests.filter(F.col("archive_id").isNull())
    return missing.unionByName(
        requests.join(corrupt, "archive_id", "left_semi")
    ).select(
        F.col("archive_name").alias("file_name"),
        "survey_key",
        "url",
        F.when(F.col("archive_id").isNull(), "not_landed")
        .otherwise("bad_archive")
        .alias("reason"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
    )


def build_copy_history(archives: DataFrame) -> DataFrame:
    """Number the copies of archives that landed more than once and compare each to the previous.

    The data may be heavily skewed towards one name, so copies are range-partitioned. Each partition
    gets its row offset and preceding digest from one summary row per earlier partition.
    """
    order_cols = ["landed_at", "archive_id"]
    digests = archives.select(
        F.upper("archive_name").alias("archive_name"),
        *order_cols,
        F.length("zip_bytes").cast("bigint").alias("n_bytes"),
        F.sha2("zip_bytes", 256).alias("digest"),
    )
    partitioned = materialize(digests, "digests").repartitionByRange(
        "archive_name", *order_cols
    )
    copies = materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "copies"
    )

    name_window = Window.partitionBy("archive_name")
    partition_summaries = (
        copies.groupBy("archive_name", "slice")
        .agg(
            F.count("*").alias("n"),
            F.max_by("digest", F.struct(*order_cols)).alias("last_digest"),
        )
        .select(
            "archive_name",
            "slice",
            (F.sum("n").over(name_window.orderBy("slice")) - F.col("n")).alias(
                "n_before"
            ),
            F.lag("last_digest")
            .over(name_window.orderBy("slice"))
            .alias("digest_before"),
            F.sum("n").over(name_window).alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
    )
    partition_window = Window.partitionBy("archive_name", "slice").orderBy(*order_cols)
    copy_no = F.col("n_before") + F.row_number().over(partition_window)
    prev_digest = F.coalesce(F.lag("digest").over(partition_window), "digest_before")
    revision = F.when(prev_digest.isNull(), "first").when(
        prev_digest == F.col("digest"), "same"
    )
    return copies.join(partition_summaries, ["archive_name", "slice"]).select(
        "archive_id",
        "archive_name",
        copy_no.cast("int").alias("copy_no"),
        "n_bytes",
        revision.otherwise("changed").alias("revision"),
        (copy_no == F.col("n_copies")).alias("is_current"),
    )
