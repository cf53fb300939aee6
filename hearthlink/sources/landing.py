"""Landing folders for received files: downloads, responses and spreadsheets.

Each file has an ID, a name and a timestamp. For files written by ``store_files``, these come from
the folder's index. For other files they are derived from the path and modification time, so
saving one again makes it count as a new copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.functions.names import base_name
from hearthlink.storage import paths
from hearthlink.storage.file_tree import MAX_NAME_BYTES, list_files, write_files
from hearthlink.storage.keyed_table import KeyedTable
from hearthlink.storage.scratch import materialize

INDEX_SCHEMA = "file_path string, file_id bigint, file_name string, saved_at timestamp"
ARCHIVE_COLUMN_MAPPING = {
    "file_id": "archive_id",
    "file_name": "archive_name",
    "saved_at": "landed_at",
}

# Files are sharded across subfolders so that they can be listed in parallel.
NUM_SUBFOLDERS = 100


def store_files(files: DataFrame, folder: str) -> None:
    """Write the bytes of each (ID, name, timestamp, content) row to a file ``<id>_<name>``.

    The name on disk is URL-encoded and truncated to support arbitrary names and prevent path
    traversal. The index keeps the original name.
    """
    files = files.toDF("file_id", "file_name", "saved_at", "content")
    name = F.concat_ws("_", "file_id", F.url_encode("file_name")).substr(
        1, MAX_NAME_BYTES
    )
    path = F.concat_ws("/", F.pmod("file_id", F.lit(NUM_SUBFOLDERS)), name)
    files_with_paths = files.withColumn("file_path", path)
    paths.make_folder(files.sparkSession, folder)
    _index(files.sparkSession, folder).merge(files_with_paths)
    write_files(files_with_paths, folder)


def list_visible_files(spark: SparkSession, source: str) -> DataFrame:
    """List a file or folder, excluding names that start with a dot or an underscore."""
    if not paths.exists(spark, source):
        raise FileNotFoundError(source)
    return list_files(spark, source).filter(~F.col("file_path").rlike("(^|/)[._]"))


def list_received_files(spark: SparkSession, source: str) -> DataFrame:
    """List each file's ``file_id``, ``file_name``, ``saved_at``, ``n_bytes`` and ``location``.

    The listed files are not opened.
    """
    full_path = F.concat_ws("/", "location.root_uri", F.nullif("file_path", F.lit("")))
    listing = list_visible_files(spark, source).join(
        _index(spark, source).read(), "file_path", "left"
    )
    file_metadata = listing.select(
        F.coalesce("file_id", F.xxhash64(full_path, "modified_at", "n_bytes")).alias(
            "file_id"
        ),
        F.coalesce("file_name", base_name(full_path)).alias("file_name"),
        F.coalesce("saved_at", "modified_at").alias("saved_at"),
        "n_bytes",
        "location",
    )
    return materialize(file_metadata, "listing")


def land_archives(archives: DataFrame, folder: str) -> None:
    """Write each archive as a file in a download folder."""
    store_files(archives.select(*ARCHIVE_COLUMN_MAPPING.values(), "zip_bytes"), folder)


def list_landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives in a download folder, with their ``location`` instead of their content."""
    return list_received_files(spark, folder).withColumnsRenamed(ARCHIVE_COLUMN_MAPPING)


def _index(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/_index", INDEX_SCHEMA, ["file_path"])
