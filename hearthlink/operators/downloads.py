"""Registry of the download folder, used to read archives in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.operators.archives import get_latest_copies
from hearthlink.sources.archives import inspect_downloads
from hearthlink.sources.landing import list_landed_archives
from hearthlink.storage import paths
from hearthlink.storage.file_tree import repartition_by_size
from hearthlink.storage.keyed_table import KeyedTable

ENTRY_SCHEMA = """
    archive_id bigint, archive_name string, run_no int, n_bytes bigint, sha256 string,
    intact boolean, landed_at timestamp, location struct<root_uri string, file_path string>"""


class DownloadRegistry:
    """Download registry in the input data directory. If it exists, jobs load archives from it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        path = f"{data_dir}/download_register"
        self._table = KeyedTable(spark, path, ENTRY_SCHEMA, ["archive_id"])

    def exists(self) -> bool:
        """Return whether a download folder has been registered, even an empty one."""
        return paths.exists(self.spark, self._table.path)

    def enter_new(self, download_dir: str, run_no: int | None = None) -> None:
        """Inspect and register all unregistered files in ``download_dir``, regardless of age.

        Each run's entries are committed atomically. By default runs are numbered from 1.
        """
        registered = self._table.read()
        run_no = run_no or (registered.agg(F.max("run_no")).first()[0] or 0) + 1
        new_files = list_landed_archives(self.spark, download_dir).join(
            registered, "archive_id", "left_anti"
        )
        metadata = {"archive_name": F.upper("archive_name"), "run_no": F.lit(run_no)}
        self._table.merge(
            inspect_downloads(repartition_by_size(new_files)).withColumns(metadata)
        )
        paths.make_folder(self.spark, self._table.path)

    def entries(self) -> DataFrame:
        """Return all entries, flagging the latest copy of each archive name as ``is_current``."""
        entries = self._table.read()
        current = get_latest_copies(entries).select(
            "archive_id", F.lit(True).alias("is_current")
        )
        return entries.join(current, "archive_id", "left").fillna({"is_current": False})

    def archives(self) -> DataFrame:
        """Return the entries as landed archives, with a ``location`` instead of binary content."""
        return self._table.read().drop("run_no", "sha256", "intact")
