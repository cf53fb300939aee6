"""Write, list and open plain files under a shared root directory from the executors."""

import io
import posixpath
import shutil
import uuid
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.storage import paths
from hearthlink.tasks import ColumnBatch, flat_map, for_each

# Files are staged here and moved to their final path once fully written.
STAGING_DIR = "_drafts"

UNSAFE_SEGMENTS = ("", ".", "..")
MAX_NAME_BYTES = 255
BYTES_PER_TASK = 128 * 1024 * 1024

_filesystem_cache: dict[str, tuple[pafs.FileSystem, str]] = {}


def is_safe_path(path: Column) -> Column:
    """Check that a relative path stays under its root: no empty, ``.`` or ``..`` segments."""
    return F.forall(F.split(path, "/"), lambda segment: ~segment.isin(*UNSAFE_SEGMENTS))


def shorten_path(path: Column) -> Column:
    """Replace path segments that are too long or contain NUL with ``<prefix>~<md5>~<suffix>``.

    The suffix is preserved because it identifies the file's role and format.
    """

    def sanitize_segment(segment: Column) -> Column:
        cleaned = F.translate(segment, "\0", "_")
        shortened = F.concat_ws(
            "~", cleaned.substr(1, 32), F.md5(segment), cleaned.substr(-20, 20)
        )
        is_valid = (F.octet_length(segment) <= MAX_NAME_BYTES) & (cleaned == segment)
        return F.when(is_valid, segment).otherwise(shortened)

    return F.array_join(F.transform(F.split(path, "/"), sanitize_segment), "/")


def _resolve_path(root_uri: str, file_path: str) -> tuple[pafs.FileSystem, str]:
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = pafs.FileSystem.from_uri(root_uri)
    fs, root = _filesystem_cache[root_uri]
    return fs, posixpath.join(root, file_path) if file_path else root


def open_file(location: dict) -> BinaryIO:
    """Open the file at a ``location`` returned by ``list_files``."""
    fs, path = _resolve_path(**location)
    return io.BufferedReader(fs.open_input_file(path))


class FileTree:
    """A folder that tasks write individual files to. Instances can be serialized to executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.uri = paths.qualify_path(spark, root).replace("s3a://", "s3://", 1)

    def put(self, file_path: str, content: BinaryIO) -> None:
        """Write a file via staging, so failed or duplicate tasks leave no partial target file."""
        fs, target_path = self._prepared(file_path)
        _, staging_path = self._prepared(f"{STAGING_DIR}/{uuid.uuid4().hex}")
        with fs.open_output_stream(staging_path, compression=None) as stream:
            shutil.copyfileobj(content, stream)
        fs.move(staging_path, target_path)

    def hand_over(
        self, file_path: str, target_tree: "FileTree", target_path: str
    ) -> None:
        """Move a file, if it still exists, to another tree on the same file system."""
        fs, source_path = self._prepared(file_path)
        if fs.get_file_info(source_path).is_file:
            fs.move(source_path, target_tree._prepared(target_path)[1])

    def entries(self, folder: str, recursive: bool) -> ColumnBatch:
        """List a folder's entries with paths relative to the root. Subfolders have a null size."""
        (fs, path), (_, root) = _resolve_path(self.uri, folder), _resolve_path(
            self.uri, ""
        )
        file_infos = [fs.get_file_info(path)]
        if not file_infos[0].is_file:
            file_infos = fs.get_file_info(pafs.FileSelector(path, True, recursive))
        return {
            "file_path": [entry.path[len(root) :].lstrip("/") for entry in file_infos],
            "n_bytes": [entry.size if entry.is_file else None for entry in file_infos],
            "modified_at": [entry.mtime for entry in file_infos],
        }

    def _prepared(self, file_path: str) -> tuple[pafs.FileSystem, str]:
        if any(segment in UNSAFE_SEGMENTS for segment in file_path.split("/")):
            raise ValueError(f"{file_path!r} doesn't name a file inside {self.uri}")
        fs, path = _resolve_path(self.uri, file_path)
        fs.create_dir(posixpath.dirname(path))
        return fs, path


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``file_path`` under the root."""
    tree = FileTree(files.sparkSession, root)
    for_each(
        files,
        ["file_path", "content"],
        lambda path, data: tree.put(path, io.BytesIO(data)),
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under the root with ``file_path``, ``n_bytes``, ``modified_at`` and ``location``.

    The root's subfolders are walked in parallel. Unlike Spark's file sources, this includes
    empty files and names that start with a dot or an underscore. If the root is itself a file, its
    ``file_path`` is empty.
    """
    tree = FileTree(spark, root)
    schema = "file_path string, n_bytes bigint, modified_at timestamp"

    def walk(entry: dict) -> list[ColumnBatch]:
        if entry["n_bytes"] is None:
            return [tree.entries(entry["file_path"], recursive=True)]
        return [{name: [value] for name, value in entry.items()}]

    root_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("folder"))
    children = (
        flat_map(
            root_df,
            ["folder"],
            schema,
            lambda folder: [tree.entries(folder, recursive=False)],
        )
        .filter(F.col("file_path") != STAGING_DIR)
        .repartition(spark.sparkContext.defaultParallelism, "file_path")
        .select(F.struct("*").alias("entry"))
    )
    files = flat_map(children, ["entry"], schema, walk).filter(
        F.col("n_bytes").isNotNull()
    )
    return files.withColumn(
        "location", F.struct(F.lit(tree.uri).alias("root_uri"), "file_path")
    )


def repartition_by_size(files: DataFrame, *keys: str) -> DataFrame:
    """Repartition a materialized listing, scaling the partition count with total ``n_bytes``."""
    n_partitions = (files.agg(F.sum("n_bytes")).first()[0] or 0) // BYTES_PER_TASK
    default_parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(n_partitions, default_parallelism), "location", *keys)


def with_content(files: DataFrame, column_name: str = "content") -> DataFrame:
    """Read each file in a materialized listing, replacing ``location`` with its binary content."""

    def read_content(location: dict) -> list[ColumnBatch]:
        with open_file(location) as file:
            return [{column_name: pa.array([file.read()], pa.binary())}]

    return flat_map(
        repartition_by_size(files), ["location"], f"{column_name} binary", read_content
    )
