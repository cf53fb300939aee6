"""Extract archives into a directory tree organized by survey, module and file role."""

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.functions.names import archive_name, base_name, join_path, tree_path
from hearthlink.operators.archives import (
    fetch,
    fetch_in_batches,
    join_to_requests,
    resolve_archive_requests,
)
from hearthlink.relational import anti_join, greatest_by, union_all
from hearthlink.settings import DataFormat
from hearthlink.sources.archives import list_members
from hearthlink.storage.file_tree import (
    FileTree,
    is_safe_path,
    list_files,
    shorten_path,
)
from hearthlink.storage.keyed_table import KeyedTable
from hearthlink.storage.scratch import materialize
from hearthlink.tasks import for_each

ORIGINALS_FOLDER = "original_downloaded_zipfiles"

# Index of archive members. A row with a null member_path represents the archive itself.
MEMBER_KEY = ["archive_id", "member_path"]
MEMBER_SCHEMA = "archive_id bigint, member_path string, cause string"

# Provenance of each file in the tree. The state is "changing", "placed" or "gone".
PLACEMENT_COLUMNS = ["file_path", *MEMBER_KEY]
PLACEMENT_SCHEMA = """
    file_path string, archive_id bigint, member_path string, whole_path string, state string"""

# <survey_key>/<survey_key>_<module>/<file_role>/<member_name>
TREE_PATH_PATTERN = r"(?s)^(.+)/\1_([^/]+)/(documentation|microdata)/([^/]+)\z"


class SurveyTree:
    """Manages ``<out_dir>/<format>_files`` and the state tables used to update it incrementally."""

    def __init__(self, spark: SparkSession, out_dir: str, file_format: DataFormat):
        self.spark = spark
        self.file_format = file_format
        self.name = f"{file_format.name}_files"
        self.root = f"{out_dir}/{self.name}"
        self._superseded = f"{out_dir}/superseded/{self.name}"
        state_dir = f"{out_dir}/state/{self.name}"
        self._members = KeyedTable(
            spark, f"{state_dir}/members", MEMBER_SCHEMA, MEMBER_KEY
        )
        self._placements = KeyedTable(
            spark, f"{state_dir}/placements", PLACEMENT_SCHEMA, ["file_path"]
        )

    def unpack(self, files: DataFrame, archives: DataFrame) -> DataFrame:
        """Sync the tree with each required file's latest archive and return the rejected entries.

        Only new archives are opened. Path collisions are resolved by highest archive ID, then
        highest member path. Files that are not in any current archive are moved to
        ``<out_dir>/superseded``, so the tree always matches a full rebuild.
        """
        name_col = archive_name(F.col("file_name"), self.file_format).alias(
            "archive_name"
        )
        requests = resolve_archive_requests(
            files.select("survey_key", "module", name_col), archives
        )
        requests = requests.dropna(subset="archive_id")
        self._list_new(requests, archives)

        survey = F.col("survey_key")
        member = F.col("member_path")
        archive_path = join_path(survey, F.lit(ORIGINALS_FOLDER), F.col("archive_name"))
        path = F.coalesce(
            tree_path(survey, F.col("module"), base_name(member)), archive_path
        )
        cause = F.coalesce(
            "cause", F.when(~is_safe_path(path), "no file can have this name")
        )
        entries = self._members.read().join(requests, "archive_id")
        derived = {"whole_path": path, "file_path": shorten_path(path), "cause": cause}
        entries = materialize(entries.withColumns(derived), "claims")
        valid = entries.filter(F.col("cause").isNull()).select(
            *PLACEMENT_COLUMNS, "whole_path"
        )
        self._arrange(greatest_by(valid, ["file_path"], MEMBER_KEY), archives)
        return entries.dropna(subset="cause").select(
            "archive_id", "archive_name", member, "cause"
        )

    def shortened_names(self) -> DataFrame:
        """Return files whose ``whole_path`` was shortened to a ``file_path`` of valid length."""
        return (
            self._placed()
            .filter(F.col("whole_path") != F.col("file_path"))
            .drop("state")
        )

    def listing(self) -> DataFrame:
        """List the extracted files in the tree, with metadata parsed from their paths."""
        groups = enumerate(
            ["survey_key", "module", "file_role", "member_name"], start=1
        )
        path = F.coalesce("whole_path", "file_path")
        return (
            list_files(self.spark, self.root)
            .join(self.shortened_names(), "file_path", "left")
            .filter(path.rlike(TREE_PATH_PATTERN))
            .select(
                "file_path",
                *(
                    F.regexp_extract(path, TREE_PATH_PATTERN, index).alias(name)
                    for index, name in groups
                ),
                "n_bytes",
            )
        )

    def _placed(self) -> DataFrame:
        return self._placements.read().filter(F.col("state") == "placed")

    def _list_new(self, requests: DataFrame, archives: DataFrame) -> None:
        new_ids = requests.select("archive_id").join(
            self._members.read(), "archive_id", "left_anti"
        )
        new_ids = materialize(new_ids, "wishes")
        members = union_all(
            [join_to_requests(list_members(fetch(new_ids, archives)), new_ids), new_ids]
        )
        self._members.merge(
            members.groupBy(MEMBER_KEY).agg(F.max("cause").alias("cause"))
        )

    def _arrange(self, target: DataFrame, archives: DataFrame) -> None:
        """Extract missing files and move outdated ones to the superseded directory.

        Each path is recorded before it is modified, so an interrupted run leaves no untracked file.
        """
        existing = self._placements.read().filter(F.col("state") != "gone")
        outdated = existing.join(target, "file_path", "left_anti").withColumn(
            "state", F.lit("gone")
        )
        missing = anti_join(target, self._placed(), PLACEMENT_COLUMNS).withColumn(
            "state", F.lit("placed")
        )
        changes = materialize(union_all([missing, outdated]), "placements")
        self._placements.merge(changes.withColumn("state", F.lit("changing")))

        tree = FileTree(self.spark, self.root)
        superseded = FileTree(self.spark, self._superseded)

        def move_outdated(file_path: str, archive_id: int) -> None:
            tree.hand_over(file_path, superseded, f"{archive_id}/{file_path}")

        for_each(
            changes.filter(F.col("state") == "gone"),
            ["file_path", "archive_id"],
            move_outdated,
        )
        _extract(changes.filter(F.col("state") == "placed"), archives, tree)
        self._placements.merge(changes)


def _extract(placements: DataFrame, archives: DataFrame, tree: FileTree) -> None:
    def write_files(zip_bytes: bytes, requests: list[dict]) -> None:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for request in requests:
            member = request["member_path"]
            with (
                io.BytesIO(zip_bytes) if member is None else archive.open(member)
            ) as content:
                tree.put(request["file_path"], content)

    for batch in fetch_in_batches(placements.select(PLACEMENT_COLUMNS), archives):
        for_each(batch, ["zip_bytes", "wishes"], write_files)
