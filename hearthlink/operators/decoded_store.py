"""Incremental cache of decoded archives, so that later runs decode only new copies."""

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.operators.archives import fetch, join_to_requests
from hearthlink.relational import empty_dataframe, union_all
from hearthlink.sources.archives import decode_data_files
from hearthlink.sources.decoding import (
    FILE_FIELDS,
    Layout,
    get_decoded_schema,
    select_file_rows,
    select_record_rows,
)
from hearthlink.storage.keyed_table import KeyedTable

COPY = ["archive_name", "archive_id", "landed_at"]

_FILE = ", ".join(["member_path string", *map(" ".join, FILE_FIELDS.items())])
INDEX_SCHEMA = f"""
    archive_name string, archive_id bigint, landed_at timestamp, part int, part_size bigint,
    files array<struct<{_FILE}>>"""


class DecodedStore:
    """Decoded rows stored as one part per run, with an index of each archive's current copy.

    The index is written last, so an interrupted run leaves the store unchanged. When most copies in
    a part are superseded, the rest are compacted into the next part and its directory is reused.
    Each layout has a separate store.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.path = f"{path}/{hashlib.sha256(repr(layout).encode()).hexdigest()[:12]}"
        self.layout = layout
        self.index = KeyedTable(
            spark, f"{self.path}/index", INDEX_SCHEMA, ["archive_name"]
        )

    def add(
        self,
        copies: DataFrame,
        archives: DataFrame,
        select_file: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Decode ``copies``, which must be materialized, and upsert them by archive name.

        ``select_file`` adds the ``file_format`` and ``data_file`` to read to the fetched archives.
        """
        n_copies = copies.count()
        if not n_copies:
            return
        part, to_compact, n_to_compact = self._next_part(copies)
        fetched = select_file(fetch(copies, archives)).drop("archive_name")
        decoded = decode_data_files(fetched, self.layout)
        if n_to_compact:
            decoded = join_to_requests(decoded, copies.select("archive_id"))
            decoded = decoded.unionByName(
                self._rows(to_compact.select("archive_id", "part"))
            )
        decoded.write.parquet(f"{self.path}/part-{part}", mode="overwrite")

        files_agg = F.collect_list(F.struct("member_path", *FILE_FIELDS)).alias("files")
        files = select_file_rows(self._part(part)).groupBy("archive_id").agg(files_agg)
        entries = (
            copies.select(COPY)
            .union(to_compact.select(COPY))
            .join(files, "archive_id", "left")
        )
        part_size = F.lit(n_copies + n_to_compact).cast("bigint")
        self.index.merge(
            entries.withColumns({"part": F.lit(part), "part_size": part_size})
        )

    def files(self) -> DataFrame:
        """Return the file metadata of current copies, with each copy's name, id and ``part``."""
        return self.index.read().select(*COPY, "part", F.inline("files"))

    def records(self, requests: DataFrame) -> DataFrame:
        """Return the decoded records of the requested copies, with any extra request columns.

        ``requests`` must be materialized and have one row per ``archive_id``, with its ``part``.
        """
        return select_record_rows(self._rows(requests))

    def _rows(self, requests: DataFrame) -> DataFrame:
        part_numbers = sorted(
            row.part for row in requests.select("part").dropna().distinct().collect()
        )
        parts = [
            self._part(number).withColumn("found_in", F.lit(number))
            for number in part_numbers
        ]
        decoded = union_all(
            parts or [empty_dataframe(self.spark, f"{self._fields}, found_in int")]
        )
        current = join_to_requests(decoded, requests).filter(
            F.col("found_in") == F.col("part")
        )
        return current.drop("found_in", "part")

    def _next_part(self, copies: DataFrame) -> tuple[int, DataFrame, int]:
        """Return the lowest unused part number, the copies to compact into it and their count."""
        index = self.index.read()
        replaced = copies.select("archive_name", F.lit(True).alias("replaced"))
        is_live = F.col("replaced").isNull()
        entries = index.join(replaced, "archive_name", "left")
        usage = entries.groupBy("part", "part_size").agg(F.count_if(is_live)).collect()
        sparse_parts = {
            part: n_live for part, size, n_live in usage if 2 * n_live < size
        }
        free_part = next(
            number for number in count() if all(number != row.part for row in usage)
        )
        return (
            free_part,
            entries.filter(is_live & F.col("part").isin(*sparse_parts)),
            sum(sparse_parts.values()),
        )

    def _part(self, number: int) -> DataFrame:
        return self.spark.read.schema(self._fields).parquet(
            f"{self.path}/part-{number}"
        )

    @property
    def _fields(self) -> str:
        return (
            f"archive_id bigint, member_path string, {get_decoded_schema(self.layout)}"
        )
