"""A keyed Parquet table that supports batch upserts and exposes one row per key."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlink.relational import empty_dataframe, repartition_by_row_count, union_all
from hearthlink.session import small_tasks
from hearthlink.storage import paths

# Exceeding this part count triggers compaction of the newest parts into one.
MAX_PARTS = 8

# By default Spark packs at most 32 files into a split, so this bounds the rows per scan task.
ROWS_PER_FILE = 200_000

# Bounds memory use: a task that deduplicates by key holds all of its rows.
ROWS_PER_TASK = 500_000

# Reduces a DataFrame to one row per key. The result must not depend on how rows were batched.
Combiner = Callable[[DataFrame], DataFrame]


def make_aggregate_combiner(
    keys: Sequence[str], agg_funcs: Mapping[str, Callable[[str], Column]]
) -> Combiner:
    """Build a combiner that groups by ``keys`` and applies one aggregate per value column."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)


@dataclass(frozen=True)
class _Commit:
    number: int
    last_batch_id: int
    # Row count of each active part, oldest first.
    parts: dict[str, int]


class KeyedTable:
    """A merge-on-read table with one part per batch, so merge cost scales with batch size.

    Keys that appear in several parts are resolved at read time by ``combiner`` if given; otherwise
    the newest part wins. A small commit file lists the active parts, so an interrupted merge leaves
    the table unchanged. Directories of compacted parts are reused. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combiner: Combiner | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._combine = combiner

    def read(self) -> DataFrame:
        """Return a snapshot as of the latest commit. Call again after further merges."""
        return self._read(self._last_commit().parts)

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch. Without a combiner, keys must be unique within the batch.

        Streaming callers pass ``batch_id`` so that a replayed batch is merged only once.
        """
        commit = self._last_commit()
        if batch_id is not None and batch_id <= commit.last_batch_id:
            return
        if self._combine:
            with small_tasks(batch_df.sparkSession, batch_df):
                part_name, n_rows = self._write(self._combine(batch_df), commit.parts)
        else:
            part_name, n_rows = self._write(batch_df, commit.parts)
        if not n_rows:
            return
        parts = commit.parts | {part_name: n_rows}
        if len(parts) > MAX_PARTS:
            parts = self._compacted(parts)
        last_batch_id = commit.last_batch_id if batch_id is None else batch_id
        self._publish(_Commit(commit.number + 1, last_batch_id, parts))

    def _compacted(self, parts: dict[str, int]) -> dict[str, int]:
        """Compact the newest parts, including an older one only once they total half its size."""
        names, sizes = list(parts), list(parts.values())
        start = len(names) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        part_name, n_rows = self._write(
            self._read(dict(zip(names[start:], sizes[start:]))), parts
        )
        return dict(zip(names[:start], sizes)) | {part_name: n_rows}

    def _write(self, df: DataFrame, active_parts: Mapping[str, int]) -> tuple[str, int]:
        name = next(
            name for index in count() if (name := f"part-{index}") not in active_parts
        )
        part_dir = f"{self.path}/{name}"
        is_new = not paths.exists(self.spark, part_dir)
        writer = df.select(self.schema.names).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer.parquet(part_dir, mode="overwrite")
        n_rows = self._part(name).count()
        if is_new and not n_rows:
            paths.remove(self.spark, part_dir)
        return name, n_rows

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def _read(self, part_sizes: Mapping[str, int]) -> DataFrame:
        part_dfs = [self._part(name) for name in part_sizes]
        if len(part_dfs) < 2:
            return part_dfs[0] if part_dfs else empty_dataframe(self.spark, self.schema)
        df = union_all(
            part_df.withColumn("_age", F.lit(-i)) for i, part_df in enumerate(part_dfs)
        )
        # Keys are unique within each part, so map-side aggregation would only waste memory.
        df = repartition_by_row_count(
            df, self.keys, sum(part_sizes.values()), ROWS_PER_TASK
        )
        if self._combine:
            return self._combine(df.drop("_age")).select(self.schema.names)
        values = F.struct(
            "_age", *(name for name in self.schema.names if name not in self.keys)
        )
        latest_df = df.groupBy(self.keys).agg(F.min_by(values, "_age").alias("_newest"))
        return latest_df.select(*self.keys, "_newest.*").select(self.schema.names)

    def _last_commit(self) -> _Commit:
        log_dir = f"{self.path}/_commits"
        names = [
            name
            for name in paths.list_child_names(self.spark, log_dir)
            if name.endswith(".json")
        ]
        if not names:
            return _Commit(number=0, last_batch_id=-1, parts={})
        return _Commit(
            **json.loads(paths.read_text(self.spark, f"{log_dir}/{max(names)}"))
        )

    def _publish(self, commit: _Commit) -> None:
        path = f"{self.path}/_commits/{commit.number:012d}.json"
        paths.write_text_atomically(self.spark, path, json.dumps(asdict(commit)))
