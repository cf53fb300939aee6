"""Exact top-k inner product search using vector-approximation files (VA-files).

Each block of vectors is quantized to a grid, using one byte per component. A query scans the grid
cells to bound every score, then evaluates exact vectors in descending order of upper bound until no
remaining candidate can reach the k-th result. This is the same as ordering by lower bound with the
negated score as the distance. Each pair of vector block and query group is searched in a task of
bounded size, and the per-block results are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlink.storage.scratch import materialize

VALUES_PER_BLOCK = 1 << 21
MIN_BLOCK_ROWS = 1024
BOUNDS_PER_BATCH = 1 << 21

_INDEX_SCHEMA = (
    "block long, ids binary, low binary, width binary, cells binary, exact binary"
)
_HIT_FIELDS = ["query_id", "vec_id", "score"]


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``; null and non-finite values become null."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(scale * value))

    return F.transform(vector, quantize)


@dataclass(frozen=True)
class ApproximationFile:
    """Vectors and their grid cells. Cells span ``width`` integers each, starting at ``low``."""

    ids: np.ndarray
    low: np.ndarray
    width: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Quantize the vectors, splitting each component's range into ``2 ** bits`` cells."""
        low = vectors.min(axis=0)
        width = (vectors.max(axis=0) - low >> bits) + 1
        return cls(
            ids, low, width, ((vectors - low) // width).astype(np.uint8), vectors
        )

    @classmethod
    def from_row(cls, row: dict) -> "ApproximationFile":
        """Deserialize a VA-file from a row of binary-encoded arrays."""
        names = ["ids", "low", "width", "exact"]
        ids, low, width, exact = (np.frombuffer(row[name], np.int64) for name in names)
        cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), len(low))
        return cls(ids, low, width, cells, exact.reshape(cells.shape))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return each query's top k hits as column arrays, excluding vectors with its own id."""
        centres = self.low + (self.cells + 0.5) * self.width - 0.5
        # Error bound: half a cell either way, plus a margin well above floating-point error.
        radius = (self.width - 1) / 2 + 1e-9 * np.abs(centres).max(axis=0)
        batch_size = max(BOUNDS_PER_BATCH // len(self.ids), 1)
        hits = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            estimates = queries[batch] @ centres.T
            error_bounds = np.abs(queries[batch]) @ radius
            for query_args in zip(
                query_ids[batch], queries[batch], estimates, error_bounds
            ):
                hits.append(self._refine(*query_args, k))
        return list(np.concatenate(hits, axis=1))

    def _refine(
        self,
        query_id: int,
        query: np.ndarray,
        estimates: np.ndarray,
        error_bound: float,
        k: int,
    ) -> np.ndarray:
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > k:
            kth_lower_bound = np.partition(estimates[candidates], -k)[-k] - error_bound
            candidates = candidates[
                estimates[candidates] + error_bound >= kth_lower_bound
            ]
        candidates = candidates[np.argsort(-estimates[candidates])]
        ids = self.ids[:0]
        scores = self.ids[:0]
        batch_size = k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self.exact[batch] @ query)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            batch_size = 2 * batch_size
            candidates = candidates[estimates[candidates] + error_bound >= scores[-1]]
        return np.stack([np.full(len(ids), query_id), ids, scores])


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int = 6,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. A query never matches a row
    with its own id, and returns all other rows if there are fewer than k. Ties go to the smaller
    id. ``bits`` (1 to 8) and ``block_rows`` affect performance but never the result.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows in ``vectors`` count as separate hits; queries are deduplicated by
    id, keeping the minimum vector. If either input is empty, so is the result. Other columns are
    ignored. Vectors whose norm is large enough for a score to overflow 64 bits raise an error.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive and bits between 1 and 8")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = materialize(queries, "search-queries")
    n_vectors, max_dimension = vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    dimension = max(max_dimension or 0, 1)
    max_rows = block_rows or max(VALUES_PER_BLOCK // max(dimension, k), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        -(-n_vectors // max_rows), min(parallelism, n_vectors // MIN_BLOCK_ROWS), 1
    )
    n_groups = max(-(-queries.count() // max_rows), 1)

    def build_index(rows: pa.Table) -> pa.Table:
        va_file = ApproximationFile.build(*_to_matrix(rows, dimension), bits)
        arrays = {name: [array.tobytes()] for name, array in vars(va_file).items()}
        return pa.table({"block": rows["block"][:1], **arrays})

    def search_block(va_files: pa.Table, block_queries: pa.Table) -> pa.Table:
        hits = [np.zeros(0, np.int64)] * 3
        if va_files.num_rows and block_queries.num_rows:
            va_file = ApproximationFile.from_row(va_files.to_pylist()[0])
            hits = va_file.search(*_to_matrix(block_queries, dimension), k)
        return pa.table(hits, _HIT_FIELDS)

    va_files = vectors.withColumn("block", _hash_partition_id(n_blocks)).groupBy(
        "block"
    )
    va_files = va_files.applyInArrow(build_index, _INDEX_SCHEMA).withColumn(
        "group", _explode_partition_ids(n_groups)
    )
    replicated_queries = queries.withColumn(
        "group", _hash_partition_id(n_groups)
    ).withColumn("block", _explode_partition_ids(n_blocks))
    cogrouped = va_files.groupBy("block", "group").cogroup(
        replicated_queries.groupBy("block", "group")
    )
    hits = cogrouped.applyInArrow(
        search_block, ", ".join(f"{name} long" for name in _HIT_FIELDS)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1)))


def _to_matrix(rows: pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of the vectors, zero-padded or truncated to ``dimension``."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimension, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if np.linalg.norm(matrix, axis=1).max() >= 3e9:
        raise OverflowError("the scores of vectors longer than 3e9 may not fit 64 bits")
    return rows["vec_id"].to_numpy(), matrix[:, :dimension]
