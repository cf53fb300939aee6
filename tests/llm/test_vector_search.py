"""Tests for exact top-k search with vector-approximation files (VA-files)."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from hearthlink.llm import queries
from hearthlink.llm.queries_sql import NEAREST_VECTORS_SQL
from hearthlink.llm.vector_search import ApproximationFile, top_k_by_inner_product
from tests.llm.corpus import write_corpus
from tests.support.builders import make_df
from tests.support.compare import assert_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>, score string, block string"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


def test_job_matches_reference_sql_on_edge_case_vectors(spark, tmp_path):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(0, 0.2, (1300, 12)).tolist(), -200)
    )
    vectors |= {vec_id: vectors[0] for vec_id in range(1, 400, 3)}
    vectors |= {
        200: None,
        300: [0.5, None],
        400: [math.nan] * 12,
        500: [],
        600: [0.0] * 12,
    }
    vectors |= {
        5: [math.inf] * 12,
        6: [-math.inf] * 12,
        700: [0.9, -0.9],
        8: [0.1] * 20,
    }
    data_dir = write_corpus(tmp_path, embeddings=vectors.items())
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(NEAREST_VECTORS_SQL))
    actual = queries.nearest_vectors(spark, data_dir).toArrow()
    assert actual.schema.types == expected.schema.types and len(actual) == 100
    assert_rows(actual, expected)


@pytest.mark.parametrize(("bits", "k"), [(1, 5), (8, 200)])
def test_top_k_is_exact_with_small_blocks_and_coarse_quantization(spark, bits, k):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (90, 4)).tolist()))
    rows += rows[:10]
    vectors = make_df(spark, [*rows, (None, [9] * 4), (99, None)], VECTOR_SCHEMA)
    actual = top_k_by_inner_product(vectors, vectors, k, bits, block_rows=25)
    assert_rows(actual, brute_force_top_k(rows, rows[:90], k))


def test_search_reads_few_exact_vectors():
    class VectorReadCounter:
        n_read = 0

        def __getitem__(self, indices):
            self.n_read += len(indices)
            return vectors[indices]

    ids = np.arange(5000)
    vectors = np.random.default_rng(0).integers(-500, 500, (5000, 32))
    va_file = ApproximationFile.build(ids, vectors, bits=6)
    spy_file = ApproximationFile(
        ids, va_file.low, va_file.width, va_file.cells, VectorReadCounter()
    )
    _, top_ids, _ = spy_file.search(np.array([-1]), vectors[:1], 10)
    assert list(top_ids) == list(np.argsort(-(vectors @ vectors[0]))[:10])
    assert spy_file.exact.n_read < 100


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    rows = [(vec_id, [2 * 10**9, vec_id % 3]) for vec_id in range(6)]
    vectors = make_df(spark, rows, VECTOR_SCHEMA)
    assert_rows(
        top_k_by_inner_product(vectors, vectors, 2), brute_force_top_k(rows, rows, 2)
    )
    overflow_df = make_df(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="64 bits"):
        top_k_by_inner_product(overflow_df, overflow_df, 1).collect()
