"""Tests for the limits on how much output a Python worker buffers before emitting a batch."""

import pyarrow as pa
import pytest

from hearthlink import tasks


@pytest.fixture
def batches_sent(spark, monkeypatch):
    """Run the ``flat_map`` worker function in-process, mapping each input row to one list of labels."""
    df = spark.range(0)
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)

    def collect_batches(labels: list[list[str]]) -> list[pa.RecordBatch]:
        output_schema = "labels array<string>"
        worker_fn = tasks.flat_map(
            df.withColumn("file", df.id), ["id"], output_schema, make_mapper(labels)
        )
        row_ids = list(range(len(labels)))
        batches = list(worker_fn([pa.record_batch({"id": row_ids, "file": row_ids})]))
        assert pa.Table.from_batches(batches).to_pydict() == {
            "file": row_ids,
            "labels": labels,
        }
        return batches

    def make_mapper(labels: list[list[str]]):
        return lambda row_id: [{"labels": [labels[row_id]]}]

    return collect_batches


def test_file_metadata_batches_have_bounded_row_count(batches_sent):
    batches = batches_sent([[f"label {i}"] for i in range(3000)])
    assert max(batch.num_rows for batch in batches) <= 256


def test_python_lists_count_towards_batch_byte_limit(batches_sent, monkeypatch):
    monkeypatch.setattr(tasks, "BYTES_PER_BATCH", 100_000)
    batches = batches_sent([["x" * 100] * 100] * 100)
    assert max(batch.nbytes for batch in batches) < 120_000
