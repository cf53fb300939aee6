"""Helpers for running Python on executors, used only for file I/O that Spark can't express."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A chunk of rows stored as equal-length columns. Omitted columns are treated as null.
ColumnBatch = Mapping[str, Sequence | pa.Array]

ROWS_PER_BATCH = 10_000
BYTES_PER_BATCH = 32 * 1024 * 1024

# Cap the buffered chunks: each has kilobytes of overhead, even if it holds a single row.
PIECES_PER_BATCH = 256


def get_batch_size(chunk: ColumnBatch) -> int:
    """Return the number of rows in a chunk."""
    return len(next(iter(chunk.values())))


def flat_map(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., Iterable[ColumnBatch]],
) -> DataFrame:
    """Map each input row to zero or more output rows.

    ``func`` is called with the row's ``input_cols`` values and yields chunks with the columns
    declared in ``output_ddl``. All other columns are passed through to each output row. Chunks are
    streamed out in Arrow batches, so a single row's output does not have to fit in memory.
    """
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    output_schema = StructType.fromDDL(output_ddl)
    output_types = {field.name: field.type for field in to_arrow_schema(output_schema)}

    def to_arrow(chunk: ColumnBatch) -> dict[str, pa.Array]:
        present_cols = (name for name in output_types if name in chunk)
        return {
            name: pa.array(chunk[name], output_types[name]) for name in present_cols
        }

    def build_batch(
        source: pa.RecordBatch, chunks: list[tuple[int, int, ColumnBatch]]
    ) -> pa.RecordBatch:
        row_indices, sizes, _ = zip(*chunks)
        columns = source.take(np.repeat(row_indices, sizes)).columns
        for name, dtype in output_types.items():
            arrays = [
                chunk[name] if name in chunk else pa.nulls(size, dtype)
                for _, size, chunk in chunks
            ]
            columns.append(pa.concat_arrays(arrays))
        return pa.RecordBatch.from_arrays(columns, [*passthrough_cols, *output_types])

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source = batch.select(passthrough_cols)
            chunks = []
            n_rows = 0
            n_bytes = 0
            for row_index, values in enumerate(
                zip(*(batch[name] for name in input_cols))
            ):
                for chunk in func(*(value.as_py() for value in values)):
                    size = get_batch_size(chunk)
                    arrays = to_arrow(chunk)
                    chunks.append((row_index, size, arrays))
                    n_rows += size
                    n_bytes += sum(
                        array.get_total_buffer_size() for array in arrays.values()
                    )
                    is_full = n_rows >= ROWS_PER_BATCH or n_bytes >= BYTES_PER_BATCH
                    if is_full or len(chunks) >= PIECES_PER_BATCH:
                        yield build_batch(source, chunks)
                        chunks, n_rows, n_bytes = [], 0, 0
            if chunks:
                yield build_batch(source, chunks)

    return df.mapInArrow(
        map_partition,
        StructType([*(df.schema[name] for name in passthrough_cols), *output_schema]),
    )


def for_each(
    df: DataFrame, input_cols: Sequence[str], action: Callable[..., None]
) -> None:
    """Call ``action`` on the executors with each row's ``input_cols``. It must be idempotent."""

    def run_action(*values) -> list[ColumnBatch]:
        action(*values)
        return []

    result_df = flat_map(df.select(*input_cols), input_cols, "done boolean", run_action)
    result_df.write.format("noop").mode("append").save()
