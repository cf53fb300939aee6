"""DataFrames in which each row is a block of 64-bit columns, keyed by destination shard.

A language model has about one entry per corpus token. With one Spark row per entry, every shuffle
would be several times the size of the corpus; compressed blocks need only a few bytes per entry.
Spark stores, shuffles and groups the blocks, and NumPy processes all of a shard's blocks at once.
Blocks shrink as the shard count grows. Small blocks skip compression and per-block Python loops,
so the worst-case cost is one Spark row per entry.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.llm.batches import Ragged, lengths_to_offsets

FIELDS = "shard long, origin long, kind string, compressed boolean, data array<binary>"
MIN_COMPRESSED_VALUES = 100

_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.binary())]
_SCHEMA = pa.schema(zip(["shard", "origin", "kind", "compressed", "data"], _TYPES))


@dataclass(frozen=True)
class Blocks:
    """Blocks of one kind, each with an origin and a target shard. Columns hold one list per block."""

    kind: str
    shards: np.ndarray
    origins: np.ndarray
    columns: Sequence[Ragged]

    @property
    def values(self) -> list[np.ndarray]:
        """The values of each column, concatenated across all blocks."""
        return [column.values for column in self.columns]

    def reply(self, kind: str, *values: np.ndarray) -> "Blocks":
        """Build response blocks addressed to the origins, with one entry per received entry."""
        offsets = self.columns[0].offsets
        return Blocks(
            kind, self.origins, self.shards, [Ragged(arr, offsets) for arr in values]
        )


# One shard's blocks, keyed by kind and sorted by origin.
Inbox = dict[str, Blocks]
ShardHandler = Callable[[int, Inbox], Iterable[Blocks]]


def make_block(kind: str, shard: int, origin: int, *values: np.ndarray) -> Blocks:
    """Create a single block. Its columns may differ in length."""
    columns = [Ragged(arr, np.array([0, len(arr)])) for arr in values]
    return Blocks(kind, np.array([shard]), np.array([origin]), columns)


def scatter(
    kind: str, origin: int, n_shards: int, keys: np.ndarray, *values: np.ndarray
) -> Blocks:
    """Range-partition sorted hash keys and their values into one block per target shard."""
    shard_ids = ((keys >> 32) + 2**31) * n_shards >> 32
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    columns = [Ragged(arr, np.append(starts, len(keys))) for arr in (keys, *values)]
    return Blocks(kind, shard_ids[starts], np.full(len(starts), origin), columns)


def flat_map(
    table: DataFrame, func: Callable[[int, list[np.ndarray]], Blocks]
) -> DataFrame:
    """Map each stored block to zero or more blocks by calling ``func`` on its shard and columns."""
    return _map_blocks(
        table,
        lambda block: serialize_blocks([func(block.shards[0], block.values)]),
        FIELDS,
    )


def map_shards(messages: DataFrame, handler: ShardHandler) -> DataFrame:
    """Group blocks by target shard and call ``handler`` with each shard ID and its blocks."""

    def process_shard(key: tuple, rows: pa.Table) -> pa.Table:
        return serialize_blocks(handler(key[0].as_py(), _deserialize_blocks(rows)))

    return messages.groupBy("shard").applyInArrow(process_shard, FIELDS)


def cogroup_to_rows(
    stored: DataFrame,
    messages: DataFrame,
    handler: Callable[[int, Inbox], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup stored blocks and messages by shard and map each group to rows.

    Bucketed blocks are not shuffled.
    """

    def process_shard(
        key: tuple, stored_rows: pa.Table, message_rows: pa.Table
    ) -> pa.Table:
        return handler(
            key[0].as_py(),
            _deserialize_blocks(stored_rows) | _deserialize_blocks(message_rows),
        )

    return (
        stored.groupBy("shard")
        .cogroup(messages.groupBy("shard"))
        .applyInArrow(process_shard, schema)
    )


def cogroup_to_blocks(
    stored: DataFrame, messages: DataFrame, handler: ShardHandler
) -> DataFrame:
    """Like ``cogroup_to_rows``, but for a handler that returns blocks."""
    return cogroup_to_rows(
        stored,
        messages,
        lambda shard, inbox: serialize_blocks(handler(shard, inbox)),
        FIELDS,
    )


def filter_by_kind(table: DataFrame, *kinds: str) -> DataFrame:
    """Keep only blocks of the given kinds."""
    return table.filter(F.col("kind").isin(*kinds))


def sum_over_blocks(
    table: DataFrame, compute_metrics: Callable[[Blocks], Sequence[int]], size: int
) -> list[int]:
    """Compute ``size`` metrics per block and return their element-wise sums across all blocks."""

    def to_metric_rows(block: Blocks) -> pa.Table:
        return pa.table(
            {"no": np.arange(size), "n": np.array(compute_metrics(block), np.int64)}
        )

    sums = dict(
        _map_blocks(table, to_metric_rows, "no long, n long")
        .groupBy("no")
        .sum("n")
        .collect()
    )
    return [sums.get(i, 0) for i in range(size)]


def serialize_blocks(block_groups: Iterable[Blocks]) -> pa.Table:
    """Serialize blocks to an Arrow table with one row per block."""
    return pa.concat_tables([_SCHEMA.empty_table(), *map(_rows, block_groups)])


def _map_blocks(
    table: DataFrame, func: Callable[[Blocks], pa.Table], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (block,) = _deserialize_blocks(pa.table(batch.slice(i, 1))).values()
                yield from func(block).to_batches()

    return table.mapInArrow(process_partition, schema)


def _rows(blocks: Blocks) -> pa.Table:
    n_blocks = len(blocks.shards)
    n_columns = len(blocks.columns)
    compressed = max(map(len, blocks.values)) >= MIN_COMPRESSED_VALUES * n_blocks
    payloads = pa.concat_arrays(
        [_encode_column(column, compressed) for column in blocks.columns]
    )
    payloads_by_block = payloads.take(
        np.arange(len(payloads)).reshape(n_columns, n_blocks).T.ravel()
    )
    data = pa.ListArray.from_arrays(
        n_columns * np.arange(n_blocks + 1), payloads_by_block
    )
    metadata = pa.repeat(blocks.kind, n_blocks), pa.repeat(compressed, n_blocks)
    return pa.table([blocks.shards, blocks.origins, *metadata, data], schema=_SCHEMA)


def _encode_column(column: Ragged, compressed: bool) -> pa.Array:
    """Encode each list as binary, byte-shuffling before compression so small integers compress well."""
    values = np.ascontiguousarray(column.values, "<i8")
    if not compressed:
        buffers = [
            None,
            pa.py_buffer((8 * column.offsets).astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(column), buffers)
    compress = zstandard.ZstdCompressor(level=1).compress
    value_bytes = values.view(np.uint8).reshape(-1, 8)
    block_slices = map(slice, column.offsets, column.offsets[1:])
    return pa.array(
        [compress(value_bytes[s].T.tobytes()) for s in block_slices], pa.binary()
    )


def _decode_column(payloads: pa.Array, compressed: pa.Array) -> Ragged:
    decompress = zstandard.ZstdDecompressor().decompress
    shuffled_bytes = (
        np.frombuffer(decompress(payload.as_py()), np.uint8)
        for payload in payloads.filter(compressed)
    )
    decoded = pa.array(
        [np.stack(arr.reshape(8, -1), axis=1).tobytes() for arr in shuffled_bytes],
        payloads.type,
    )
    payloads = pc.replace_with_mask(payloads, compressed, decoded)
    offsets = lengths_to_offsets(pc.binary_length(payloads).to_numpy() // 8)
    return Ragged(
        np.frombuffer(payloads.buffers()[2] or b"", "<i8", offsets[-1]), offsets
    )


def _deserialize_blocks(rows: pa.Table) -> Inbox:
    inbox = {}
    for kind in rows["kind"].unique().to_pylist():
        kind_rows = rows.filter(pc.equal(rows["kind"], kind)).sort_by("origin")
        shards, origins, _, compressed, data = (
            column.combine_chunks() for column in kind_rows.columns
        )
        encoded_columns = (pc.list_element(data, i) for i in range(len(data[0])))
        columns = [_decode_column(column, compressed) for column in encoded_columns]
        inbox[kind] = Blocks(kind, shards.to_numpy(), origins.to_numpy(), columns)
    return inbox
