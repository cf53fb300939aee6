"""Read records from UTF-8 text files in parallel, even from one large file with multiline fields.

Spark reads such a file in a single task, since parsing a line depends on all preceding quotes.
This module uses two passes instead. The first validates each block of lines and computes its final
quote state for both possible initial states (outside or inside quotes). That identifies the blocks
that start on a record boundary, and the second pass reads the splits between those boundaries.
"""

import codecs
import re
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.storage.file_tree import open_file
from hearthlink.storage.scratch import materialize
from hearthlink.tasks import ColumnBatch, flat_map

BLOCK_BYTES = 32 * 1024 * 1024

# Record patterns, excluding line endings. A quote starts quoting only as a field's first character.
LINE = rb"(?:[^\r\n]++|\r(?!\n))++"
CSV_RECORD = rb'(?:[^"\r\n]++|\r(?!\n)|(?<![^,\n])"(?:[^"]++|"")*+"?|")++'
_ENDS_OUTSIDE_QUOTES = re.compile(
    rb'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+'
)

_BLOCK_FIELDS = "start bigint, valid boolean, ends_quoted array<boolean>"
_RUN_FIELDS = "start bigint, end bigint, header string, cause string"


@dataclass(frozen=True)
class TextFiles:
    """Text files divided into record-aligned splits (``runs``), with their file metadata columns.

    Each split has ``start`` and ``end`` byte offsets and its file's ``header``. An unusable file
    has a single row with a ``cause`` instead.
    """

    runs: DataFrame
    record: bytes

    def records(self) -> DataFrame:
        """Read each ``record`` after the header, without its LF or CRLF, skipping empty lines."""
        splits = self.runs.filter(F.col("cause").isNull()).drop("header", "cause")
        splits = splits.repartition(
            _get_default_parallelism(splits), "location", "start"
        )
        read_split = partial(_read_records, self.record)
        return flat_map(
            splits, ["location", "start", "end"], "record string", read_split
        )

    def unusable(self) -> DataFrame:
        """Return the rejected files with their failure ``cause``."""
        return (
            self.runs.dropna(subset="cause").drop("start", "end", "header").distinct()
        )


def split_files(files: DataFrame, record: bytes) -> TextFiles:
    """Compute splits for reading the listed files by ``LINE``, or by ``CSV_RECORD`` with a header.

    Byte-order marks are optional and line endings may vary by file. Any invalid UTF-8 makes the
    entire file unusable.
    """
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(BLOCK_BYTES)
    )
    blocks = files.select(
        F.struct("*").alias("file"), "location", F.explode(offsets).alias("at")
    )
    blocks = blocks.repartition(_get_default_parallelism(files), "location", "at")
    blocks = flat_map(
        blocks, ["location", "at"], _BLOCK_FIELDS, partial(_scan_block, BLOCK_BYTES)
    )
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("start", "valid", "ends_quoted"))
    )
    blocks_by_file = blocks.groupBy("file").agg(sorted_blocks.alias("blocks"))
    inputs = {name: F.col("file")[name] for name in ("location", "n_bytes")}
    compute_splits = partial(_compute_splits, record == CSV_RECORD)
    splits = flat_map(
        blocks_by_file.withColumns(inputs),
        [*inputs, "blocks"],
        _RUN_FIELDS,
        compute_splits,
    )
    return TextFiles(
        materialize(splits.select("file.*", "*").drop("file"), "text-runs"), record
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _seek_line_start(file: BinaryIO, offset: int) -> int:
    """Seek to the first line starting at or after ``offset``, skipping any byte-order mark."""
    if offset:
        file.seek(offset - 1)
        file.readline()
    elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    return file.tell()


def _scan_block(size: int, location: dict, offset: int) -> list[ColumnBatch]:
    with open_file(location) as file:
        start = _seek_line_start(file, offset)
        lines = file.read(max(offset + size - start, 0))
        if lines and not lines.endswith(b"\n"):
            lines += file.readline()
    if offset and not lines:
        return []
    is_valid_utf8 = lines.decode(errors="ignore").encode() == lines
    ends_quoted = [
        not _ENDS_OUTSIDE_QUOTES.fullmatch(prefix + lines) for prefix in (b"", b'"')
    ]
    return [{"start": [start], "valid": [is_valid_utf8], "ends_quoted": [ends_quoted]}]


def _compute_splits(
    is_csv: bool, location: dict, n_bytes: int, blocks: list[dict]
) -> list[ColumnBatch]:
    if not all(block["valid"] for block in blocks):
        return [{"cause": ["the file isn't valid UTF-8"]}]
    header, data_start = (
        _read_header(location) if is_csv else (None, blocks[0]["start"])
    )
    starts, in_quotes = [data_start], False
    for block in blocks:
        if not in_quotes and block["start"] > starts[-1]:
            starts.append(block["start"])
        in_quotes = is_csv and block["ends_quoted"][in_quotes]
    return [
        {
            "start": starts,
            "end": [*starts[1:], n_bytes],
            "header": [header] * len(starts),
        }
    ]


def _read_header(location: dict) -> tuple[str, int]:
    """Return a file's header record and the byte offset immediately after it."""
    with open_file(location) as file:
        _seek_line_start(file, 0)
        header = b""
        for line in file:
            header = (header + line).lstrip(b"\r\n")
            if header and _ENDS_OUTSIDE_QUOTES.fullmatch(header):
                break
        return header.rstrip(b"\r\n").decode(), file.tell()


def _read_records(
    record: bytes, location: dict, start: int, end: int
) -> list[ColumnBatch]:
    with open_file(location) as file:
        file.seek(start)
        return [
            {
                "record": pa.array(
                    re.findall(record, file.read(end - start)), pa.string()
                )
            }
        ]
