"""Decode a data file into one metadata row followed by its records in wide or long layout.

Decoding is all-or-nothing per file. Errors are recorded in ``cause`` instead of failing the job.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import BinaryIO, Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.settings import Variable
from hearthlink.sources.data_files import (
    CHUNK_BYTES,
    READERS,
    Chunk,
    Codes,
    as_number,
    as_text,
)
from hearthlink.storage.file_tree import open_file
from hearthlink.tasks import ColumnBatch, flat_map

# Maximum number of values to buffer until a file is fully read. Larger files are read twice.
HELD_BACK_VALUES = 20_000_000

# Whether to emit labelled variables as codes or as label text, or to skip records entirely.
RecordMode = Literal["codes", "labels", "none"]

FILE_FIELDS = {
    "outcome": "string",
    "cause": "string",
    "n_rows": "bigint",
    "variables": """array<struct<
        var_name string, var_label string,
        value_labels array<struct<code bigint, label string>>, is_text boolean, n_lost bigint>>""",
}


@dataclass(frozen=True)
class WideLayout:
    """Layout with one row per record and one typed column per selected variable.

    If ``whole_header`` is set, the file's metadata row also describes unselected variables.
    """

    variables: Sequence[Variable]
    records: RecordMode
    whole_header: bool = False

    @property
    def fields(self) -> dict[str, str]:
        """Output column names and types, excluding ``record_no``."""
        return {
            variable.name: self._column_type(variable) for variable in self.variables
        }

    def choose(self, names: Sequence[str]) -> tuple[list[str], list[str] | None]:
        """Return the variables to describe and those to read (None if records are skipped)."""
        requested_names = {variable.name.lower() for variable in self.variables}
        matched_names = [name for name in names if name.lower() in requested_names]
        metadata_names = list(names) if self.whole_header else matched_names
        return metadata_names, None if self.records == "none" else matched_names

    def losses(self, chunk: Chunk) -> dict[str, int]:
        """Count the values of each variable that its column type can't represent exactly."""
        return {
            name: as_number(values, variable.dtype).null_count
            - _normalize_values(values).null_count
            for name, variable, values in self._matched(chunk)
            if self._column_type(variable) != "string"
        }

    def piece(self, n_before: int, chunk: Chunk, codes: Codes) -> ColumnBatch:
        """Convert a chunk of records to a column batch in wide layout."""
        batch = {"record_no": np.arange(n_before + 1, n_before + chunk[0] + 1)}
        for name, variable, values in self._matched(chunk):
            if self._column_type(variable) == "string":
                batch[variable.name] = as_text(
                    values, codes[name] if variable.labelled else {}
                )
            else:
                batch[variable.name] = as_number(values, variable.dtype)
        return batch

    def _matched(
        self, chunk: Chunk
    ) -> list[tuple[str, Variable, np.ndarray | pa.Array]]:
        variables_by_name = {
            variable.name.lower(): variable for variable in self.variables
        }
        return [
            (name, variables_by_name[name.lower()], values)
            for name, values in chunk[1].items()
        ]

    def _column_type(self, variable: Variable) -> str:
        return (
            "string"
            if variable.labelled and self.records == "labels"
            else variable.dtype
        )


@dataclass(frozen=True)
class LongLayout:
    """Schema-independent layout with one row per variable per chunk of records.

    The chunk starts at ``record_no``, and its values are stored in either ``numbers`` or ``texts``.
    """

    @property
    def fields(self) -> dict[str, str]:
        """Output column names and types, excluding ``record_no``."""
        return {
            "var_name": "string",
            "numbers": "array<double>",
            "texts": "array<string>",
        }

    def choose(self, names: Sequence[str]) -> tuple[list[str], list[str]]:
        """Select all variables for both the metadata and the records."""
        return list(names), list(names)

    def losses(self, chunk: Chunk) -> dict[str, int]:
        """Return no counts, since this layout is lossless."""
        return {}

    def piece(self, n_before: int, chunk: Chunk, codes: Codes) -> ColumnBatch:
        """Convert a chunk of records to a column batch in long layout."""
        n_records = chunk[0]
        columns = [_normalize_values(values) for values in chunk[1].values()]
        batch = {"record_no": [n_before + 1] * len(columns), "var_name": list(chunk[1])}
        for name, dtype in {"numbers": pa.float64(), "texts": pa.string()}.items():
            matches_type = np.array([column.type == dtype for column in columns], bool)
            values = pa.chunked_array(
                compress(columns, matches_type), dtype
            ).combine_chunks()
            offsets = np.append(0, np.cumsum(matches_type * n_records))
            batch[name] = pa.ListArray.from_arrays(
                offsets, values, mask=pa.array(~matches_type)
            )
        return batch


Layout = WideLayout | LongLayout


def get_decoded_schema(layout: Layout) -> str:
    """Return the combined DDL schema for file metadata rows and record rows."""
    fields = FILE_FIELDS | {"record_no": "bigint"} | layout.fields
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def select_file_rows(decoded: DataFrame) -> DataFrame:
    """Select the metadata rows, one per data file or failed archive.

    Each row has the ``outcome`` (``read``, ``unreadable``, ``no_data_file`` or ``bad_archive``),
    the ``cause`` of a failure, ``n_rows`` and the ``variables`` found. A variable's ``n_lost``
    counts the values that became null because its column type can't represent them.
    """
    return decoded.filter(F.col("outcome").isNotNull())


def select_record_rows(decoded: DataFrame) -> DataFrame:
    """Select the record rows, numbered within each file by ``record_no``."""
    return decoded.filter(F.col("record_no").isNotNull()).drop(*FILE_FIELDS)


def lost_values(files: DataFrame, *key_columns: str) -> DataFrame:
    """Return ``n_lost`` for each file and variable that lost values in type conversion."""
    variables = files.select(*key_columns, F.inline("variables"))
    return variables.filter(F.col("n_lost") > 0).select(
        *key_columns, "var_name", "n_lost"
    )


def decode_loose_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Decode each listed file directly from its ``location``, using its ``file_format``."""

    def decode(location: dict, n_bytes: int, file_format: str) -> Iterator[ColumnBatch]:
        try:
            return decode_file(
                lambda: open_file(location), n_bytes, file_format, layout
            )
        except Exception as error:
            return iter([build_failure_batch("unreadable", error)])

    return flat_map(
        files,
        ["location", "n_bytes", "file_format"],
        get_decoded_schema(layout),
        decode,
    )


def build_failure_batch(outcome: str, error: Exception) -> ColumnBatch:
    """Build a file's failure row. Re-raise MemoryError, which is a task failure, not bad data."""
    if isinstance(error, MemoryError):
        raise error
    return {"outcome": [outcome], "cause": [f"{type(error).__name__}: {error}"]}


def decode_file(
    open_stream: Callable[[], BinaryIO], n_bytes: int, file_format: str, layout: Layout
) -> Iterator[ColumnBatch]:
    """Eagerly read a file to EOF, then return an iterator of its metadata and record batches."""
    with open_stream() as stream:
        reader = READERS[file_format](stream, n_bytes)
        metadata_names, names = layout.choose(list(reader.labels))
        fits_in_buffer = reader.n_rows * len(names or ()) <= HELD_BACK_VALUES
        buffered_chunks, loss_counts = [], Counter()
        for chunk in () if names is None else reader.chunks(names):
            loss_counts.update(layout.losses(chunk))
            buffered_chunks += [chunk] * fits_in_buffer
        codes = reader.codes(metadata_names)
        while stream.read(CHUNK_BYTES):
            pass

    def reread_chunks() -> Iterator[Chunk]:
        with open_stream() as reopened_stream:
            yield from READERS[file_format](reopened_stream, n_bytes).chunks(names)

    def generate_batches() -> Iterator[ColumnBatch]:
        variables = [
            (
                v,
                reader.labels[v] or None,
                list(codes[v].items()),
                v in reader.texts,
                loss_counts[v],
            )
            for v in metadata_names
        ]
        yield {"outcome": ["read"], "n_rows": [reader.n_rows], "variables": [variables]}
        record_offset = 0
        for chunk in buffered_chunks if fits_in_buffer else reread_chunks():
            yield layout.piece(record_offset, chunk, codes)
            record_offset += chunk[0]

    return generate_batches()


def _normalize_values(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert numbers to doubles and right-trim strings. Missing or blank values become null."""
    if isinstance(values, pa.Array):
        return as_text(pc.utf8_rtrim(values, " "), {})
    return as_number(values, "double")
