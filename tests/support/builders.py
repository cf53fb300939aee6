"""Builders for data files, archives and input tables. All content is synthetic test data."""

import io
import json
import struct
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pandas.io.sas import sas_constants
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlink.operators.modules import COMMON_COLUMNS
from hearthlink.sources.tables import SCHEMAS, get_table_path

SAS_HEADER_BYTES, SAS_PAGE_BYTES = 1024, 4096

PERSON_SCHEMA = "survey_id string, module string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in COMMON_COLUMNS.items()
)


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def make_arrow_table(rows: Iterable[tuple | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_person(
    module: str, cluster_no=1, household_no=1, line_no=1, **overrides
) -> dict:
    """Build a harmonized person row, defaulting to survey S and weight 1."""
    key = {"cluster_no": cluster_no, "household_no": household_no, "line_no": line_no}
    return {"survey_id": "S", "module": module, "weight": 1, **key, **overrides}


def write_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write all input tables as Parquet and return their directory; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            get_table_path(str(folder), name),
        )
    return str(folder)


def write_inbox_file(inbox: Path, table: str, rows: Iterable[tuple | Mapping]) -> None:
    """Add a Parquet file to a table's streaming source directory."""
    (inbox / table).mkdir(parents=True, exist_ok=True)
    file_index = len(list((inbox / table).iterdir()))
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table]), inbox / table / f"{file_index}.parquet"
    )


def page(*entries: Mapping) -> str:
    """Return the JSON body of a catalog page containing the given entries."""
    return json.dumps({"Page": 1, "Data": entries})


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def stata_file(columns: Mapping[str, Iterable], version: int = 118, **options) -> bytes:
    """Build a Stata file, passing ``options`` to ``DataFrame.to_stata``."""
    buffer = io.BytesIO()
    pd.DataFrame(columns).to_stata(
        buffer, write_index=False, version=version, **options
    )
    return buffer.getvalue()


def sas_file(
    columns: Mapping[str, Iterable], labels: Mapping[str, str] | None = None
) -> bytes:
    """Build an uncompressed 32-bit UTF-8 SAS dataset: a header, a metadata page and data pages."""
    table = pd.DataFrame(columns)
    is_text = [dtype == object for dtype in table.dtypes]
    widths = [16 if text else 8 for text in is_text]
    records = [
        b"".join(
            (value or "").encode().ljust(16) if text else struct.pack("<d", value)
            for value, text in zip(row, is_text)
        )
        for row in table.itertuples(index=False)
    ]
    rows_per_page = (SAS_PAGE_BYTES - 24) // sum(widths)
    pages = [
        _build_sas_metadata(
            list(table.columns), labels or {}, widths, is_text, len(records)
        )
    ]
    for start in range(0, len(records), rows_per_page):
        block = records[start : start + rows_per_page]
        pages.append(
            bytes(16) + struct.pack("<4H", 0x0100, len(block), 0, 0) + b"".join(block)
        )

    header = bytearray(sas_constants.magic.ljust(SAS_HEADER_BYTES, b"\0"))
    header[sas_constants.endianness_offset], header[sas_constants.encoding_offset] = (
        1,
        20,
    )
    sizes = (SAS_HEADER_BYTES, SAS_PAGE_BYTES, len(pages))
    struct.pack_into("<3I", header, sas_constants.header_size_offset, *sizes)
    return bytes(header) + b"".join(
        content.ljust(SAS_PAGE_BYTES, b"\0") for content in pages
    )


def _build_sas_metadata(names, labels, widths, is_text, n_rows) -> bytes:
    text_block = bytearray(32)

    def append_text(text: str) -> bytes:
        text_block.extend(text.encode())
        return struct.pack(
            "<3H", 0, len(text_block) - len(text.encode()), len(text.encode())
        )

    name_pointers = b"".join(append_text(name) + bytes(2) for name in names)
    formats = [
        b"\xfe\xfb\xff\xff" + bytes(36) + append_text(labels.get(name, ""))
        for name in names
    ]
    struct.pack_into("<H", text_block, 0, len(text_block))
    attributes = b"".join(
        struct.pack(
            "<2IH2B", sum(widths[:index]), width, 0, 2 if is_text[index] else 1, 0
        )
        for index, width in enumerate(widths)
    )
    row_size = struct.pack("<16x2I8xI", sum(widths), n_rows, len(names)).ljust(
        476, b"\0"
    )
    subheaders = [
        b"\xf7\xf7\xf7\xf7" + row_size,
        b"\xf6\xf6\xf6\xf6" + struct.pack("<I", len(names)),
        b"\xfd\xff\xff\xff" + text_block,
        b"\xff\xff\xff\xff" + bytes(8) + name_pointers + bytes(8),
        b"\xfc\xff\xff\xff" + bytes(8) + attributes + bytes(8),
        *formats,
    ]
    offset, pointers = 24 + 12 * len(subheaders), b""
    for subheader in subheaders:
        pointers += struct.pack("<2I4x", offset, len(subheader))
        offset += len(subheader)
    counts = struct.pack("<4H", 0, len(subheaders), len(subheaders), 0)
    return bytes(16) + counts + pointers + b"".join(subheaders)
