"""Read zip archives from a ``zip_bytes`` column within the tasks that scan them.

A corrupt archive or file produces an error row with the cause instead of failing the job.
"""

import hashlib
import io
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from hearthlink.settings import DATA_FORMATS
from hearthlink.sources.data_files import CHUNK_BYTES
from hearthlink.sources.decoding import (
    Layout,
    decode_file,
    get_decoded_schema,
    build_failure_batch,
)
from hearthlink.storage.file_tree import open_file
from hearthlink.tasks import ColumnBatch, flat_map, get_batch_size

# Data files up to this size are decompressed in memory. Larger ones are streamed from the archive.
IN_MEMORY_BYTES = 128 * 1024 * 1024


def list_members(archives: DataFrame, digests: bool = False) -> DataFrame:
    """List each archived file's ``member_path``, ``n_bytes`` and, with ``digests``, ``sha256``.

    An archive that can't be fully extracted produces a single row with only its ``cause``.
    """
    schema = "member_path string, n_bytes bigint, sha256 string, cause string"
    return flat_map(archives, ["zip_bytes"], schema, partial(_members, digests=digests))


def inspect_downloads(files: DataFrame) -> DataFrame:
    """Add each file's ``sha256`` and an ``intact`` flag from a full zip integrity check."""

    def inspect_file(location: dict) -> list[ColumnBatch]:
        with open_file(location) as file:
            content = file.read()
        is_intact = "cause" not in next(_members(content, digests=False))
        return [
            {"sha256": [hashlib.sha256(content).hexdigest()], "intact": [is_intact]}
        ]

    input_df = files.withColumn("opened", files["location"])
    return flat_map(input_df, ["opened"], "sha256 string, intact boolean", inspect_file)


def decode_data_files(archives: DataFrame, layout: Layout) -> DataFrame:
    """Decode data files into one DataFrame of file and record rows, tagged with ``member_path``.

    Use ``select_file_rows`` and ``select_record_rows`` to separate the two row types.

    Besides ``zip_bytes``, each archive row has a ``file_format`` and the upper-cased ``data_file``
    to read. If ``data_file`` is null, all files of that format are read. If both are null, all
    data files are read. The archive's other columns are passed through to every output row.
    """
    input_cols = ["zip_bytes", "file_format", "data_file"]
    schema = f"member_path string, {get_decoded_schema(layout)}"
    return flat_map(
        archives, input_cols, schema, partial(_read_data_files, layout=layout)
    )


def _list_archive_files(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        member for member in archive.infolist() if not member.filename.endswith("/")
    ]


def _iter_chunks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield a member's content in chunks. Reading to the end verifies its checksum."""
    with archive.open(member) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _verify_checksum(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> None:
    for _ in _iter_chunks(archive, member):
        pass


def _compute_digest(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str:
    digest = hashlib.sha256()
    for chunk in _iter_chunks(archive, member):
        digest.update(chunk)
    return digest.hexdigest()


def _members(zip_bytes: bytes, digests: bool) -> Iterator[ColumnBatch]:
    check_member = _compute_digest if digests else _verify_checksum
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        members = _list_archive_files(archive)
        sha256 = [check_member(archive, member) for member in members]
    except Exception as error:
        yield build_failure_batch("bad_archive", error)
        return
    yield {
        "member_path": [member.filename for member in members],
        "n_bytes": [member.file_size for member in members],
        "sha256": sha256,
    }


def _read_data_files(
    zip_bytes: bytes, file_format: str | None, data_file: str | None, layout: Layout
) -> Iterable[ColumnBatch]:
    def decode_member(member: zipfile.ZipInfo) -> Iterator[ColumnBatch]:
        opener = partial(_open_member, archive, member)
        member_format = file_format or _detect_format(member)
        try:
            batches = decode_file(opener, member.file_size, member_format, layout)
        except Exception as error:
            batches = [build_failure_batch("unreadable", error)]
            _verify_checksum(archive, member)
        return (
            {**b, "member_path": pa.repeat(member.filename, get_batch_size(b))}
            for b in batches
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        data_members = _select_data_members(
            _list_archive_files(archive), file_format, data_file
        )
        if not data_members and data_file is None:
            return []
        # Decompression dominates the cost, so the first data file is verified while decoding it.
        for member in _list_archive_files(archive):
            if (
                member not in data_members[:1]
                or member.compress_type == zipfile.ZIP_STORED
            ):
                _verify_checksum(archive, member)
        if not data_members:
            return [
                {
                    "outcome": ["no_data_file"],
                    "cause": [f"the archive holds no {data_file}"],
                }
            ]
        first_file_batches = decode_member(data_members[0])
    except Exception as error:
        return [build_failure_batch("bad_archive", error)]
    return chain(
        first_file_batches, chain.from_iterable(map(decode_member, data_members[1:]))
    )


def _detect_format(member: zipfile.ZipInfo) -> str | None:
    name = member.filename.lower()
    return next((f.name for f in DATA_FORMATS if name.endswith(f.extension)), None)


def _select_data_members(
    members: list[zipfile.ZipInfo], file_format: str | None, data_file: str | None
) -> list[zipfile.ZipInfo]:
    """Select members by format or by name. For duplicate names, keep the path that sorts last."""
    if data_file is None:
        return [
            m
            for m in members
            if _detect_format(m) and file_format in (None, _detect_format(m))
        ]
    matches = [m for m in members if m.filename.rpartition("/")[2].upper() == data_file]
    return sorted(matches, key=lambda member: member.filename)[-1:]


def _open_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> BinaryIO:
    if member.file_size <= IN_MEMORY_BYTES:
        return io.BytesIO(archive.read(member))
    return io.BufferedReader(archive.open(member), CHUNK_BYTES)
