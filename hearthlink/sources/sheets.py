"""Read externally supplied CSV files: submissions, country lists and reviewed sheets.

Files are UTF-8 with an optional byte-order mark. Headers, column order and line endings may vary.
Quoted fields may contain commas, line breaks and doubled quotes; backslashes are literal.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlink.sources.landing import list_visible_files
from hearthlink.sources.text_files import CSV_RECORD, split_files

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?'


@dataclass(frozen=True)
class SheetReadResult:
    """The parsed ``records``, and the ``unusable`` files with their failure ``cause``."""

    records: DataFrame
    unusable: DataFrame


def read_sheets(
    files: DataFrame,
    headers: Mapping[str, str],
    required: Collection[str],
    keep_empty: Collection[str] = (),
) -> SheetReadResult:
    """Read the listed CSV files into string columns, keeping the file metadata columns.

    ``headers`` maps output columns to source headers, matched case-insensitively. Other columns,
    such as an unnamed index, and extra fields are ignored. Only empty and missing fields become
    null, so ``NA`` stays a string. In ``keep_empty`` columns, quoted empty fields stay empty
    strings. A file is unusable if it isn't valid UTF-8 or is missing a ``required`` column.
    """
    text_files = split_files(files, CSV_RECORD)
    file_headers = F.transform(
        _fields(F.col("header")), lambda name: F.lower(F.trim(_unquote(name)))
    )
    positions = [
        F.array_position(file_headers, header.lower()).alias(name)
        for name, header in headers.items()
    ]
    header_errors = [
        F.when(F.col("places")[n] == 0, f"has no column {headers[n]!r}")
        for n in required
    ]
    splits = text_files.runs.withColumn("places", F.struct(*positions))
    text_files = replace(
        text_files, runs=splits.withColumn("cause", F.coalesce("cause", *header_errors))
    )

    def extract_column(name: str) -> Column:
        field = F.get("fields", F.col("places")[name].cast("int") - 1)
        null_values = ("",) if name in keep_empty else ("", '""')
        return F.when(~field.isin(*null_values), _unquote(field)).alias(name)

    # Use a generator instead of a projection so that pushed-down filters don't re-split the record.
    records = text_files.records().withColumn(
        "fields", F.explode(F.array(_fields(F.col("record"))))
    )
    file_columns = files.drop("location").columns
    return SheetReadResult(
        records.select(*file_columns, *map(extract_column, headers)),
        text_files.unusable().drop("places"),
    )


def read_sheet(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
    keep_empty: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or folder with ``read_sheets`` and cast it to the given schema.

    Intended for sheets that control job behavior: an unusable file or invalid cast fails the job.
    """
    fields = StructType.fromDDL(schema)
    column_mapping = {name: (headers or {}).get(name, name) for name in fields.names}
    files = (
        list_visible_files(spark, path)
        .filter(F.col("n_bytes") > 0)
        .select("location", "n_bytes")
    )
    sheets = read_sheets(files, column_mapping, column_mapping, keep_empty)
    if unusable_file := sheets.unusable.first():
        raise ValueError(
            f"{path}/{unusable_file.location.file_path}: {unusable_file.cause}"
        )
    raw_records = sheets.records.toDF("_file_size", *column_mapping)
    return raw_records.select(
        *(F.col(field.name).cast(field.dataType) for field in fields)
    )


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'^"((?:[^"]++|"")*+)"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
