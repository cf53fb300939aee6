"""Round-trip-safe CSV I/O: UTF-8, a header row, doubled quotes and no whitespace trimming."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files aren't splittable across tasks, so keep each file small.
ROWS_PER_FILE = 500_000

# Spark also reads quoted empty fields as null unless nullValue is set to a distinct sentinel.
# These two Unicode noncharacters never occur in text, and are never written.
_NULL_SENTINEL = "\ufffe\uffff"


def create_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a CSV writer in overwrite mode."""
    writer = rows.write.format("csv").mode("overwrite")
    return writer.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV columns by position. Empty fields are null if unquoted, empty strings if quoted."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=_NULL_SENTINEL)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write the rows to a CSV folder, overwriting existing output even if there are no rows."""
    create_csv_writer(rows).save(path)


def publish_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as CSV and return a DataFrame that reads them back."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)
