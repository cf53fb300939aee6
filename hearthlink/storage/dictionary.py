"""An append-only store of deduplicated entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlink.relational import anti_join
from hearthlink.storage import paths
from hearthlink.storage.csv_files import publish_csv, read_csv


def merge_entries(
    entries: DataFrame, path: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Append new, deduplicated entries to a CSV dictionary and return its full contents.

    Entries are compared on ``keys`` (all columns by default) using null-safe equality.
    Existing files are never rewritten and the merge is idempotent: rerunning it, even after an
    interruption, adds only the missing entries.
    """
    spark = entries.sparkSession
    keys = list(keys or entries.columns)
    new_entries = entries.dropDuplicates(keys)
    if paths.exists(spark, path):
        new_entries = anti_join(
            new_entries, read_csv(spark, path, entries.schema), keys
        )
    part_path = paths.new_part_path(path)
    if publish_csv(new_entries, part_path).isEmpty():
        paths.remove(spark, part_path)
    return read_csv(spark, path, entries.schema).select(entries.columns)
