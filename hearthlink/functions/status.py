"""Survey ingestion status."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ingest_status(n_files: Column, n_read: Column, min_modules: int) -> Column:
    """Return ``complete`` or ``partial`` if linkable, else ``too_few_modules`` or ``failed``."""
    is_linkable = n_read >= min_modules
    all_read = n_read == n_files
    return (
        F.when(is_linkable & all_read, "complete")
        .when(is_linkable, "partial")
        .when(all_read, "too_few_modules")
        .otherwise("failed")
    )
