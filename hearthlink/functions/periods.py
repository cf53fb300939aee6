"""Parse period labels such as ``2016``, ``2015-16`` and ``2016-2017`` into year ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.functions.text import extract_or_null

PERIOD_LABEL_PATTERN = r"^([0-9]{4})(?:-([0-9]{2})|-([0-9]{4}))?\z"


def parse_period_bounds(label: Column) -> tuple[Column, Column]:
    """Parse a label's start and end years; both are null if it is malformed or ends before it starts.

    A two-digit end resolves to the first matching year at or after the start, so ``1999-00`` ends
    in 2000.
    """
    start, short_end, long_end = (
        extract_or_null(label, PERIOD_LABEL_PATTERN, g).cast("int") for g in (1, 2, 3)
    )
    end = F.coalesce(long_end, start + F.pmod(short_end - start, F.lit(100)), start)
    return F.when(start <= end, start), F.when(start <= end, end)


def periods_overlap(label: Column, other_label: Column) -> Column:
    """Check whether two periods share a year; false if either label cannot be parsed."""
    (start, end), (other_start, other_end) = parse_period_bounds(
        label
    ), parse_period_bounds(other_label)
    return F.coalesce((start <= other_end) & (other_start <= end), F.lit(False))


def extract_start_year(label: Column) -> Column:
    """Extract a label's leading four-digit year, ignoring any trailing text."""
    return extract_or_null(label, "^([0-9]{4})").cast("int")
