"""Row fingerprints, and integer bitmaps stored as 64-bit words that ``bit_or`` can union."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    """Return the index of the bitmap word that contains the value's bit."""
    return F.shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return the single-bit mask for the value within its bitmap word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def fingerprint(*col_names: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's built-in, encodes which are null."""
    return F.xxhash64(
        *(part for name in col_names for part in (F.col(name).isNull(), name))
    )
