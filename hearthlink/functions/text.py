"""Text helpers shared by the other expression modules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode character classes, defined explicitly because Java's \w also matches combining marks.
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if it is unmatched or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    result = F.lit(None)
    for candidate, value in mapping.items():
        result = F.when(key == candidate, value).otherwise(result)
    return result


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark."""
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))
