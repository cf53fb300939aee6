"""Parse and rewrite the publisher's download URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.functions.text import NON_WORD, WORD, extract_or_null

# Query parameters used to match a URL to its catalog entry.
SURVEY_NUMBER_PATTERN = "surv_id=([0-9]+)"
FILE_NAME_PATTERN = f"Filename=({WORD}+{NON_WORD}zip)"


def extract_survey_num(url: Column) -> Column:
    """Extract the first survey number from a URL; null if it is missing or overflows a bigint."""
    return extract_or_null(url, SURVEY_NUMBER_PATTERN).try_cast("bigint")


def extract_file_name(url: Column) -> Column:
    """Extract and uppercase the first archive name in a URL."""
    return F.upper(extract_or_null(url, FILE_NAME_PATTERN))


def sas_url(url: Column) -> Column:
    """Convert a Stata archive URL to the corresponding SAS archive URL."""
    return F.regexp_replace(url, r"(?i)DT\.zip", "SD.zip")
