"""Survey citations of the form ``<country> <marker> <period>`` at the start of a note."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.functions.text import DIGIT, NON_WORD, SPACE, WORD, lookup


def strict_pattern(marker: str) -> str:
    """Build a regex for a one-word country, the marker, a period and a final non-word character.

    Group 1 captures the citation without the final character.
    """
    period = f"{DIGIT}+{NON_WORD}*{DIGIT}+"
    return f"^({WORD}+{SPACE}+{re.escape(marker)}{SPACE}{period}){NON_WORD}"


def lenient_pattern(marker: str) -> str:
    """Build a regex for a country (group 1), the marker and a year or year range (group 2).

    The country name may contain any number of words.
    """
    period = "[0-9]{4}(?:[-–/](?:[0-9]{4}|[0-9]{2}))?"
    return f"^([^.:;0-9]+?) {re.escape(marker)} ({period})(?![0-9])"


def resolve_country_alias(country: Column, aliases: Mapping[str, str]) -> Column:
    """Map a country alias to its official name, leaving other names unchanged."""
    return F.coalesce(lookup(country, aliases), country)


def extract_note_source(note: Column) -> Column:
    """Extract and lowercase a note's first clause, which names the data source."""
    for delimiter in ".,;":
        note = F.substring_index(note, delimiter, 1)
    return F.trim(F.lower(note))
