"""Column expressions shared by the operators. All of them run in the JVM."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_SUM_CHUNK_SIZE = 256


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_chars(text: Column, old: str, new: str) -> Column:
    """Replace characters like ``translate``, but byte-wise, which is several times faster."""
    for old_char, new_char in zip(old, new):
        text = F.replace(text, F.lit(old_char), F.lit(new_char))
    return text


def whitespace_to_spaces(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return replace_chars(text, "\t\n\v\f\r", "     ")


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(whitespace_to_spaces(text), " "), "")


def word_count(text: Column) -> Column:
    """Return the number of words in the text."""
    return F.size(extract_words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    lowercased = replace_chars(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        lowercased
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``combine(window_items, position)`` to each sliding window of an array.

    ``items`` should be a plain column or be bound by ``let``.
    """
    first_items = F.slice(items, 1, F.greatest(F.size(items) - width + 1, F.lit(0)))

    def combine_window(first: Column, position: Column) -> Column:
        return combine(
            [first, *(items[position + offset] for offset in range(1, width))], position
        )

    return F.transform(first_items, combine_window)


def array_sum(values: Column, dtype: str = "long") -> Column:
    """Return the sum of an array, or zero if it is empty."""
    return F.aggregate(values, F.lit(0).cast(dtype), lambda total, value: total + value)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each ``aggregate`` step copies its accumulator, so long arrays are processed in chunks.
    """

    def scan(items: Column, start: Column) -> Column:
        return F.aggregate(
            items,
            F.array(start.cast("int")),
            lambda sums, item: F.array_append(
                sums, (F.element_at(sums, -1) + item).cast("int")
            ),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_PREFIX_SUM_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def scan_with_offsets(chunks: Column, offsets: Column) -> Column:
        return F.transform(
            chunks, lambda chunk, i: F.slice(scan(chunk, offsets[i]), 2, F.size(chunk))
        )

    def scan_chunks(chunks: Column) -> Column:
        offsets = scan(F.transform(chunks, lambda chunk: array_sum(chunk)), F.lit(0))
        return F.flatten(let(offsets, lambda bound: scan_with_offsets(chunks, bound)))

    return let(let(values, split_into_chunks), scan_chunks)


def lot(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom uniform value in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across retries and independent of partitioning.
    """
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        2**52
    )


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten ``row`` and append ``result_cols``, which replace any fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in fields), *result_cols)


def array_literal(values: list, dtype: str) -> Column:
    """Build a single literal from a possibly nested list of bounded size."""
    return F.from_json(F.lit(json.dumps(values)), dtype)


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expression to block predicate pushdown, which would evaluate it twice."""
    return F.explode_outer(F.array(value))
