"""Counts over one whole text, as built-in expressions, for quality rules to judge by."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.llm.columns import (
    WORD_PATTERN,
    array_sum,
    let,
    whitespace_to_spaces,
    map_sliding_windows,
    word_count,
    extract_words,
)

Measure = Callable[[Column], Column]

REPEAT_WIDTH = 3


def match_counter(pattern: str) -> Measure:
    """A measure of the matches of a pattern."""
    return lambda text: F.regexp_count(text, F.lit(pattern)).cast("long")


def line_counter(holds: Callable[[Column], Column]) -> Measure:
    """A measure of the lines for which a condition holds."""
    return lambda text: F.size(F.filter(F.split(text, "\n"), holds)).cast("long")


def word_chars(text: Column) -> Column:
    """The number of code points in words."""
    return F.length(F.replace(whitespace_to_spaces(text), F.lit(" "))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """The number of lines with a word that equal an earlier line."""
    lines = F.sort_array(F.filter(F.split(text, "\n"), _has_word))
    again = let(
        lines,
        lambda bound: F.filter(bound, lambda line, i: line == F.get(bound, i - 1)),
    )
    return F.size(again).cast("long")


def repeated_words(text: Column) -> Column:
    """The number of words inside three-word windows that occur more than once in the text.

    Windows are first sorted as numbers, with a hash in the upper half and the position in the
    lower. Only those whose hash recurs are then compared as text, so the count is exact.
    """

    def as_number(window: list[Column], start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window), 32).bitwiseOR(start)

    def repeated_starts(words: Column) -> Column:
        def spelled(number: Column) -> Column:
            start = number.bitwiseAND(2**32 - 1).cast("int")
            window = F.concat_ws(
                " ", *(words[start + step] for step in range(REPEAT_WIDTH))
            )
            return F.struct(window.alias("window"), start.alias("start"))

        numbers = map_sliding_windows(words, REPEAT_WIDTH, as_number)
        suspects = _adjacent_duplicates(
            numbers, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
        texts = F.transform(suspects, spelled)
        repeats = _adjacent_duplicates(
            texts, lambda a, b: (a.start != b.start) & (a.window == b.window)
        )
        return F.sort_array(repeats.start)

    def covered(starts: Column) -> Column:
        def own_words(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WIDTH))

        return array_sum(F.transform(starts, own_words))

    return let(let(extract_words(text), repeated_starts), covered)


def _adjacent_duplicates(
    items: Column, alike: Callable[[Column, Column], Column]
) -> Column:
    """Both members of each two sorted neighbours that are alike; so an item may come twice."""

    def both(one: Column, other: Column) -> Column:
        return F.when(alike(one, other), F.array(one, other)).otherwise(F.array())

    def paired(ordered: Column) -> Column:
        return F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), both)

    return F.flatten(let(F.sort_array(items), paired))


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


MEASURES: dict[str, Measure] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": match_counter("[#*$%&|<>]"),
    "n_capitals": match_counter(r"\p{Lu}"),
    "n_non_letters": match_counter(r"[^a-z \s\p{L}\p{M}]"),
    "n_broken_chars": match_counter(r"\x{FFFD}"),
    "n_lines": line_counter(_has_word),
    "n_dup_lines": duplicate_lines,
    "n_bullet_lines": line_counter(
        lambda line: F.ltrim(line).substr(1, 2).rlike("[-*•‣◦] ")
    ),
    "n_ellipsis_lines": line_counter(
        lambda line: line.substr(-5, 5).rlike(r"(\.{3}|…)\s*$")
    ),
    "n_repeat_words": repeated_words,
}
