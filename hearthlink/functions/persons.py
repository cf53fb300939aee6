"""Column expressions for person records in the common schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.functions.bits import bit_mask, word_index
from hearthlink.functions.text import lookup
from hearthlink.settings import (
    AGE_UNKNOWN,
    COUNTRYSIDE,
    FEMALE,
    INTERVIEW_MODULES,
    MALE,
    SCHOOLING_LEVELS,
    TOWN,
    Module,
)


def in_module(module: Module) -> Column:
    """Check whether a row belongs to the given module."""
    return F.col("module") == module.code


def has_complete_key() -> Column:
    """Check whether the cluster, household and line numbers are all non-null."""
    return (
        F.col("cluster_no").isNotNull()
        & F.col("household_no").isNotNull()
        & F.col("line_no").isNotNull()
    )


def line_word() -> Column:
    """Return the index of the 64-bit word for a row's line number in its household bitmap.

    Storing a set of persons as bitmaps takes about one row per household. A household's rows are
    adjacent in the input, so map-side aggregation combines them before the shuffle, which it
    cannot do for rows keyed by person.
    """
    return word_index(F.col("line_no")).alias("line_word")


def line_bit_mask() -> Column:
    """Return the bit mask for a row's line number within its bitmap word."""
    return bit_mask(F.col("line_no"))


def line_bitmap_where(condition: Column) -> Column:
    """Aggregate the line numbers of rows that match the condition into a bitmap word."""
    return F.coalesce(F.bit_or(F.when(condition, line_bit_mask())), F.lit(0))


def literacy_score() -> Column:
    """Return 1 if literate, 0 if illiterate, or null if the interview is inconclusive.

    The reading test takes precedence. Self-reported literacy is used only if no test was recorded.
    """
    reading_test = F.col("test")
    self_report = F.col("claim")
    test_score = F.when(reading_test.isin(1, 2), 1).when(reading_test == 0, 0)
    self_report_score = F.when(self_report.isin(1, 2), 1).when(self_report == 3, 0)
    return F.when(reading_test.isNull(), self_report_score).otherwise(test_score)


def is_eligible(module: Module) -> Column:
    """Check whether a household member meets the module's sex and age criteria."""
    return (F.col("sex") == module.sex) & F.col("age").between(*module.ages)


def interviewed_sex() -> Column:
    """Infer the respondent's sex from the interview module."""
    return lookup(
        F.col("module"), {module.code: module.sex for module in INTERVIEW_MODULES}
    )


def known_sex() -> Column:
    """Return the sex code if it is male or female, otherwise null."""
    return F.when(F.col("sex").isin(MALE, FEMALE), F.col("sex"))


def known_age() -> Column:
    """Return the age in years, or null if unknown."""
    return F.when(F.col("age") != AGE_UNKNOWN, F.col("age"))


def known_residence() -> Column:
    """Return the residence code if it is town or countryside, otherwise null."""
    return F.when(F.col("residence").isin(TOWN, COUNTRYSIDE), F.col("residence"))


def known_schooling() -> Column:
    """Return the schooling code if it is a valid level, otherwise null."""
    return F.when(F.col("schooling").isin(*SCHOOLING_LEVELS), F.col("schooling"))


def residence_name() -> Column:
    """Map the residence code to ``town``, ``countryside`` or null."""
    return lookup(F.col("residence"), {TOWN: "town", COUNTRYSIDE: "countryside"})
