"""Checksum validators that distinguish valid identifiers from false-positive pattern matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.llm.columns import array_sum


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate the mod-97 check digits of an IBAN given in uppercase without spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def passes_routing_check(digits: Column) -> Column:
    """Validate the 3-7-1 weighted checksum of a nine-digit US bank (ABA) routing number."""
    weights = F.array(F.lit(3), F.lit(7), F.lit(1))
    weighted_digits = F.transform(
        F.split(digits, ""), lambda d, i: d.cast("int") * weights[i % 3]
    )
    return array_sum(weighted_digits) % 10 == 0
