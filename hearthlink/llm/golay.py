"""Fuzzy hashing of 23-bit words with the perfect binary Golay code.

Every word lies within three bits of exactly one of 4096 codewords, and within four bits of one or
six. If two words differ in at most one bit, the nearest codeword of each is therefore among the
nearby codewords of the other. A codeword's index is its twelve message bits.
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlink.llm.columns import array_literal

WORD_BITS, CHECK_BITS = 23, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101
DECODING_RADIUS = 4


def syndrome(word: int) -> int:
    """Return the word modulo the generator polynomial, which is zero for a codeword."""
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (word.bit_length() - CHECK_BITS - 1)
    return word


@cache
def _message_syndromes() -> list[int]:
    return [
        syndrome(message << CHECK_BITS)
        for message in range(1 << WORD_BITS - CHECK_BITS)
    ]


@cache
def _build_syndrome_table() -> list[list[int]]:
    """Map each syndrome to the message bits of its errors of weight <= 4, lowest weight first."""
    corrections = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(DECODING_RADIUS + 1):
        for bits in combinations(range(WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            corrections[syndrome(error)].append(error >> CHECK_BITS)
    return corrections


def nearby_codewords(word: Column) -> Column:
    """Return the indices of the codewords within Hamming distance 4 of a word, nearest first."""
    message = F.shiftright(word, CHECK_BITS).cast("int")
    check_bits = word.bitwiseAND((1 << CHECK_BITS) - 1).cast("int")
    word_syndrome = array_literal(_message_syndromes(), "array<int>")[
        message
    ].bitwiseXOR(check_bits)
    errors = array_literal(_build_syndrome_table(), "array<array<int>>")[word_syndrome]
    return F.transform(errors, lambda error: message.bitwiseXOR(error))
