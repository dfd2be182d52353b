"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords and decodes
to that codeword's index. A word's fuzzy keys are the one or six distinct indices that it and its 23 single-bit
neighbours decode to. Two words within Hamming distance 2 have a common neighbour, so they always share a key.
"""

import json
from functools import cache, reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    from_json,
    lit,
    shiftleft,
    shiftright,
    transform,
)

WORD_BITS, CHECK_BITS = 23, 11
# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. Codewords are its multiples, indexed by the top 12 bits.
GENERATOR = 0b1100_0111_0101
TOLERATED_ERRORS = 2


def syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial. The result depends only on the word's error pattern."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def index_corrections() -> list[list[int]]:
    """Build a lookup table from syndrome to the XOR masks that turn a word's top 12 bits into its fuzzy keys."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = {
        syndrome(sum(bits)): sum(bits)
        for weight in range(4)
        for bits in combinations(bit_masks, weight)
    }
    syndrome_deltas = [(mask, syndrome(mask)) for mask in (0, *bit_masks)]
    return [
        sorted(
            {
                (mask ^ error_patterns[word_syndrome ^ delta]) >> CHECK_BITS
                for mask, delta in syndrome_deltas
            }
        )
        for word_syndrome in range(1 << CHECK_BITS)
    ]


def fuzzy_keys(word: Column) -> Column:
    """Return the array of codeword indices that a 23-bit ``word`` and its single-bit neighbours decode to."""

    def compute_syndrome_bit(position: int) -> Column:
        parity_mask = sum(
            1 << bit for bit in range(WORD_BITS) if syndrome(1 << bit) >> position & 1
        )
        return shiftleft(
            bit_count(word.bitwiseAND(parity_mask)).bitwiseAND(1), position
        )

    # Send the table to Spark as JSON to avoid one call per element. It is parsed once, during query planning.
    lookup_table = from_json(lit(json.dumps(index_corrections())), "array<array<int>>")
    corrections = lookup_table[
        reduce(lambda acc, x: acc + x, map(compute_syndrome_bit, range(CHECK_BITS)))
    ]
    return transform(
        corrections, lambda mask: shiftright(word, CHECK_BITS).bitwiseXOR(mask)
    )
