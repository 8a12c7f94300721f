"""SimHash fingerprints (Charikar, 2002), computed in NumPy or as Spark column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64

# The lowest bit of each byte lane. Adding masked words counts eight bit positions at once.
_LANE_LSB_MASK = 0x0101010101010101
# Maximum count per lane; any more and the highest lane would overflow a signed integer.
_LANE_CAPACITY = 127
# The top bit of each lane except the highest, which uses the sign bit as its guard.
_GUARD_BITS_MASK = 0x0080808080808080
_SIGN_BIT = -(2**63)
# Six bits hold counts up to 63.
_COUNTER_BITS = 6


def simhash(hashes: Iterable[int]) -> int:
    """Return the strict bitwise majority of unsigned hashes as a signed int64, or 0 if empty."""
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
        -1, BITS
    )
    return (
        np.packbits(bits.sum(axis=0, dtype=np.int32) > len(bits) // 2)
        .view(np.int64)
        .item()
    )


def with_simhash(df: DataFrame, hashes_col: str, output_col: str) -> DataFrame:
    """Replace a column of hashes with its :func:`simhash` in the JVM. Best for short arrays.

    Spark interprets lambdas but compiles plain expressions, so the first 63 hashes go through a
    tree of full adders, which produces one word for each binary digit of the 64 counts.
    """
    n_unrolled = 2**_COUNTER_BITS - 1
    hash_exprs = [
        f"coalesce(get({hashes_col}, {index}), 0L)" for index in range(n_unrolled)
    ]
    by_digit, projected = [hash_exprs] + [[] for _ in range(_COUNTER_BITS - 1)], df

    def project(words: Iterable[str], names: Iterable[str]) -> DataFrame:
        # The explode splits the generated method, which would otherwise be too long for the JIT.
        aliased = [f"{word} AS {name}" for word, name in zip(words, names)]
        return projected.selectExpr(*df.columns, *aliased).selectExpr(
            "*", "explode(array(0))"
        )

    while any(len(words) > 1 for words in by_digit):
        names = [
            [f"_{d}_{n}" for n in range(len(words))] for d, words in enumerate(by_digit)
        ]
        projected, by_digit = project(chain(*by_digit), chain(*names)), _carry_save_add(
            names
        )
    lane_exprs = [
        " + ".join(
            f"(({word}) >> {i} & {_LANE_LSB_MASK}) * {2**d}"
            for d, (word,) in enumerate(by_digit)
        )
        for i in range(8)
    ]
    lane_cols = [f"_lanes_{i}" for i in range(8)]
    fingerprint = _majority_from_counters(
        hashes_col,
        F.array(*lane_cols),
        F.slice(hashes_col, n_unrolled + 1, _LANE_CAPACITY),
    )
    return project(lane_exprs, lane_cols).select(
        *df.drop(hashes_col).columns, fingerprint.alias(output_col)
    )


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Count the bits that differ between two fingerprint columns."""
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def bit_mask(positions: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    mask = reduce(operator.or_, (1 << position for position in positions), 0)
    return mask - (mask >> (BITS - 1) << BITS)


def _carry_save_add(by_digit: list[list[str]]) -> list[list[str]]:
    """Build SQL that reduces every three words of a digit to a sum and a carry to the next digit."""
    reduced: list[list[str]] = [[] for _ in by_digit]
    for digit, words in enumerate(by_digit):
        while len(words) >= 3:
            a, b, c, *words = words
            reduced[digit].append(f"{a} ^ {b} ^ {c}")
            reduced[digit + 1].append(f"({a} & {b}) | (({a} | {b}) & {c})")
        reduced[digit] += words
    return reduced


def _majority_from_counters(
    hashes_col: str, counters: Column, remaining_hashes: Column
) -> Column:
    """Add the remaining hashes to the packed counters and compute the bitwise majority.

    Subtracting the threshold from all lanes at once leaves the guard bit set only in lanes that
    reached it.
    """
    threshold = (F.shiftright(F.size(hashes_col), 1) + 1) * _LANE_LSB_MASK

    def to_fingerprint(words: Column) -> Column:
        guards = [
            (words[i].bitwiseOR(_GUARD_BITS_MASK) - threshold).bitwiseXOR(_SIGN_BIT)
            for i in range(8)
        ]
        bits = [
            F.shiftleft(F.shiftright(guards[i], 7).bitwiseAND(_LANE_LSB_MASK), i)
            for i in range(8)
        ]
        return reduce(lambda acc, x: acc.bitwiseOR(x), bits)

    fast_path = F.aggregate(
        remaining_hashes, counters, _update_bit_counters, to_fingerprint
    )
    return F.when(F.size(hashes_col) <= _LANE_CAPACITY, fast_path).otherwise(
        _majority_by_bit(hashes_col)
    )


def _majority_by_bit(hashes_col: str) -> Column:
    """Compute the bitwise majority of any number of hashes by summing per-chunk bit counts."""
    n_hashes = F.size(hashes_col)
    chunk_counters = F.transform(
        F.sequence(F.lit(1), n_hashes, F.lit(_LANE_CAPACITY)),
        lambda start: F.aggregate(
            F.slice(hashes_col, start, _LANE_CAPACITY),
            _zero_array(8),
            _update_bit_counters,
        ),
    )

    def merge_counts(totals: Column, counters: Column) -> Column:
        counts = [
            F.shiftright(counters[bit % 8], bit // 8 * 8).bitwiseAND(255)
            for bit in range(BITS)
        ]
        return F.array(*[totals[bit] + count for bit, count in enumerate(counts)])

    def to_fingerprint(totals: Column) -> Column:
        digits = F.transform(
            totals, lambda n: F.when(2 * n > n_hashes, "1").otherwise("0")
        )
        return F.conv(F.array_join(F.reverse(digits), ""), 2, -10).cast("long")

    return F.aggregate(chunk_counters, _zero_array(BITS), merge_counts, to_fingerprint)


def _update_bit_counters(words: Column, value: Column) -> Column:
    """Add a hash to eight counter words. Byte ``j`` of word ``i`` counts bit ``8 * j + i``."""
    return F.array(
        *[
            words[i] + F.shiftright(value, i).bitwiseAND(_LANE_LSB_MASK)
            for i in range(8)
        ]
    )


def _zero_array(n: int) -> Column:
    return F.array_repeat(F.lit(0).cast("long"), n)
