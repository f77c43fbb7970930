"""Exact integer sets stored as bitset pages: one 64-bit mask per 64 consecutive integers.

Counters emit consecutive values, so shuffling pages takes up to 64 times fewer rows than
shuffling raw values. A set is stored as one row per page regardless of its size, and `bit_or`
merges pages map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    length,
    lit,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring_index,
    transform,
    zeroifnull,
    zip_with,
)

PAGE_SIZE = 64
_PAGE_SHIFT = 6


def page_index(n: Column | str) -> Column:
    """Return an integer's page index. Page indexes preserve the sort order of their members."""
    return shiftright(n, _PAGE_SHIFT)


def bit_mask(n: Column) -> Column:
    """Return the single-bit mask for an integer within its page."""
    offset = n.bitwiseAND(PAGE_SIZE - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), offset)


def page_bits(n: Column) -> Column:
    """Aggregate integers from the same page into a bitmask, or 0 if all are null."""
    return coalesce(bit_or(bit_mask(n)), lit(0))


def cardinality(bits: Column | str) -> Column:
    """Aggregate the total number of set bits across distinct pages."""
    return coalesce(F.sum(bit_count(bits)), lit(0))


def members(page: Column, bits: Column) -> Column:
    """Return the integers in a page as an array in ascending order."""
    # Scan only the range between the lowest and highest set bits to keep sparse pages cheap.
    bit_string = F.bin(bits)
    min_offset = length(bit_string) - length(rtrim(bit_string, lit("0")))
    offsets = sequence(min_offset, length(bit_string) - 1)
    set_offsets = F.filter(offsets, lambda offset: bit_get(bits, offset) == 1)
    return transform(set_offsets, lambda offset: shiftleft(page, _PAGE_SHIFT) + offset)


def least(page: Column, bits: Column) -> Column:
    """Return the smallest integer in a non-empty page."""
    return shiftleft(page, _PAGE_SHIFT) + length(substring_index(F.bin(bits), "1", -1))


def max_member(page: Column, bits: Column) -> Column:
    """Return the largest integer in a non-empty page."""
    return shiftleft(page, _PAGE_SHIFT) + (length(F.bin(bits)) - 1)


def consecutive_runs(page: Column, bits: Column) -> Column:
    """Return inclusive `low` and `high` bounds for each run of consecutive integers in a page."""
    start_bits = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    end_bits = bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    return zip_with(
        members(page, start_bits),
        members(page, end_bits),
        lambda low, high: struct(low.alias("low"), high.alias("high")),
    )


def bitset_difference(bits: Column, other_bits: Column) -> Column:
    """Return the bits set in `bits` but not in `other_bits`, which is treated as empty if null."""
    return bits.bitwiseAND(bitwise_not(zeroifnull(other_bits)))
