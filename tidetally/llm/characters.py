"""Code point buffers for blocks of texts, with rolling hashes for words and windows."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import regex

# 2^64 divided by the golden ratio: an odd constant with well-mixed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_POWER_CACHE_SIZE = 2**19


class CharacterBuffer:
    """Texts concatenated into one code point array, with a line feed before and after each.

    Text `i` starts at `bounds[i]`, and `bounds[-1]` is the length of `codes`.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = "\n".join(["", *texts, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        self.bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])

    def classes(self, patterns: tuple[str, ...]) -> np.ndarray:
        """Return the 1-based index of the last pattern matching each character, or 0 if none."""
        return class_table(patterns).take(self.codes)

    @cached_property
    def lowered(self) -> np.ndarray:
        """The lowercased code points."""
        return _lower_case_table().take(self.codes)

    def firsts(self, positions: np.ndarray) -> np.ndarray:
        """Return each text's start offset into sorted `positions`, plus the final end offset."""
        return np.searchsorted(positions, self.bounds)


class SpanHashes:
    """Position-independent rolling hash of any span of an integer sequence, in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(GOLDEN_GAMMA, len(values)), out=self._sums[1:])
        self._shifts = _powers(_GOLDEN_GAMMA_INVERSE, len(values))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the 64-bit hash of each span. Spans must be non-empty."""
        return mix64(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._shifts.take(starts)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True. `mask` must be False at both ends."""
    boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return boundaries[::2].copy(), boundaries[1::2].copy()


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group ID and index within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes).take(
        group_ids
    )


def count_hashes_by_group(
    group_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of each distinct hash per group, for up to 65,536 groups.

    Returns parallel arrays of group IDs, hashes truncated to their top 48 bits, and counts.
    """
    keys = group_ids.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.intp), keys & np.uint64(2**48 - 1), counts


@cache
def class_table(patterns: tuple[str, ...]) -> np.ndarray:
    """Build the lookup table for `CharacterBuffer.classes`, covering every code point."""
    code_point_bytes = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_characters = code_point_bytes.decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(all_characters), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", all_characters, regex.VERSION1):
            table[match.start() : match.end()] = class_id
    return table


@cache
def _lower_case_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(class_table((r"\p{Changes_When_Lowercased}",)))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 through `count`, modulo 2^64."""
    if count <= _POWER_CACHE_SIZE:
        return _cached_powers(base)[:count]
    return np.full(count, base).cumprod()


@cache
def _cached_powers(base: np.uint64) -> np.ndarray:
    return np.full(_POWER_CACHE_SIZE, base).cumprod()
