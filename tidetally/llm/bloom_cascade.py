"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level stores the member keys. The second stores the non-members that pass the first, the
third stores the members that pass the second, and so on until no false positives remain. For any
key in the universe the cascade was built over, the first level to reject it determines membership.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    floor,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tidetally.storage.workspace import materialize

LATER_ERROR_RATE = 1 / 64
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter whose hash functions are seeded by its `depth` in the cascade."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, depth: int, error_rate: float
    ) -> BloomLevel:
        """Build a Bloom filter from the `key` column, sized for `num_keys` values."""
        num_hashes = max(1, math.ceil(-math.log2(error_rate)))
        words = [0] * math.ceil(optimal_num_bits(num_keys, error_rate) / _WORD_BITS)
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), _bit_offset(col("position"))
        )
        nonzero_words_df = (
            keys_df.select(
                explode(_bit_positions("key", depth, num_hashes, len(words))).alias(
                    "position"
                )
            )
            .groupBy(_word_index(col("position")))
            .agg(bit_or(mask))
        )
        for index, word in nonzero_words_df.collect():
            words[index] = word
        return cls(depth, num_hashes, tuple(words))

    def admits(self, key: Column | str) -> Column:
        """Check whether the filter might contain the key. Only false positives are possible."""
        # The optimiser constant-folds this into a single array literal.
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")
        return forall(
            _bit_positions(key, self.depth, self.hashes, len(self.words)),
            lambda position: bit_get(
                get(words, _word_index(position)), _bit_offset(position)
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that store members at even depths and non-members at odd depths."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column | str) -> Column:
        """Check whether a key is a member. Keys outside the universe may be false positives."""
        is_member = lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = when(level.admits(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, error_rate: float
) -> BloomCascade:
    """Build a cascade encoding which `key` values in `universe_df` are also in `members_df`.

    Keys may be duplicated but must not be null. The universe is scanned once, and only keys that
    pass the first level, whose false positive rate is `error_rate`, are shuffled. The cascade is
    collected to the driver, so use `optimal_num_bits` to bound its size.
    """
    num_keys = members_df.count()
    if not num_keys:
        return BloomCascade(())
    levels = [BloomLevel.of(members_df, num_keys, 0, error_rate)]
    positives_df = universe_df.filter(levels[0].admits("key")).select(
        "key", lit(False).alias("listed")
    )
    combined_df = positives_df.unionByName(
        members_df.select("key", lit(True).alias("listed"))
    )
    unresolved_df = materialize(
        combined_df.groupBy("key").agg(F.max("listed").alias("listed"))
    )
    while True:
        false_positives_df = unresolved_df.filter(
            col("listed") == (len(levels) % 2 == 0)
        )
        num_keys = false_positives_df.count()
        if not num_keys:
            return BloomCascade(tuple(levels))
        levels.append(
            BloomLevel.of(false_positives_df, num_keys, len(levels), LATER_ERROR_RATE)
        )
        unresolved_df = materialize(unresolved_df.filter(levels[-1].admits("key")))


def optimal_num_bits(num_keys: int, error_rate: float) -> float:
    """Return the minimum Bloom filter size in bits for a key count and false positive rate."""
    return -num_keys * math.log(error_rate) / math.log(2) ** 2


def _bit_positions(
    key: Column | str, depth: int, num_hashes: int, num_words: int
) -> Column:
    def hash_to_position(hash_idx: Column) -> Column:
        return pmod(xxhash64(lit(depth), hash_idx, key), lit(num_words * _WORD_BITS))

    return transform(sequence(lit(1), lit(num_hashes)), hash_to_position)


def _word_index(position: Column) -> Column:
    return floor(position / _WORD_BITS).cast("int")


def _bit_offset(position: Column) -> Column:
    return (position % _WORD_BITS).cast("int")
