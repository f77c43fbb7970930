"""Compact, mergeable sketches for approximate counts, quantiles and set membership.

Each sketch is stored in a regular table. One function builds it and another queries it without the
source data, so it can be persisted between the two steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from tidetally.functions import bitsets, clock
from tidetally.functions.text import words
from tidetally.operators import ordered
from tidetally.operators.numbers import parse_tokens
from tidetally.operators.words import explode_words

# 2^14 HyperLogLog registers: at most 16 kB, and a standard error of 0.8%.
_REGISTER_BITS = 14
# A count-min sketch of 4 x 65,536 cells overestimates by more than 0.01% of the total count for
# fewer than 0.1% of words.
_COUNT_MIN_DEPTH = 4
_COUNT_MIN_WIDTH = 2**16
# 4 members per 64-bit block and 6 bits per member give a Bloom false positive rate of about 0.4%.
_MEMBERS_PER_BLOCK = 4
_BITS_PER_MEMBER = 6
# A KLL sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_MERGE_BRANCHES = 256


def estimate_distinct_numbers(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the exact `numbers` count and a `distinct_estimate` per group. Supports streaming."""
    estimate = hll_sketch_estimate(hll_sketch_agg("n", _REGISTER_BITS))
    grouped = parse_tokens(lines).groupBy(*keys)
    return grouped.agg(count("n").alias("numbers"), estimate.alias("distinct_estimate"))


def build_vocabulary_sketches(posts: DataFrame, seconds: int) -> DataFrame:
    """Build a HyperLogLog `sketch` of the words in each `period` that has at least one post."""
    return (
        posts.select("received_at", explode_outer(words("text")).alias("word"))
        .groupBy(clock.period_index("received_at", seconds).alias("period"))
        .agg(hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"))
        .withColumn("period_start", clock.period_start(col("period"), seconds))
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-period and cumulative distinct words from `build_vocabulary_sketches` output."""

    def merge(acc: Column, sketch: Column) -> Column:
        # An empty union has Spark's default register count, so it cannot merge with our sketches.
        return when(hll_sketch_estimate(acc) > 0, hll_union(acc, sketch)).otherwise(
            sketch
        )

    union = ordered.running_aggregate(col("sketch"), hll_union_agg, merge)
    return ordered.scan(
        sketches, ordered.sequential_order("period"), so_far=union
    ).select(
        "period_start",
        hll_sketch_estimate("sketch").alias("period_estimate"),
        hll_sketch_estimate("so_far").alias("running_estimate"),
    )


def build_count_min_table(posts: DataFrame) -> DataFrame:
    """Build a count-min sketch of words. Its fixed size also bounds each task's shuffle output."""
    cells = explode_words(posts).select(
        explode(_count_min_cells(col("word"))).alias("cell")
    )
    return cells.groupBy("cell").agg(count("*").alias("cnt"))


def estimate_counts(
    sketch: DataFrame, query_words: DataFrame, word_col: str
) -> DataFrame:
    """Look up each word's `cnt_estimate` in `build_count_min_table` output. Never undercounts."""
    return (
        query_words.select(
            word_col, explode(_count_min_cells(col(word_col))).alias("cell")
        )
        .join(broadcast(sketch), "cell", "left")
        .groupBy(word_col)
        .agg(F.min(coalesce("cnt", lit(0))).alias("cnt_estimate"))
    )


def build_bloom_filter(numbers: DataFrame, capacity: int) -> DataFrame:
    """Build a blocked Bloom filter for up to `capacity` distinct integers `n`, at two bytes each.

    All bits for a member fall in one 64-bit `block`, and each block is a row. The filter can
    therefore scale beyond a single machine, and a lookup is a join on evenly distributed keys.
    """
    num_blocks = lit(capacity // _MEMBERS_PER_BLOCK + 1).cast("bigint")
    return (
        numbers.groupBy(_bloom_block(col("n"), num_blocks).alias("block"))
        .agg(bit_or(_bloom_bits(col("n"))).alias("bits"))
        .withColumn("blocks", num_blocks)
    )


def check_membership(bloom: DataFrame, query_numbers: DataFrame) -> DataFrame:
    """Test each `n` against `build_bloom_filter` output. `maybe_seen` has no false negatives."""
    first_row = bloom.select("blocks").first()
    num_blocks = lit(first_row.blocks if first_row else 1)
    mask = _bloom_bits(col("n"))
    return (
        query_numbers.withColumn("block", _bloom_block(col("n"), num_blocks))
        .join(bloom, "block", "left")
        .select("n", col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_seen"))
    )


def estimate_lateness(posts: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the delay between post creation and arrival, per arrival hour."""
    lateness = unix_micros("received_at") - unix_micros("created_at")
    hour_start = clock.floor_time("received_at", clock.SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE),
        lit([percent / 100 for percent in percents]),
    )
    return (
        posts.filter(col("created_at").isNotNull())
        # One hour of data can span many tasks, so merge their sketches in two stages.
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy(hour_start, "branch")
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_bigint(lateness, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("hour_start")
        .agg(F.sum("row_count").alias("row_count"), quantiles.alias("lateness_us"))
        .withColumn("pct", lit(list(percents)).cast("array<bigint>"))
        .select("hour_start", "row_count", inline(arrays_zip("pct", "lateness_us")))
        .select("hour_start", "pct", "row_count", "lateness_us")
    )


def _count_min_cells(word: Column) -> Column:
    return array(
        *(
            pmod(xxhash64(lit(row), word), _COUNT_MIN_WIDTH) + row * _COUNT_MIN_WIDTH
            for row in range(_COUNT_MIN_DEPTH)
        )
    )


def _bloom_block(n: Column, num_blocks: Column) -> Column:
    return pmod(xxhash64(n), num_blocks)


def _bloom_bits(n: Column) -> Column:
    masks = (
        bitsets.bit_mask(xxhash64(n, lit(probe))) for probe in range(_BITS_PER_MEMBER)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
