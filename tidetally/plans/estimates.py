"""Approximate queries that use bounded-size sketches at the cost of a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetally.functions.clock import SECONDS_PER_MINUTE
from tidetally.operators import sketches
from tidetally.operators.numbers import parse_numbers
from tidetally.operators.tracks import get_distinct_keywords
from tidetally.sources.tables import read_table, stream_table
from tidetally.storage.workspace import save, new_scratch_path
from tidetally.streaming.numbers import EstimatedCountJob
from tidetally.streaming.top_words import FrequentWordsJob


def approx_feed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct count, cheaply enough to monitor a large number of feeds.

    The standard error is under 1%, and estimates are nearly exact at low cardinality.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    return sketches.estimate_distinct_numbers(lines, ["feed_id"])


def approx_running_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary growth from one stored sketch per ten-minute period.

    `period_estimate` covers one period, and `running_estimate` is cumulative through its end.
    """
    hll_sketches = sketches.build_vocabulary_sketches(
        read_table(spark, data_dir, "posts"), 10 * SECONDS_PER_MINUTE
    )
    return sketches.estimate_vocabulary_growth(
        save(hll_sketches, new_scratch_path(spark, "vocabulary"))
    )


def approx_keyword_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tracked keyword's frequency from a stored count-min sketch of all words.

    Each keyword is looked up as a single, case-sensitive word. The estimate never undercounts.
    """
    sketch = sketches.build_count_min_table(read_table(spark, data_dir, "posts"))
    keywords = get_distinct_keywords(read_table(spark, data_dir, "keyword_tracks"))
    stored_sketch = save(sketch, new_scratch_path(spark, "word-frequencies"))
    return sketches.estimate_counts(stored_sketch, keywords, "keyword")


def approx_seen_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each produced integer against a stored Bloom filter of the received integers.

    There are no false negatives, and the false positive rate is under 1%.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    capacity = sketches.estimate_distinct_numbers(lines).first().distinct_estimate
    bloom = sketches.build_bloom_filter(parse_numbers(lines), capacity)
    produced = read_table(spark, data_dir, "feed_values").select("n").distinct()
    return sketches.check_membership(
        save(bloom, new_scratch_path(spark, "seen-numbers")), produced
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of post arrival delay, to help choose a watermark delay.

    Returns one row each for p50, p90 and p99. `lateness_us` is always an observed delay.
    """
    return sketches.estimate_lateness(
        read_table(spark, data_dir, "posts"), percents=(50, 90, 99)
    )


def stream_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final report of the constant-memory distinct count job.

    `numbers` is exact, and `distinct_estimate` has a standard error under 1%.
    """
    lines = stream_table(spark, data_dir, "feed_lines")
    return EstimatedCountJob.in_workspace(spark).catch_up(lines).totals()


def stream_approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.2% of all occurrences) without storing every word's count.

    Words with a frequency as low as 0.1% may also be included.
    """
    posts = stream_table(spark, data_dir, "posts")
    return FrequentWordsJob.in_workspace(spark).catch_up(posts).reports.latest()
