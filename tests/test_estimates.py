"""Test that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import unix_seconds

from tests.comparing import fetch_sql_rows
from tests.frames import rows, read_table_rows, split_words
from tidetally.operators import sketches
from tidetally.plans import estimates, numbers_sql
from tidetally.session import configured
from tidetally.sources.streams import MAX_BATCH_BYTES_KEY
from tidetally.streaming.top_words import FrequentWordsJob


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request, spark):
    with configured(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        yield request.getfixturevalue(request.param)


def word_totals(data_dir):
    posts = read_table_rows(data_dir, "posts")
    return Counter(word for post in posts for word in split_words(post["text"]))


def test_distinct_counts_per_feed(spark, data_dir):
    exact = fetch_sql_rows(data_dir, numbers_sql.FEED_DISTINCT_COUNTS)
    estimated = rows(estimates.approx_feed_distinct(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.03
    )


def test_streaming_distinct_count(spark, data_dir):
    numbers = [n for _, _, n in fetch_sql_rows(data_dir, numbers_sql.PARSED_NUMBERS)]
    expected = (len(numbers), pytest.approx(len(set(numbers)), rel=0.03))
    assert rows(estimates.stream_approx_distinct(spark, data_dir)) == [expected]


def test_vocabulary_growth(spark, data_dir):
    words_by_period, vocabulary, expected = defaultdict(set), set(), []
    for post in read_table_rows(data_dir, "posts"):
        words_by_period[post["received_at"].timestamp() // 600 * 600].update(
            split_words(post["text"])
        )
    for start, words in sorted(words_by_period.items()):
        vocabulary |= words
        expected.append(
            (start, *(pytest.approx(len(s), rel=0.03) for s in (words, vocabulary)))
        )
    result_df = estimates.approx_running_vocabulary(spark, data_dir)
    assert (
        rows(result_df.withColumn("period_start", unix_seconds("period_start")))
        == expected
    )


def test_keyword_frequencies_are_never_underestimated(spark, data_dir):
    exact_counts = word_totals(data_dir)
    keyword_lists = (
        track["keywords"] or "" for track in read_table_rows(data_dir, "keyword_tracks")
    )
    estimated = dict(rows(estimates.approx_keyword_frequencies(spark, data_dir)))
    assert set(estimated) == set(",".join(keyword_lists).split(",")) - {""}
    max_error = math.ceil(0.0001 * exact_counts.total())
    assert all(
        0 <= cnt - exact_counts[keyword] <= max_error
        for keyword, cnt in estimated.items()
    )


def test_seen_numbers_have_no_false_negatives(spark, data_dir):
    seen = {n for _, n in fetch_sql_rows(data_dir, numbers_sql.STREAM_SORTED_NUMBERS)}
    produced = {value["n"] for value in read_table_rows(data_dir, "feed_values")}
    actual = rows(estimates.approx_seen_numbers(spark, data_dir))
    positives = {n for n, maybe_seen in actual if maybe_seen}
    assert [n for n, _ in actual] == sorted(produced)
    assert positives >= produced & seen
    assert len(positives - seen) <= 0.01 * len(produced - seen) + 2


def test_bloom_filter_false_positive_rate_is_below_one_percent_at_capacity(spark):
    bloom = sketches.build_bloom_filter(
        spark.range(100_000).toDF("n"), capacity=100_000
    )
    non_members_df = spark.range(100_000, 200_000).toDF("n")
    assert (
        sketches.check_membership(bloom, non_members_df).filter("maybe_seen").count()
        < 1000
    )


def test_lateness_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    lateness_by_hour = defaultdict(list)
    for post in read_table_rows(data_dir, "posts"):
        if post["created_at"]:
            lateness = round(
                (post["received_at"] - post["created_at"]).total_seconds() * 1e6
            )
            lateness_by_hour[post["received_at"].timestamp() // 3600 * 3600].append(
                lateness
            )
    result_df = estimates.approx_lateness_quantiles(spark, data_dir)
    actual = rows(result_df.withColumn("hour_start", unix_seconds("hour_start")))
    expected = [
        (hour, pct, len(lateness_by_hour[hour]))
        for hour in sorted(lateness_by_hour)
        for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected
    for hour, pct, count, lateness in actual:
        sorted_values = sorted(lateness_by_hour[hour])
        tolerance = 0.002 * count + 1
        min_rank = bisect_left(sorted_values, lateness) + 1
        max_rank = bisect_right(sorted_values, lateness)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def assert_heavy_hitters(actual, exact_counts, share):
    total = exact_counts.total()
    heavy_hitters = {word for word, cnt in exact_counts.items() if cnt >= share * total}
    assert heavy_hitters <= {word for word, _, _ in actual}
    for word, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[word] >= share / 2 * total
        assert 0 <= estimate - exact_counts[word] <= share / 4 * total


def test_streaming_heavy_hitters(spark, data_dir):
    actual = rows(estimates.stream_approx_heavy_words(spark, data_dir))
    assert_heavy_hitters(actual, word_totals(data_dir), share=0.002)


def test_heavy_hitters_are_retained_when_vocabulary_exceeds_sketch_size(
    spark, inbox, job_folders
):
    texts = ["early " * 2000] + [
        " ".join(f"w{b}x{i}" for i in range(20_000)) for b in range(3)
    ]
    posts = inbox.add_rows(
        "posts", *([dict(text=text + " steady" * 350)] for text in texts)
    )
    job = FrequentWordsJob(spark, *job_folders, share=0.02).catch_up(posts)
    exact_counts = Counter(" ".join(texts).split()) + Counter(steady=1400)
    assert_heavy_hitters(rows(job.reports.latest()), exact_counts, share=0.02)
