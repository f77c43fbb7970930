"""Queries on posts that match keywords, for a single keyword list or for all subscriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidetally.operators import history, tracks, word_profiles
from tidetally.operators.words import explode_words, filter_by_keywords
from tidetally.sources.tables import read_table, stream_table
from tidetally.streaming.bursts import TrackBurstsJob
from tidetally.streaming.landing import TrackRoutingJob
from tidetally.streaming.top_words import TopWordsJob

# Default keywords for the built-in queries.
KEYWORDS = ("polska", "poland")


def keyword_filter(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the posts that match any keyword, or all posts if `keywords` is empty.

    Matching is literal and case-insensitive, and respects word boundaries.
    """
    posts = read_table(spark, data_dir, "posts")
    return filter_by_keywords(posts, keywords).select("post_id", "received_at", "text")


def state_size(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the keyword job's distinct word count and an empty-state flag after each batch.

    Every second with a post is reported, whether or not the post matches.
    """
    posts = history.with_batch_id(read_table(spark, data_dir, "posts"))
    words = explode_words(filter_by_keywords(posts, keywords))
    distinct_count = col("distinct_count")
    return history.running_distinct_counts(posts, words, "word").select(
        "batch_id",
        distinct_count.alias("known_words"),
        (distinct_count == 0).alias("is_empty"),
    )


def keyword_associated_words(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Score words by their association with the keywords, relative to overall frequency.

    `lift` is the ratio of a word's probability in matching posts to its probability in all posts.
    Each post counts once, and a word must appear in at least five matching posts.
    """
    posts = read_table(spark, data_dir, "posts")
    return word_profiles.find_associated_words(posts, keywords, min_posts=5)


def track_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words for each subscription.

    A subscription without keywords matches every post.
    """
    posts = read_table(spark, data_dir, "posts")
    return tracks.top_words_by_track(
        posts, read_table(spark, data_dir, "keyword_tracks")
    )


def keyword_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and distinct authors that mention each tracked keyword, per minute.

    A post counts once, in the minute of its first delivery. Output keywords are not normalized.
    """
    posts = read_table(spark, data_dir, "posts")
    return tracks.keyword_timeline(posts, read_table(spark, data_dir, "keyword_tracks"))


def stream_keyword_top_words(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Run the top-words job on posts that match a keyword and return its latest report.

    The keywords are counted like any other word.
    """
    job = TopWordsJob.in_workspace(spark, keywords=keywords)
    return job.catch_up(stream_table(spark, data_dir, "posts")).reports.latest()


def stream_track_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed posts to each matching subscription's directory and return the deliveries.

    Returns one row per `track_id` and `post_id`; redelivered posts are deduplicated.
    """
    job = TrackRoutingJob.in_workspace(
        spark, tracks=read_table(spark, data_dir, "keyword_tracks")
    )
    job.catch_up(stream_table(spark, data_dir, "posts"))
    return job.deliveries.read().select("track_id", "post_id")


def stream_track_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic bursts for each subscription.

    A burst is a run of consecutive minutes, each with at least five posts and more than three
    times the mean of the preceding ten minutes. `volume` is the sum of the burst's per-minute
    distinct post counts, and `peak_volume` is their maximum.
    """
    job = TrackBurstsJob.in_workspace(
        spark, tracks=read_table(spark, data_dir, "keyword_tracks")
    )
    return job.catch_up(stream_table(spark, data_dir, "posts")).bursts.read()
