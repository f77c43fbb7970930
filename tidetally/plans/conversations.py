"""Queries on conversation structure: tags, reply threads and word adjacency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidetally.operators import conversations, word_profiles
from tidetally.operators.words import filter_by_keywords
from tidetally.plans.keywords import KEYWORDS
from tidetally.sources.tables import read_table
from tidetally.storage.workspace import tidied


def top_tags_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags and mentions by distinct author count, so no single author can dominate.

    Returns the top five of each `kind`, lowercased. Posts without an author are excluded.
    """
    return word_profiles.top_tags_by_reach(read_table(spark, data_dir, "posts"))


@tidied
def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph.

    Returns one row per `hashtag`. Each `component` is labelled with its first tag in sort order.
    """
    return conversations.find_hashtag_components(read_table(spark, data_dir, "posts"))


@tidied
def keyword_expansion(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Find hashtags reachable from the keywords' hashtags by co-occurrence, with their distance.

    Hashtags with few `hops` are candidates for expanding the keyword list.
    """
    seed_tags = [f"#{keyword.lower()}" for keyword in keywords]
    return conversations.expand_hashtags(
        read_table(spark, data_dir, "posts"), seed_tags
    )


@tidied
def word_centrality(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Compute each word's centrality in the word adjacency graph of posts that match a keyword.

    The `score` is a weighted PageRank after 20 iterations, with a mean of 1.
    """
    matching_posts = filter_by_keywords(read_table(spark, data_dir, "posts"), keywords)
    return conversations.compute_word_centrality(matching_posts, iterations=20)


@tidied
def thread_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, depth and most frequent word of each reply thread.

    Threads are identified by `root_id`. Standalone posts with no replies are excluded.
    """
    return conversations.summarise_threads(read_table(spark, data_dir, "posts"))
