"""Keyword filtering, tokenization and word counts for posts.

Post content is read from the string column `text`. The filter and count functions also accept
another column name or a nested field path. All except `deduplicate_posts` support streaming.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from tidetally.functions.keywords import matches_any_keyword
from tidetally.functions.text import is_word, pieces, words

# Words are never empty, so the empty string is a safe sentinel for counting all posts.
POST_TOTAL_SENTINEL = ""


def words_with_sentinel(text: Column | str) -> Column:
    """Tokenize the text and append `POST_TOTAL_SENTINEL`, so grouping by word also counts posts."""
    return array_append(coalesce(words(text), array()), POST_TOTAL_SENTINEL)


def filter_by_keywords(
    posts: DataFrame, keywords: Iterable[str], text: str = "text"
) -> DataFrame:
    """Return posts that contain any of the keywords, or all posts if `keywords` is empty."""
    return posts.filter(matches_any_keyword(col(text), keywords))


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `post_id`, keeping `received_at` and `columns` from the earliest delivery."""
    earliest = min_by(struct("received_at", *columns), "received_at")
    return (
        posts.groupBy("post_id")
        .agg(earliest.alias("first"))
        .select("post_id", "first.*")
    )


def explode_words(posts: DataFrame, text: str = "text") -> DataFrame:
    """Explode the text into one row per `word` occurrence and drop the text column."""
    exploded = posts.withColumn("word", explode(pieces(text))).drop(text)
    return exploded.filter(is_word(col("word")))


def posexplode_words(posts: DataFrame) -> DataFrame:
    """Explode the text like `explode_words`, adding each word's 1-based position as `pos`."""
    exploded = posts.select("*", posexplode(words("text")).alias("pos", "word"))
    return exploded.withColumn("pos", col("pos").cast("bigint") + 1).drop("text")


def word_counts(
    posts: DataFrame, keys: Sequence[Column | str] = (), text: str = "text"
) -> DataFrame:
    """Count occurrences of each `word` per group as `cnt`. Streaming counts are cumulative."""
    keyed = posts.select(*keys, col(text).alias("text"))
    return (
        explode_words(keyed)
        .groupBy(*keyed.columns[:-1], "word")
        .agg(count("*").alias("cnt"))
    )


def extract_bigrams(posts: DataFrame) -> DataFrame:
    """Return one (`first_word`, `second_word`) row per pair of adjacent words in each text."""
    bigram_count = size("words") - 1
    bigrams = arrays_zip(
        F.slice("words", 1, bigram_count).alias("first_word"),
        F.slice("words", 2, bigram_count).alias("second_word"),
    )
    tokenized = posts.select(words("text").alias("words"))
    return tokenized.select(inline(when(bigram_count > 0, bigrams)))
