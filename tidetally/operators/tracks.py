"""Match many keyword subscriptions (tracks) in a single pass over the posts.

Testing every keyword against every text would require a cross join. Instead, texts and keywords
are joined on a token that any match must share, and only those candidate pairs are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    regexp_like,
    sort_array,
    struct,
    xxhash64,
)

from tidetally.functions import clock
from tidetally.functions.keywords import (
    keyword_join_key,
    keyword_list,
    keyword_pattern,
    text_join_keys,
)
from tidetally.operators.ranking import TOP_SIZE, top_words
from tidetally.operators.spreading import join_lookup
from tidetally.operators.words import explode_words, deduplicate_posts
from tidetally.session import configured, small_task_settings
from tidetally.storage.workspace import materialize

# Wildcard join key, added to every text so that a track without keywords matches all posts.
_MATCH_ALL = ""


def explode_track_keywords(tracks: DataFrame) -> DataFrame:
    """Return one row per `track_id` and `keyword`."""
    return tracks.select("track_id", explode(keyword_list("keywords")).alias("keyword"))


def assign_list_ids(tracks: DataFrame) -> DataFrame:
    """Map each `track_id` to a `list_id`, so tracks with the same keywords are processed once."""
    return tracks.select("track_id", _list_id())


def group_tracks(tracks: DataFrame, size: int) -> DataFrame:
    """Collect the `track_ids` that share a `list_id` into groups of at most `size`."""
    row_number = F.row_number().over(Window.partitionBy("list_id").orderBy("track_id"))
    return (
        assign_list_ids(tracks)
        .withColumn("group", clock.ceil_div(row_number, size))
        .groupBy("list_id", "group")
        # Wrap the ID in a struct because collect_list drops nulls.
        .agg(
            sort_array(collect_list(struct("track_id")))["track_id"].alias("track_ids")
        )
        .drop("group")
    )


def explode_list_keywords(tracks: DataFrame) -> DataFrame:
    """Return one row per `list_id` and `keyword`. An empty list yields one null keyword."""
    keywords = explode_outer(keyword_list("keywords")).alias("keyword")
    return tracks.select(_list_id(), "keywords").select("list_id", keywords).distinct()


def get_distinct_keywords(tracks: DataFrame) -> DataFrame:
    """Return each distinct `keyword` across all tracks, preserving its case."""
    return tracks.select(explode(keyword_list("keywords")).alias("keyword")).distinct()


def match_keywords(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each post to the rows of `keywords` whose `keyword` appears in its text or is null.

    `posts` may be a streaming DataFrame.
    """
    keyword, text = col("keyword"), col("text")
    lookup = keywords.withColumns(
        {
            "anchor": coalesce(keyword_join_key(keyword), lit(_MATCH_ALL)),
            "pattern": keyword_pattern(keyword),
        }
    )
    join_keys = array_append(coalesce(text_join_keys(text), array()), _MATCH_ALL)
    candidates = join_lookup(
        posts.withColumn("anchor", explode(join_keys)), lookup, "anchor"
    )
    # Fast path: most keywords appear verbatim between spaces, which avoids compiling their regex.
    padded = (concat(lit(" "), column, lit(" ")) for column in (text, keyword))
    is_fast_match = keyword.isNull() | contains(*padded)
    matches = candidates.filter(is_fast_match | regexp_like(text, col("pattern")))
    return matches.drop("anchor", "pattern")


def top_words_by_track(
    posts: DataFrame, tracks: DataFrame, size: int = TOP_SIZE
) -> DataFrame:
    """Return the top words in each track's matching posts. Duplicate texts are matched once."""
    texts = posts.groupBy("text").agg(count("*").alias("copies"))
    matched = (
        match_keywords(texts, explode_list_keywords(tracks)).drop("keyword").distinct()
    )
    counts = (
        explode_words(matched)
        .groupBy("list_id", "word")
        .agg(F.sum("copies").alias("cnt"))
    )
    # Use small tasks: each holds a copy of its texts, and then their words, per matching list.
    with configured(posts.sparkSession, small_task_settings(posts.sparkSession)):
        top_by_list = materialize(top_words(counts, size, ["list_id"]))
    return assign_list_ids(tracks).join(top_by_list, "list_id").drop("list_id")


def keyword_timeline(posts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count distinct posts and authors per tracked keyword and minute of first delivery."""
    unique_posts = deduplicate_posts(posts, "author_id", "text")
    return (
        match_keywords(unique_posts, get_distinct_keywords(tracks))
        .groupBy(
            "keyword",
            clock.floor_time("received_at", clock.SECONDS_PER_MINUTE).alias(
                "minute_start"
            ),
        )
        .agg(
            count("*").alias("post_count"),
            count_distinct("author_id").alias("author_count"),
        )
    )


def _list_id() -> Column:
    return xxhash64(concat_ws(",", sort_array(keyword_list("keywords")))).alias(
        "list_id"
    )
