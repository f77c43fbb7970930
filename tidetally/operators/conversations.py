"""Graph analysis of posts: hashtag co-occurrence, reply threads and word adjacency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sha2,
    sort_array,
    unhex,
)

from tidetally.functions.text import tags
from tidetally.operators import graphs
from tidetally.operators.ranking import top_words
from tidetally.operators.salting import join_salted, with_group_totals
from tidetally.operators.words import extract_bigrams, deduplicate_posts, word_counts
from tidetally.storage.workspace import materialize


def find_hashtag_components(posts: DataFrame) -> DataFrame:
    """Return each hashtag's connected `component`, labelled by its smallest member, and its `size`.

    Linking a post's hashtags to the first one yields the same components as linking all pairs.
    """
    src = get("tags", 0).alias("low")
    dst = explode("tags").alias("high")
    edges = materialize(_extract_hashtag_sets(posts).select(src, dst))
    nodes = edges.select(col("high").alias("node")).distinct()
    components = materialize(graphs.connected_components(nodes, edges))
    with_sizes = with_group_totals(
        components, "component", "node", [count("*").alias("size")]
    )
    return with_sizes.select(col("node").alias("hashtag"), "component", "size")


def expand_hashtags(posts: DataFrame, seed_tags: Sequence[str]) -> DataFrame:
    """Return hashtags reachable via shared posts from the lower-case `seed_tags`, with `hops`."""
    tag_sets = _extract_hashtag_sets(posts).withColumn(
        "group", unhex(sha2(array_join("tags", ""), 256))
    )
    memberships = materialize(tag_sets.select("group", explode("tags").alias("node")))
    distances = graphs.compute_hop_distances(
        memberships, memberships.filter(col("node").isin(*seed_tags))
    )
    return distances.withColumnRenamed("node", "hashtag")


def compute_word_centrality(
    posts: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the word adjacency graph, with edges weighted by bigram count."""
    bigram_columns = ("first_word", "second_word")
    edges = (
        extract_bigrams(posts)
        .filter(col("first_word") != col("second_word"))
        .groupBy(
            least(*bigram_columns).alias("low"), greatest(*bigram_columns).alias("high")
        )
        .agg(count("*").alias("weight"))
    )
    return graphs.weighted_pagerank(edges, iterations, damping).withColumnRenamed(
        "node", "word"
    )


def summarise_threads(posts: DataFrame) -> DataFrame:
    """Return the root, size, depth and most frequent word of each thread of two or more posts.

    A reply counts only if its parent exists in `posts` and has a lower `post_id`.
    """
    deduplicated = materialize(deduplicate_posts(posts, "reply_to_id", "text"))
    reply_edges = deduplicated.filter(col("reply_to_id") < col("post_id")).select(
        "post_id", "reply_to_id"
    )
    post_ids = deduplicated.select(col("post_id").alias("parent"))
    parents = join_salted(
        reply_edges.toDF("node", "parent"), post_ids, "parent", "node", "left_semi"
    )
    replies = graphs.find_forest_roots(materialize(parents)).toDF(
        "post_id", "root_id", "depth"
    )
    thread_stats = replies.groupBy("root_id").agg(
        (count("*") + 1).alias("post_count"), F.max("depth").alias("depth")
    )
    members = replies.drop("depth").union(thread_stats.select("root_id", "root_id"))
    thread_top_words = top_words(
        word_counts(deduplicated.join(members, "post_id"), ["root_id"]), 1, ["root_id"]
    )
    return thread_stats.join(thread_top_words, "root_id", "left").select(
        *thread_stats.columns,
        col("word").alias("top_word"),
        coalesce("cnt", lit(0)).alias("top_cnt"),
    )


def _extract_hashtag_sets(posts: DataFrame) -> DataFrame:
    """Return the distinct hashtag sets found in posts, as sorted arrays."""
    tagged = posts.filter(col("text").contains("#"))
    return tagged.select(sort_array(tags("text")).alias("tags")).distinct()
