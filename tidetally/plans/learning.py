"""Queries that train a model on the input tables and apply it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from tidetally.functions import clock
from tidetally.models import (
    anomalies,
    feed_loss,
    forecast,
    relevance,
    similarity,
    topics,
)
from tidetally.operators.trends import period_word_counts
from tidetally.operators.words import deduplicate_posts
from tidetally.plans.feeds import feed_delivery_audit
from tidetally.plans.keywords import KEYWORDS
from tidetally.session import in_small_tasks
from tidetally.sources.replay import replay_hourly
from tidetally.sources.tables import read_table
from tidetally.storage.workspace import materialize, save, tidied, new_scratch_path
from tidetally.streaming.stories import StoriesJob


def keyword_relevance_model(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Train a keyword relevance model and score the holdout posts (`post_id` divisible by 5).

    `is_match` is the keyword filter's label, and `score` is the match probability predicted from
    the non-keyword words. A high score without a match suggests a post that the filter misses.
    """
    posts = deduplicate_posts(read_table(spark, data_dir, "posts"), "text")
    examples = relevance.extract_labelled_words(posts, keywords)
    is_holdout = col("post_id") % 5 == 0
    model = save(
        relevance.train(examples.filter(~is_holdout)),
        new_scratch_path(spark, "relevance-model"),
    )
    return relevance.score(examples.filter(is_holdout), model)


def word_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active word's count for the next ten minutes.

    A word is active if it occurred in the last three periods. The `forecast` is linear in those
    three counts and can be negative.
    """
    posts = read_table(spark, data_dir, "posts")
    period_seconds = 10 * clock.SECONDS_PER_MINUTE
    period = clock.period_index("received_at", period_seconds)
    first_period, last_period = (
        bound or 0 for bound in posts.agg(F.min(period), F.max(period)).first()
    )
    counts = materialize(period_word_counts(posts, period_seconds))
    return forecast.predict(
        counts, forecast.fit(counts, first_period, last_period), last_period
    )


def feed_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraction of values that each feed loses from its buffer size and rates.

    `examples` counts the feed's distinct values, and `lost` counts those that never arrived.
    """
    feeds = read_table(spark, data_dir, "feeds")
    counts = materialize(
        feed_loss.count_losses(feeds, feed_delivery_audit(spark, data_dir))
    )
    probability = feed_loss.loss_probability(feed_loss.fit(counts))
    return counts.select(
        "feed_id", "examples", "lost", probability.alias("loss_probability")
    )


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute anomaly scores for each feed's rate, repeats, rejects and reconnects.

    Each `_z` column is one signal's standardized deviation from its baseline. `score` combines
    them and is about 1 in a typical minute; `main_signal` names the signal that deviates most.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    feeds = read_table(spark, data_dir, "feeds")
    connections = read_table(spark, data_dir, "feed_connections")
    metrics = materialize(anomalies.compute_minute_metrics(lines, connections, feeds))
    baselines = save(
        anomalies.learn_baselines(metrics), new_scratch_path(spark, "feed-baselines")
    )
    return anomalies.score(metrics, baselines)


@in_small_tasks
@tidied
def similar_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten additional keywords per subscription by word vector similarity.

    A subscription gets no suggestions only if it already matches every post or no post is similar.
    """
    posts = read_table(spark, data_dir, "posts")
    vectors = save(
        similarity.word_vectors(posts), new_scratch_path(spark, "word-vectors")
    )
    tracks = read_table(spark, data_dir, "keyword_tracks")
    return similarity.suggest_keywords(vectors, tracks, posts, 10)


@in_small_tasks
@tidied
def post_topics(
    spark: SparkSession, data_dir: str, max_topics: int = 24, passes: int = 2
) -> DataFrame:
    """Return each post's dominant topic, its probability and the topic's top ten terms.

    Returns one row per `post_id`. Topic 0 is the background topic, labelled with the most frequent
    terms overall. The topic is null only for posts without any terms.
    """
    deduplicated = deduplicate_posts(
        read_table(spark, data_dir, "posts"), "lang", "text"
    )
    posts = topics.store_in_blocks(
        topics.extract_post_terms(deduplicated).drop("received_at")
    )
    examples = topics.store_in_blocks(topics.deduplicate_examples(posts))
    counts = materialize(topics.count_terms(examples))
    background = materialize(topics.compute_background_shares(counts))
    weights = materialize(topics.seed_topics(examples, background, max_topics))
    for _ in range(passes):
        weights = materialize(
            topics.recompute_weights(
                topics.assign(examples, background, weights), background
            )
        )

    background_counts = (
        counts.dropna()
        .groupBy(lit(topics.BACKGROUND_TOPIC_ID).cast("bigint"), "term")
        .sum("cnt")
    )
    ranked_terms = sort_array(collect_list(struct("rank", "term")))
    labels = (
        topics.get_top_terms(weights.union(background_counts), 10)
        .groupBy("topic_id")
        .agg(array_join(ranked_terms["term"], " ").alias("topic_words"))
    )
    labelled = topics.assign(posts, background, weights).join(
        broadcast(labels), "topic_id", "left"
    )
    return labelled.select("post_id", "topic_id", "probability", "topic_words")


def stream_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and top words of each story (post cluster) active at the end of the stream.

    Returns one row per story and word. `cnt` counts the story's distinct posts that contain the
    word; each language's common background words are excluded.
    """
    posts = read_table(spark, data_dir, "posts").select(
        "post_id", "received_at", "lang", "text"
    )
    return StoriesJob.in_workspace(spark).play(replay_hourly(posts)).reports.latest()
