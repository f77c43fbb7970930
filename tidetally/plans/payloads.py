"""Queries on the raw JSON post stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidetally.plans.keywords import KEYWORDS
from tidetally.registries import PostStore
from tidetally.sources.replay import replay_in_halves, split_into_loads
from tidetally.sources.tables import read_table, stream_table
from tidetally.storage.workspace import new_scratch_path
from tidetally.streaming.landing import PayloadDecodeJob
from tidetally.streaming.top_words import PayloadTopWordsJob
from tidetally.streaming.word_totals import ActivePostTotalsJob


def post_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three loads of upserts and delete notices, and return the current posts.

    The most recently received version is kept. A delete applies even if it arrives before its post.
    """
    store = PostStore(spark, new_scratch_path(spark, "post-store"))
    for load in split_into_loads(read_table(spark, data_dir, "post_payloads"), loads=3):
        store.merge(load)
    return store.read()


def stream_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload into a typed record: a post, a notice, a keep-alive or a malformed line.

    A post requires an integer `id` and a string `text`. Its other fields are null if missing or of
    the wrong type.
    """
    raw = stream_table(spark, data_dir, "post_payloads")
    records = PayloadDecodeJob.in_workspace(spark).catch_up(raw).records()
    return records.select(
        "payload_id", "kind", "post_id", "created_at", "author_id", "lang", "text"
    )


def stream_payload_top_words(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the top ten words in posts that match a keyword, counted directly from raw payloads.

    Quoted posts are ignored, and delete notices do not retract counts.
    """
    job = PayloadTopWordsJob.in_workspace(spark, keywords=keywords, size=10)
    return job.catch_up(stream_table(spark, data_dir, "post_payloads")).reports.latest()


def stream_retracting_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals for non-deleted posts, updated incrementally from the raw stream.

    Only the latest version of each post is counted. A post with any delete notice is excluded.
    """
    replay = replay_in_halves(read_table(spark, data_dir, "post_payloads"))
    return ActivePostTotalsJob.in_workspace(spark).play(replay).totals.read()
