"""Persistent tables maintained by upserts from scheduled incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    struct,
    when,
    zeroifnull,
)

from tidetally.functions import clock
from tidetally.operators import payloads
from tidetally.operators.numbers import parse_numbers
from tidetally.operators.spreading import join_lookup
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.folders import join_path
from tidetally.storage.keyed_table import KeyedTable
from tidetally.storage.workspace import cached

POST_VERSIONS_SCHEMA = (
    "post_id bigint, deleted boolean,"
    " post struct<received_at timestamp, payload_id bigint, text string, reposts bigint>"
)


class NumberRegistry:
    """Table of all integers received, with first-seen and last-seen times and occurrence counts.

    Each load must contain complete hours of lines. Adding counts is not idempotent, so the
    registry records the hours merged by each commit and skips them in later loads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "n bigint, first_seen timestamp, last_seen timestamp, occurrences bigint"
        )
        self._numbers = KeyedTable(spark, join_path(path, "numbers"), schema, ["n"])
        self._hours = BatchLog(spark, join_path(path, "merged_hours"), "hour bigint")

    def merge(self, lines: DataFrame) -> None:
        """Upsert the numbers from one load."""
        version = self._numbers.next_version()
        hour = clock.period_index("received_at", clock.SECONDS_PER_HOUR).alias("hour")
        lines = lines.select("line_id", "received_at", "value", hour)
        new_hours = self._claim_hours(lines, version)
        if new_hours.isEmpty():
            return
        new_lines = join_lookup(lines, new_hours, "hour").drop("hour")
        number_stats = (
            parse_numbers(new_lines.distinct())
            .groupBy("n")
            .agg(
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
                count("*").alias("occurrences"),
            )
        )
        with cached(number_stats):
            self._numbers.upsert(
                self._numbers.changes(number_stats, version, _merge_occurrences),
                version,
            )

    def read(self) -> DataFrame:
        """Return one row per integer."""
        return self._numbers.read()

    def _claim_hours(self, lines: DataFrame, version: int) -> DataFrame:
        """Log and return the load's unmerged hours. They count as merged once `version` commits."""
        merged_hours = self._hours.read().filter(col("batch_id") < version)
        load_hours = lines.select("hour").dropna().distinct()
        return self._hours.write(
            load_hours.join(merged_hours, "hour", "left_anti"), version
        )


class PostStore:
    """Table of the latest version of each post in the raw stream, excluding deleted posts.

    A delete leaves a tombstone, so the post stays deleted even if it is delivered later.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._posts = KeyedTable(spark, path, POST_VERSIONS_SCHEMA, ["post_id"])

    def merge(self, raw_payloads: DataFrame) -> None:
        """Upsert the posts from one load and apply its delete events."""
        version = self._posts.next_version()
        with cached(extract_post_versions(raw_payloads)) as updates:
            self._posts.upsert(
                self._posts.changes(updates, version, apply_news), version
            )

    def read(self) -> DataFrame:
        """Return one row per post that has not been deleted."""
        active_posts = self._posts.read().filter(~col("deleted"))
        return active_posts.select(
            "post_id", "post.text", "post.reposts", "post.received_at"
        )


def extract_post_versions(raw_payloads: DataFrame) -> DataFrame:
    """Return each post's latest version and deletion flag, conforming to `POST_VERSIONS_SCHEMA`."""
    kind = col("kind")
    post = struct("received_at", "payload_id", "text", "reposts")
    return (
        payloads.decode(raw_payloads)
        .filter(kind.isin(payloads.POST, payloads.DELETE))
        .groupBy("post_id")
        .agg(
            bool_or(kind == payloads.DELETE).alias("deleted"),
            F.max(when(kind == payloads.POST, post)).alias("post"),
        )
    )


def apply_news(old: Column, new: Column) -> dict[str, Column]:
    """Merge two versions of a post, keeping the later one, or a tombstone if either is deleted."""
    is_deleted = new["deleted"] | old["deleted"].eqNullSafe(True)
    return {
        "deleted": is_deleted,
        "post": when(~is_deleted, greatest(old["post"], new["post"])),
    }


def _merge_occurrences(old: Column, new: Column) -> dict[str, Column]:
    return {
        "first_seen": least(old["first_seen"], new["first_seen"]),
        "last_seen": greatest(old["last_seen"], new["last_seen"]),
        "occurrences": zeroifnull(old["occurrences"]) + new["occurrences"],
    }
