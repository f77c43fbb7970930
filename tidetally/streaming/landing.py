"""Ingestion jobs that write a stream to tables with exactly-once semantics."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    octet_length,
    pmod,
    size,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tidetally.functions import clock
from tidetally.operators import history, payloads
from tidetally.operators.numbers import line_totals, parse_tokens
from tidetally.operators.spreading import join_lookup
from tidetally.operators.tracks import (
    explode_list_keywords,
    match_keywords,
    group_tracks,
)
from tidetally.session import configured, fanout_settings
from tidetally.sources.tables import SCHEMAS
from tidetally.storage.batch_log import HourlyArchive, PartitionedLog
from tidetally.streaming.dedupe import drop_local_duplicates
from tidetally.streaming.job import StreamJob

# Maximum number of tracks with identical keywords that share one shuffled copy of a post. Their
# output files shrink by the same factor.
_TRACKS_PER_REPLICA = 4


class LineArchiveJob(StreamJob):
    """Archives raw lines unchanged, partitioned by arrival hour, so any time range can be replayed."""

    output_mode = "append"
    shuffles_batch = True

    @cached_property
    def archive(self) -> HourlyArchive:
        """The archived lines, deduplicated by `line_id`."""
        path = self.output_path("lines")
        return HourlyArchive(
            self.spark, path, SCHEMAS["feed_lines"], ["line_id"], "received_at"
        )

    def summary(self) -> DataFrame:
        """Return the line, null line and byte counts per hour and feed."""
        hour_start = clock.period_start(col("hour"), clock.SECONDS_PER_HOUR).alias(
            "hour_start"
        )
        return (
            self.archive.read()
            .groupBy(hour_start, "feed_id")
            .agg(
                count("*").alias("lines"),
                count_if(col("value").isNull()).alias("null_lines"),
                zeroifnull(F.sum(octet_length("value"))).alias("bytes"),
            )
        )

    def plan(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {"lines": lines}

    def publish(self, batch_id: int, lines: DataFrame) -> None:
        self.archive.append_new(lines, batch_id)


class TextArchiveJob(StreamJob):
    """Archives `read_text_stream` lines with arrival times. They have no IDs, so duplicates are kept."""

    output_mode = "append"

    @cached_property
    def archive(self) -> PartitionedLog:
        """The archived lines, partitioned by `hour` since the epoch."""
        schema = "received_at timestamp, value string, hour bigint"
        return PartitionedLog(self.spark, self.output_path("lines"), schema, "hour")

    def summary(self) -> DataFrame:
        """Return the line, number, reject and running distinct counts for each second with input."""
        lines = history.with_batch_id(
            self.archive.read().select("received_at", "value")
        )
        tokens = parse_tokens(lines)
        distinct_counts = history.running_distinct_counts(lines, tokens, "n")
        batch_totals = (
            tokens.groupBy("batch_id")
            .agg(*line_totals())
            .join(distinct_counts, "batch_id")
        )
        arrived_at = timestamp_seconds("batch_id").alias("arrived_at")
        return batch_totals.select(
            arrived_at, "lines", "numbers", "rejects", "distinct_count"
        )

    def plan(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {
            "lines": lines.withColumn(
                "hour", clock.period_index("received_at", clock.SECONDS_PER_HOUR)
            )
        }

    def publish(self, batch_id: int, lines: DataFrame) -> None:
        self.archive.write(lines, batch_id)


class PayloadDecodeJob(StreamJob):
    """Decodes raw payloads and routes them to the posts, notices and quarantine tables."""

    output_mode = "append"
    rereads_batch = True
    shuffles_batch = True

    @cached_property
    def posts(self) -> HourlyArchive:
        """The decoded posts."""
        return self._archive(
            "posts",
            "post_id bigint, created_at timestamp, author_id bigint, lang string, text string,"
            " reposts bigint",
        )

    @cached_property
    def notices(self) -> HourlyArchive:
        """The delete notices, rate-limit notices and keep-alives."""
        return self._archive("notices", "post_id bigint, missed bigint")

    @cached_property
    def quarantine(self) -> HourlyArchive:
        """The invalid payloads, with their raw text."""
        return self._archive("quarantine", "payload string")

    def records(self) -> DataFrame:
        """Return the union of the three tables, with one row per `payload_id`."""
        decoded = self.posts.read().unionByName(
            self.notices.read(), allowMissingColumns=True
        )
        return decoded.unionByName(self.quarantine.read(), allowMissingColumns=True)

    def plan(self, raw_payloads: DataFrame) -> dict[str, DataFrame]:
        invalid_payload = when(col("kind") == payloads.BAD, col("payload"))
        return {
            "decoded": payloads.decode(raw_payloads).withColumn(
                "payload", invalid_payload
            )
        }

    def publish(self, batch_id: int, decoded: DataFrame) -> None:
        is_post = col("kind") == payloads.POST
        is_invalid = col("kind") == payloads.BAD
        self.posts.append_new(decoded.filter(is_post), batch_id)
        self.notices.append_new(decoded.filter(~is_post & ~is_invalid), batch_id)
        self.quarantine.append_new(decoded.filter(is_invalid), batch_id)

    def _archive(self, table: str, extra_columns: str) -> HourlyArchive:
        schema = (
            f"payload_id bigint, received_at timestamp, kind string, {extra_columns}"
        )
        path = self.output_path(table)
        return HourlyArchive(self.spark, path, schema, ["payload_id"], "received_at")


@dataclass
class TrackRoutingJob(StreamJob):
    """Writes each post once to the partition of every matching track in `tracks`."""

    tracks: DataFrame = field(kw_only=True)
    output_mode = "append"

    @cached_property
    def deliveries(self) -> PartitionedLog:
        """The routed posts, partitioned by `track_id`."""
        schema = "track_id bigint, post_id bigint, text string"
        return PartitionedLog(
            self.spark, self.output_path("tracks"), schema, "track_id"
        )

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        texts = drop_local_duplicates(posts.select("post_id", "text"))
        matches = match_keywords(texts, explode_list_keywords(self.tracks)).drop(
            "keyword"
        )
        unique_matches = matches.dropDuplicates(["list_id", "post_id"])
        return {"addressed": join_lookup(unique_matches, self._groups, "list_id")}

    def publish(self, batch_id: int, addressed: DataFrame) -> None:
        # One salt bucket per track in the group limits each exploded bucket to about one track's rows.
        salt = pmod(xxhash64("post_id"), size("track_ids"))
        # Rebalancing keeps the file count down for low-volume tracks and still splits skewed ones.
        rebalanced = addressed.withColumn("share", salt).hint(
            "rebalance", "track_ids", "share"
        )
        spark = addressed.sparkSession
        with configured(spark, fanout_settings(spark, self._largest_group)):
            self.deliveries.write(
                rebalanced.withColumn("track_id", explode("track_ids")), batch_id
            )

    @cached_property
    def _groups(self) -> DataFrame:
        return group_tracks(self.tracks, _TRACKS_PER_REPLICA)

    @cached_property
    def _largest_group(self) -> int:
        return self._groups.agg(F.max(size("track_ids"))).first()[0] or 1
