"""Burst detection for subscriptions whose traffic spikes above its recent baseline."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, zeroifnull

from tidetally.functions import clock
from tidetally.operators.tracks import (
    explode_list_keywords,
    match_keywords,
    assign_list_ids,
)
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable
from tidetally.storage.workspace import cached
from tidetally.streaming.dedupe import drop_local_duplicates
from tidetally.streaming.job import WindowedJob


@dataclass
class TrackBurstsJob(WindowedJob):
    """Maintains a table of bursts (runs of consecutive spike minutes) for each of the `tracks`.

    A minute is a spike if its distinct post count is at least `least_volume` and more than `factor`
    times the mean of the preceding `baseline_minutes`. The stream's first minutes have no baseline
    and are never flagged. Each batch recomputes only the period from its earliest post onward, so
    a late post can raise, update or retract an alert.
    """

    tracks: DataFrame = field(kw_only=True)
    least_volume: int = 5
    factor: int = 3
    baseline_minutes: int = 10
    rereads_batch = True

    @cached_property
    def bursts(self) -> KeyedTable:
        """The output table of current alerts, including bursts still in progress."""
        schema = (
            "track_id bigint, first_minute timestamp, last_minute timestamp, volume bigint,"
            " peak_volume bigint"
        )
        return self.output_table("bursts", schema, ["track_id", "first_minute"])

    @cached_property
    def _volumes(self) -> KeyedTable:
        schema = "list_id bigint, minute bigint, volume bigint"
        return self.state_table("volumes", schema, ["list_id", "minute"])

    @cached_property
    def _beginning(self) -> BatchLog:
        return BatchLog(self.spark, self.state_path("beginning"), "minute bigint")

    def plan(self, posts_df: DataFrame) -> dict[str, DataFrame]:
        minute_start = clock.floor_time("received_at", clock.SECONDS_PER_MINUTE).alias(
            "start"
        )
        texts_df = drop_local_duplicates(
            posts_df.select("post_id", minute_start, "text")
        )
        # An empty keyword list matches every post, so its first minute marks the stream's start.
        match_all_df = self.spark.range(1).select(lit("").alias("keywords"))
        keywords_df = explode_list_keywords(
            self.tracks.select("keywords").union(match_all_df)
        )
        volumes_df = (
            match_keywords(
                self.closing(texts_df, "start", clock.SECONDS_PER_MINUTE), keywords_df
            )
            .select("list_id", "start", "post_id")
            .dropDuplicates()
            .groupBy("list_id", "start")
            .agg(count("*").alias("volume"))
        )
        return {"changed": volumes_df.withColumn("minute", _to_minute("start"))}

    def publish(self, batch_id: int, changed: DataFrame) -> None:
        self._volumes.upsert(changed, batch_id)
        batch_start = changed.agg(F.min("minute")).first()[0]
        start_minutes = [batch_start, *(self._beginning.previous_row(batch_id) or ())]
        stream_start = min(
            (minute for minute in start_minutes if minute is not None), default=None
        )
        self._beginning.write_row(batch_id, minute=stream_start)
        if batch_start is None:
            return

        # A burst that ended just before the earliest changed minute may now be extended.
        is_affected = col("last_minute") >= _start(lit(batch_start - 1))
        with cached(self.bursts.read(before=batch_id).filter(is_affected)) as stale_df:
            from_minute = stale_df.agg(
                least(F.min(_to_minute("first_minute")), lit(batch_start))
            ).first()[0]
            from_minute = max(from_minute, stream_start + self.baseline_minutes)
            recomputed_df = self._bursts_since(from_minute).filter(is_affected)
            changes_df = recomputed_df.join(
                stale_df.select(*self.bursts.keys), self.bursts.keys, "full"
            )
            self.bursts.upsert(changes_df, batch_id, deleted=col("volume").isNull())

    def _bursts_since(self, from_minute: int) -> DataFrame:
        minute, volume = col("minute"), col("volume")
        list_window = Window.partitionBy("list_id").orderBy(minute)
        baseline = F.sum(volume).over(
            list_window.rangeBetween(-self.baseline_minutes, -1)
        )
        exceeds_threshold = volume * self.baseline_minutes > self.factor * zeroifnull(
            baseline
        )
        return (
            self._volumes.read()
            .filter(minute >= from_minute - self.baseline_minutes)
            .withColumn("jumped", exceeds_threshold)
            .filter(
                col("jumped") & (volume >= self.least_volume) & (minute >= from_minute)
            )
            .withColumn("burst", minute - row_number().over(list_window))
            .groupBy("list_id", "burst")
            .agg(
                _start(F.min(minute)).alias("first_minute"),
                _start(F.max(minute)).alias("last_minute"),
                F.max(volume).alias("peak_volume"),
                F.sum(volume).alias("volume"),
            )
            .join(assign_list_ids(self.tracks), "list_id")
        )


def _to_minute(timestamp_col: str) -> Column:
    return clock.period_index(timestamp_col, clock.SECONDS_PER_MINUTE)


def _start(minute: Column) -> Column:
    return clock.period_start(minute.cast("bigint"), clock.SECONDS_PER_MINUTE)
