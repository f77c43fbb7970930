"""Jobs that monitor feeds for inactivity, invalid tokens and missed delivery deadlines."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    sequence,
    unix_micros,
)

from tidetally.functions import clock
from tidetally.operators import deadlines
from tidetally.operators.numbers import line_totals, parse_tokens
from tidetally.operators.spreading import prefilter_by_keys
from tidetally.sources.tables import SCHEMAS
from tidetally.storage.batch_log import HourlyArchive
from tidetally.storage.keyed_table import KeyedTable
from tidetally.storage.workspace import cached
from tidetally.streaming.job import StreamJob, WindowedJob


@dataclass
class SessionsJob(WindowedJob):
    """Splits each feed's lines into sessions at inactivity gaps longer than `pause_seconds`.

    Each batch's sessions are merged with overlapping or adjacent stored sessions, and only the
    affected sessions are written. If `close_after_seconds` is set, each session is kept in Spark's
    state store instead and written when it closes.
    """

    pause_seconds: int = 10
    output_mode = "append"
    rereads_batch = True
    # Merge sessions before the shuffle so a hot feed's task receives sessions, not raw lines.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    @cached_property
    def sessions(self) -> KeyedTable:
        """The output table of sessions written so far."""
        schema = "feed_id bigint, session_start timestamp, session_end timestamp, lines bigint"
        return self.output_table(
            "sessions", schema, ["feed_id", "session_start"], ["feed_id"]
        )

    def plan(self, lines_df: DataFrame) -> dict[str, DataFrame]:
        if self.close_after_seconds is None:
            return {"rows": lines_df.select("feed_id", "received_at")}
        session_window = F.session_window(
            "received_at", f"{self.pause_seconds} seconds"
        )
        return {
            "rows": _build_partial_sessions(
                self.closing(lines_df, "received_at"), session_window
            )
        }

    def publish(self, batch_id: int, rows: DataFrame) -> None:
        if self.close_after_seconds is not None:
            self.sessions.upsert(rows, batch_id)
            return
        # No gap within a `pause_seconds` time bucket is long enough to end a session.
        with cached(
            _build_partial_sessions(
                rows, clock.period_index("received_at", self.pause_seconds)
            )
        ) as new_df:
            stored_df = self.sessions.read(
                before=batch_id, matching=new_df.select("feed_id")
            )
            changes_df = self._merge(stored_df, new_df)
            self.sessions.upsert(changes_df, batch_id, deleted=col("absorbed"))

    def _merge(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus superseded session keys flagged as `absorbed`."""
        start = col("session_start")
        end = col("session_end")
        feed_window = Window.partitionBy("feed_id").orderBy(start, end)
        previous_end = F.max(end).over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros(start) - unix_micros(previous_end)
        merged_df = (
            stored_df.withColumn("stored_start", start)
            .unionByName(new_df, allowMissingColumns=True)
            .withColumn(
                "begins", gap_micros > self.pause_seconds * clock.MICROS_PER_SECOND
            )
            .withColumn("session", count_if("begins").over(feed_window))
            .groupBy("feed_id", "session")
            .agg(
                F.min(start).alias("first"),
                F.max(end).alias("session_end"),
                F.sum("lines").alias("lines"),
                collect_list("stored_start").alias("stored_starts"),
                bool_or(isnull("stored_start")).alias("has_news"),
            )
        )
        session_starts = explode(array_union(array("first"), "stored_starts"))
        exploded_df = merged_df.filter("has_news").withColumn(
            "session_start", session_starts
        )
        return exploded_df.withColumn("absorbed", start > col("first"))


@dataclass
class RejectAlertsJob(WindowedJob):
    """Alerts on each feed and minute in which the token reject rate exceeds 1 / `tolerance`."""

    feeds: DataFrame = field(kw_only=True)
    tolerance: int = 20

    @cached_property
    def alerts(self) -> KeyedTable:
        """The output table of current alerts."""
        schema = "feed_id bigint, minute_start timestamp, endpoint string, tokens bigint, rejects bigint"
        return self.output_table("alerts", schema, ["feed_id", "minute_start"])

    def plan(self, lines_df: DataFrame) -> dict[str, DataFrame]:
        with_minute_df = lines_df.withColumn(
            "minute_start", clock.floor_time("received_at", clock.SECONDS_PER_MINUTE)
        )
        tokens_df = parse_tokens(
            self.closing(with_minute_df, "minute_start", clock.SECONDS_PER_MINUTE)
        )
        minute_totals_df = tokens_df.groupBy("feed_id", "minute_start").agg(
            *line_totals()
        )
        # A minute without rejects has no alert to raise or retract.
        return {"changed": minute_totals_df.filter(col("rejects") > 0)}

    def publish(self, batch_id: int, changed: DataFrame) -> None:
        enriched_df = changed.join(
            self.feeds.select("feed_id", "endpoint"), "feed_id", "left"
        )
        self.alerts.upsert(
            enriched_df.withColumn("tokens", col("numbers") + col("rejects")),
            batch_id,
            deleted=col("rejects") * self.tolerance <= col("tokens"),
        )


@dataclass
class DeliveryMatchJob(StreamJob):
    """Matches produced values to the lines that deliver them within `deadline_seconds`.

    If a stuck counter repeats a number, a stream-stream join would produce a cross product of its
    values and lines. Instead, both streams are logged as events in the checkpoint directory, and
    each batch recomputes only the (feed, number, minute) groups that it affects.
    """

    deadline_seconds: int = 10
    output_mode = "append"
    shuffles_batch = True

    @cached_property
    def matches(self) -> KeyedTable:
        """The output table of each value's delivery count and first delivery time."""
        schema = "value_id bigint, deliveries bigint, first_received_at timestamp, missed boolean"
        return self.output_table("matches", schema, ["value_id"])

    @cached_property
    def alerts(self) -> KeyedTable:
        """The output table of values with no matching delivery so far."""
        return self.output_table("alerts", SCHEMAS["feed_values"], ["value_id"])

    def plan(self, values_df: DataFrame, lines_df: DataFrame) -> dict[str, DataFrame]:
        return {"events": deadlines.events(values_df, lines_df)}

    def publish(self, batch_id: int, events: DataFrame) -> None:
        # Read through the micro-batch's SparkSession, which has the job's settings.
        spark = events.sparkSession
        keys = ["id", "is_line", "n"]
        archive = HourlyArchive(
            spark, self.state_path("events"), deadlines.EVENTS_SCHEMA, keys, "at"
        )
        hours = archive.append_new(events, batch_id)
        is_new = col("batch_id") == batch_id
        new_events_df = archive.read_partitions(hours).filter(is_new)
        overlapping_df = new_events_df.filter(
            col("hour").isin(self._bordering_hours(archive, hours, batch_id))
        )
        with cached(self._minutes_around(overlapping_df)) as minutes_df:
            candidates_df = new_events_df.unionByName(
                _read_events_for_minutes(archive, minutes_df).filter(~is_new)
            )
            with cached(
                deadlines.match(candidates_df, self.deadline_seconds, is_new)
            ) as matches_df:
                self.matches.upsert(matches_df, batch_id)
                self.alerts.upsert(matches_df, batch_id, deleted=~col("missed"))

    def _bordering_hours(
        self, archive: HourlyArchive, hours: list[int], batch_id: int
    ) -> list[int]:
        """Return the batch's hours whose events may share a match group with an earlier batch."""
        margin_hours = self.deadline_seconds // clock.SECONDS_PER_HOUR + 1
        ranges_by_hour = {
            hour: range(hour - margin_hours, hour + margin_hours + 1) for hour in hours
        }
        candidate_hours = set().union(*ranges_by_hour.values())
        existing_hours = {
            hour
            for hour in candidate_hours
            if archive.has_other_batches(hour, batch_id)
        }
        return [
            hour for hour in hours if existing_hours.intersection(ranges_by_hour[hour])
        ]

    def _minutes_around(self, events: DataFrame) -> DataFrame:
        """Return each `minute` whose events may share a match group with `events`."""
        event_minute = clock.period_index("at", clock.SECONDS_PER_MINUTE).alias(
            "minute"
        )
        minute = col("minute")
        margin_minutes = self.deadline_seconds // clock.SECONDS_PER_MINUTE + 1
        candidate_minutes = explode(
            sequence(minute - margin_minutes, minute + margin_minutes)
        ).alias("minute")
        return events.select(event_minute).distinct().select(candidate_minutes)


def _read_events_for_minutes(
    archive: HourlyArchive, minutes_df: DataFrame
) -> DataFrame:
    """Read a superset of the given minutes' events. Cache `minutes_df`; it is read three times."""
    hour = floor(col("minute") * clock.SECONDS_PER_MINUTE / clock.SECONDS_PER_HOUR)
    stored_df = archive.read_partitions(minutes_df.agg(collect_set(hour)).first()[0])
    with_minute_df = stored_df.withColumn(
        "minute", clock.period_index("at", clock.SECONDS_PER_MINUTE)
    )
    return prefilter_by_keys(with_minute_df, minutes_df, "minute").drop("minute")


def _build_partial_sessions(lines_df: DataFrame, time_window: Column) -> DataFrame:
    """Aggregate lines into one session row per feed and time window."""
    totals_df = lines_df.groupBy("feed_id", time_window).agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        count("*").alias("lines"),
    )
    return totals_df.select("feed_id", "session_start", "session_end", "lines")
