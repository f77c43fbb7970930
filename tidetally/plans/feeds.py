"""Queries on the production, transmission and delivery of feed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tidetally.operators import buffers, delivery, snapshots
from tidetally.sources.tables import read_table, stream_table
from tidetally.streaming.feed_health import (
    DeliveryMatchJob,
    RejectAlertsJob,
    SessionsJob,
)
from tidetally.streaming.folds import FoldJob, build_feed_profile_fold, newest_values
from tidetally.streaming.landing import LineArchiveJob


def sequence_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each feed's expected schedule: integers from 0 at a fixed rate over its lifetime.

    `due_at` is when `n` should be produced. This is the baseline for a feed's actual output.
    """
    return buffers.generate_schedules(read_table(spark, data_dir, "feeds"))


def counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs between resets of a feed's counter. Resets hide values from distinct counts.

    Any decrease, including a wraparound, starts a new run; repeats and upward jumps do not.
    """
    return buffers.find_counter_runs(read_table(spark, data_dir, "feed_values"))


def last_n_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's buffer of latest values after every value it produces.

    `last_values` holds up to the feed's `buffer_size` values, oldest first. Unknown feeds and feeds
    without a buffer are excluded.
    """
    values = read_table(spark, data_dir, "feed_values")
    return buffers.last_values(values, read_table(spark, data_dir, "feeds"))


def last_n_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each feed's buffer at every send tick.

    Returns one row per `tick` and buffered value, with `pos` 1 for the oldest. Ticks are multiples
    of the feed's `send_ms` and end with its last value. The buffer is not drained, so values can be
    repeated or lost.
    """
    values = read_table(spark, data_dir, "feed_values")
    return buffers.compute_periodic_snapshots(
        values, read_table(spark, data_dir, "feeds")
    )


def snapshot_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the snapshots received on each connection and flag incomplete ones.

    Only an empty string terminates a snapshot; a null or whitespace-only line does not. Replayed
    lines are deduplicated.
    """
    return snapshots.reassemble(read_table(spark, data_dir, "feed_lines"))


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure snapshot overlap and gaps per connection, to help tune buffer size and send rate.

    `repeated` and `fresh` count the numbers that were and were not in the previous snapshot.
    `skips` counts snapshots whose minimum exceeds the previous snapshot's maximum by more than 1.
    """
    return snapshots.compute_overlaps(read_table(spark, data_dir, "feed_lines"))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's produced and received integers as delivered, lost or unexplained.

    Values are compared as sets, ignoring time and connection. An unexplained integer was received
    but is missing from the feed's own log.
    """
    values = read_table(spark, data_dir, "feed_values")
    return delivery.audit_deliveries(values, read_table(spark, data_dir, "feed_lines"))


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's latency from producing an integer to its first delivery.

    The median, 99th percentile and maximum are exact, in microseconds. They can be negative due to
    clock skew.
    """
    values = read_table(spark, data_dir, "feed_values")
    return delivery.compute_latency_percentiles(
        values, read_table(spark, data_dir, "feed_lines")
    )


def reconnect_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when a feed had no active connection and count the values produced in each.

    Only gaps between two connections count, not the time before the first or after the last.
    """
    connections = read_table(spark, data_dir, "feed_connections")
    return delivery.find_outages(
        connections, read_table(spark, data_dir, "feed_values")
    )


def stream_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line stream to a deduplicated hourly archive and return a summary.

    Returns one row per hour and feed, with counts of stored `lines`, `null_lines` and `bytes`.
    """
    lines = stream_table(spark, data_dir, "feed_lines")
    return LineArchiveJob.in_workspace(spark).catch_up(lines).summary()


def stream_state_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's running profile by folding new lines into its existing state.

    `total` is the exact sum of its numbers, and `latest_n` is the last number in `line_id` order.
    """
    job = FoldJob.in_workspace(spark, fold=build_feed_profile_fold())
    job.catch_up(
        stream_table(spark, data_dir, "feed_lines").select(
            "feed_id", "line_id", "value"
        )
    )
    return job.state.read().drop("latest_line_id")


def stream_last_n_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest three values from a stream with replayed and late rows.

    Values are ordered by event time, not arrival time. `pos` is 1 for the oldest of the three.
    """
    job = FoldJob.in_workspace(spark, fold=newest_values(3))
    job.catch_up(stream_table(spark, data_dir, "feed_values"))
    buffered = job.state.read().select(
        "feed_id", posexplode("buffer").alias("index", "value")
    )
    pos = (col("index").cast("bigint") + 1).alias("pos")
    return buffered.select("feed_id", pos, "value.value_id", "value.n")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's lines, starting a new session after a gap of more than ten seconds.

    Any line counts as activity. Sessions that are still open are included.
    """
    lines = stream_table(spark, data_dir, "feed_lines")
    return SessionsJob.in_workspace(spark).catch_up(lines).sessions.read()


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each feed and minute in which more than 5% of tokens failed to parse.

    Only alerts still active at the end are returned; late valid lines may have retracted others.
    """
    job = RejectAlertsJob.in_workspace(
        spark, feeds=read_table(spark, data_dir, "feeds")
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_lines")).alerts.read()


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each produced value to any lines that delivered it within ten seconds.

    A line matches if it comes from the same feed, contains the number and is not earlier than the
    value. The `missed` values are also stored in the job's alerts table.
    """
    values = stream_table(spark, data_dir, "feed_values")
    lines = stream_table(spark, data_dir, "feed_lines")
    return DeliveryMatchJob.in_workspace(spark).catch_up(values, lines).matches.read()
