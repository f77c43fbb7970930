"""Count on-time deliveries of produced values without a pairwise join of values and lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from tidetally.functions import clock
from tidetally.operators.numbers import parse_numbers
from tidetally.operators.salting import SALT, explode_salts, add_salt

EVENTS_SCHEMA = "id bigint, is_line boolean, feed_id bigint, n bigint, at timestamp"
_CELL_KEYS = ("feed_id", "n", "minute")


def events(values: DataFrame, lines: DataFrame) -> DataFrame:
    """Union produced values and received numbers into one event schema. Supports streaming."""
    produced = values.select("value_id", lit(False), "feed_id", "n", "produced_at")
    received = parse_numbers(lines).select(
        "line_id", lit(True), "feed_id", "n", "received_at"
    )
    return produced.union(received).toDF("id", "is_line", "feed_id", "n", "at")


def match(
    all_events: DataFrame, deadline_seconds: int, is_new: Column | bool = True
) -> DataFrame:
    """Return each value's on-time `deliveries` count, first delivery time and `missed` flag.

    `all_events` is the deduplicated output of `events`. Only values in a cell (feed, number and
    minute) with an event satisfying `is_new` are returned; the others cannot have changed.

    With a cell sorted by descending time, on-time deliveries are the running count of lines minus
    the running count of late lines. Both window frames only expand, so a cell costs one sort.
    """
    all_events = add_salt(all_events, "id")
    desc_window = Window.partitionBy(*_CELL_KEYS).orderBy(desc("micros"))
    deadline_us = deadline_seconds * clock.MICROS_PER_SECOND
    running_frame, late_frame, full_frame = (
        desc_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, -deadline_us - 1, Window.unboundedFollowing)
    )
    deliveries = F.sum("lines").over(running_frame) - zeroifnull(
        F.sum("lines").over(late_frame)
    )
    next_arrival = F.min(when(col("lines") > 0, col("at"))).over(running_frame)
    delivery_stats = (
        _aggregate_by_timestamp(all_events, deadline_seconds, lit(is_new))
        .withColumns(
            {
                "deliveries": deliveries,
                "next_arrival": next_arrival,
                "is_new": bool_or("is_new").over(full_frame),
            }
        )
        .filter(col(SALT).isNotNull() & col("is_new"))
    )
    is_delivered = col("deliveries") > 0
    return (
        all_events.filter(~col("is_line"))
        .join(explode_salts(delivery_stats), ["feed_id", "n", "at", SALT])
        .select(
            col("id").alias("value_id"),
            "feed_id",
            col("at").alias("produced_at"),
            "n",
            "deliveries",
            when(is_delivered, col("next_arrival")).alias("first_received_at"),
            (~is_delivered).alias("missed"),
        )
    )


def _aggregate_by_timestamp(
    all_events: DataFrame, deadline_seconds: int, is_new: Column
) -> DataFrame:
    """Aggregate events by cell and timestamp, collapsing a burst to one row with its values' salts.

    A value goes in its own `minute` bucket. A line is replicated to every bucket whose values it
    could deliver on time.
    """
    epoch_seconds = unix_seconds("at")
    earliest = epoch_seconds - when(col("is_line"), deadline_seconds).otherwise(0)
    first_minute = clock.floor_div(earliest, clock.SECONDS_PER_MINUTE)
    last_minute = clock.floor_div(epoch_seconds, clock.SECONDS_PER_MINUTE)
    return (
        all_events.withColumn("minute", explode(sequence(first_minute, last_minute)))
        .groupBy(*_CELL_KEYS, "at")
        .agg(
            count_if("is_line").alias("lines"),
            bit_or(when(~col("is_line"), col(SALT))).alias(SALT),
            bool_or(is_new).alias("is_new"),
        )
        .withColumn("micros", unix_micros("at"))
    )
