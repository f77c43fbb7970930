"""Producer-side feed operators: schedules, counter runs and buffers of the latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tidetally.functions.clock import MICROS_PER_MILLI, ceil_div, floor_div
from tidetally.operators import ordered
from tidetally.operators.spreading import explode_range

_VALUE_COLUMNS = ("feed_id", "produced_at", "value_id", "n")
_MIN_BLOCK_LENGTH = 256


def generate_schedules(feeds: DataFrame) -> DataFrame:
    """Generate the times at which each feed is due to produce 0, 1, 2 and so on.

    Schedules of active feeds end at the latest start or stop time in `feeds`.
    """
    max_timestamp = feeds.agg(F.max(greatest("started_at", "stopped_at"))).scalar()
    start_us = unix_micros("started_at")
    interval_ms = col("produce_ms")
    durations = feeds.select(
        "feed_id",
        "started_at",
        "produce_ms",
        (unix_micros(coalesce(col("stopped_at"), max_timestamp)) - start_us).alias(
            "life_us"
        ),
    )
    last_ms = floor_div(col("life_us") - 1, MICROS_PER_MILLI)
    last_n = when(interval_ms > 0, floor_div(last_ms, interval_ms))
    due_at = timestamp_micros(start_us + col("n") * interval_ms * MICROS_PER_MILLI)
    schedules = explode_range(
        durations, lit(0).cast("bigint"), last_n, "n", ["feed_id"]
    )
    return schedules.select("feed_id", "n", due_at.alias("due_at"))


def find_counter_runs(values: DataFrame) -> DataFrame:
    """Summarise each feed's counter runs, starting a new run whenever the counter decreases."""
    runs = ordered.with_run_number(
        values.select(*_VALUE_COLUMNS).distinct(),
        _production_order(values),
        col("n"),
        breaks=lambda previous, current: current < previous,
    )
    return runs.groupBy("feed_id", "run_no").agg(
        F.min("produced_at").alias("started_at"),
        F.max("produced_at").alias("ended_at"),
        F.min("n").alias("first_n"),
        F.max("n").alias("last_n"),
        count("*").alias("value_count"),
    )


def compute_buffers(values: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the feed's `buffer` after each value: the latest `buffer_size` values, oldest first.

    `replaced_at` is the time of the feed's next value. A window frame cannot vary by feed, so the
    values are numbered and grouped into blocks that each overlap the tail of the previous one.
    Block length depends only on the buffer size, not on the feed's volume.
    """
    buffer_size = col("buffer_size")
    row_num = col("place")
    order = _production_order(values)
    settings = feeds.filter(buffer_size >= 1).select(
        "feed_id", "buffer_size", "send_ms"
    )
    numbered = ordered.scan(
        order.join_settings(values.select(*_VALUE_COLUMNS).distinct(), settings),
        order,
        place=ordered.row_number(),
        replaced_at=ordered.following(col("produced_at")),
    )

    block_length = greatest(buffer_size, lit(_MIN_BLOCK_LENGTH))
    primary_block = floor_div(row_num - 1, block_length)
    in_overlap = pmod(row_num - 1, block_length) > block_length - buffer_size
    is_primary = (col("block") == primary_block).alias("is_own")
    item = struct("place", is_primary, "produced_at", "replaced_at", "value_id", "n")
    target_blocks = sequence(primary_block, primary_block + in_overlap.cast("int"))
    blocks = (
        numbered.withColumn("block", explode(target_blocks))
        .groupBy(*settings.columns, "block")
        .agg(sort_array(collect_list(item)).alias("items"))
    )

    num_buffered = least(buffer_size, col("index") + 1).cast("int")
    return (
        blocks.select("*", posexplode("items").alias("index", "item"))
        .filter("item.is_own")
        .select(
            *settings.columns,
            "item.value_id",
            "item.produced_at",
            "item.replaced_at",
            F.slice("items", col("index") + 2 - num_buffered, num_buffered).alias(
                "buffer"
            ),
        )
    )


def last_values(values: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each value's buffer as a comma-separated string in `last_values`."""
    buffer_csv = array_join(col("buffer.n").cast("array<string>"), ",")
    return compute_buffers(values, feeds).select(
        "value_id", "feed_id", buffer_csv.alias("last_values")
    )


def compute_periodic_snapshots(values: DataFrame, feeds: DataFrame) -> DataFrame:
    """Snapshot each feed's buffer at every multiple of its `send_ms`, up to its last value."""
    send_ms = col("send_ms")
    valid_from = unix_micros("produced_at")
    valid_to = coalesce(unix_micros("replaced_at") - 1, valid_from)
    first_tick = ceil_div(ceil_div(valid_from, MICROS_PER_MILLI), send_ms)
    last_tick = floor_div(floor_div(valid_to, MICROS_PER_MILLI), send_ms)
    buffers = compute_buffers(values, feeds.filter(send_ms >= 1)).withColumns(
        {"value_id": col("buffer.value_id"), "n": col("buffer.n")}
    )
    return (
        explode_range(buffers, first_tick, last_tick, "tick", ["feed_id"])
        .select(
            "feed_id",
            timestamp_millis(col("tick") * send_ms).alias("tick"),
            posexplode(arrays_zip("value_id", "n")).alias("index", "held"),
        )
        .select(
            "feed_id", "tick", (col("index").cast("bigint") + 1).alias("pos"), "held.*"
        )
    )


def _production_order(values: DataFrame) -> ordered.Order:
    return ordered.sampled_order(values, ["produced_at", "value_id"], key="feed_id")
