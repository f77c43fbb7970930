"""Per-minute anomaly scores for each feed, relative to its settings, history and other feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    unix_millis,
    zeroifnull,
)

from tidetally.functions import bitsets, clock
from tidetally.operators.delivery import REFUSED
from tidetally.operators.numbers import line_totals, parse_tokens
from tidetally.operators.spreading import explode_range

# Minimum spread per signal. Most minutes have no rejects or reconnects, so the estimated spread
# could be zero, giving the first occurrence an infinite score.
_MIN_SPREAD = {"rate": 0.15, "repeats": 0.05, "rejects": 0.02, "reconnects": 0.4}
SIGNALS = tuple(_MIN_SPREAD)
# The median and the quantiles one standard deviation either side of it in a normal distribution.
_QUANTILES = [0.1587, 0.5, 0.8413]
_BASELINE_LIMIT_SPREADS = 3.0
_BASELINE_PRIOR_MINUTES = 3
_MINUTE_MS = 1000 * clock.SECONDS_PER_MINUTE


def compute_minute_metrics(
    lines: DataFrame, connections: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Compute counts and `SIGNALS` per feed and minute with a line, connection or connect attempt.

    Minutes with an open connection but no data are included, as they indicate a stall. An unclosed
    connection is treated as open until its feed stopped, or else the latest input timestamp.
    """
    connection_minutes = _expand_connection_minutes(
        connections, feeds, _latest_time(lines, connections, feeds)
    )
    count_columns = (
        "lines",
        "numbers",
        "distinct_count",
        "bad_tokens",
        "listened_ms",
        "failures",
    )
    minute_counts = (
        _aggregate_traffic(lines)
        .unionByName(connection_minutes, allowMissingColumns=True)
        .groupBy("feed_id", "minute")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )
    valid_feeds = feeds.filter(least("buffer_size", "produce_ms", "send_ms") > 0)
    number_count = col("numbers")
    buffer_size = col("buffer_size").cast("double")
    token_count = number_count + col("bad_tokens")
    expected_tokens = col("listened_ms") / col("send_ms") * buffer_size
    # The first snapshot is all new; in later ones, only values produced since the previous one are.
    new_fraction = least(col("send_ms") / col("produce_ms") / buffer_size, lit(1.0))
    expected_repeats = greatest(number_count - buffer_size, lit(0.0)) * (
        1 - new_fraction
    )
    signals = {
        "rate": log(
            (token_count + 2 * buffer_size) / (expected_tokens + 2 * buffer_size)
        ),
        "repeats": (number_count - col("distinct_count") - expected_repeats)
        / (number_count + 2 * buffer_size),
        "rejects": col("bad_tokens") / (token_count + 20),
        "reconnects": log1p("failures"),
    }
    return minute_counts.join(valid_feeds, "feed_id", "left").select(
        *minute_counts.columns,
        *(zeroifnull(value).alias(name) for name, value in signals.items()),
    )


def learn_baselines(metrics: DataFrame) -> DataFrame:
    """Estimate a `usual_` baseline and a `spread_` per feed and signal. Pass a materialized table.

    Quantiles over all feeds give estimates that are robust to anomalies. Each feed's mean deviation
    shifts its baseline, with more weight the longer its history. Deviations are clipped so that a
    feed that is always broken does not look normal.
    """
    quantiles = metrics.agg(
        *(percentile_approx(name, _QUANTILES) for name in SIGNALS)
    ).first()
    baselines = []
    for name, signal_quantiles in zip(SIGNALS, quantiles):
        low, median, high = signal_quantiles or (0.0, 0.0, 0.0)
        spread = max((high - low) / 2, _MIN_SPREAD[name])
        limit = lit(_BASELINE_LIMIT_SPREADS * spread)
        deviation = greatest(-limit, least(col(name) - median, limit))
        feed_offset = F.sum(deviation) / (count("*") + _BASELINE_PRIOR_MINUTES)
        baselines.append((median + feed_offset).alias(f"usual_{name}"))
        baselines.append(lit(spread).alias(f"spread_{name}"))
    return metrics.groupBy("feed_id").agg(*baselines)


def score(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each minute's z-scores, their Euclidean norm as `score`, and the dominant signal."""
    z_scores = {
        f"{name}_z": (col(name) - col(f"usual_{name}")) / col(f"spread_{name}")
        for name in SIGNALS
    }
    magnitudes = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
        for name in SIGNALS
    ]
    return (
        metrics.join(baselines, "feed_id")
        .withColumns(z_scores)
        .select(
            "feed_id",
            clock.period_start(col("minute"), clock.SECONDS_PER_MINUTE).alias(
                "minute_start"
            ),
            "lines",
            *z_scores,
            sqrt(sum(col(name) ** 2 for name in z_scores)).alias("score"),
            greatest(*magnitudes)["name"].alias("main_signal"),
        )
    )


def _aggregate_traffic(lines: DataFrame) -> DataFrame:
    minute = clock.period_index("received_at", clock.SECONDS_PER_MINUTE).alias("minute")
    return (
        parse_tokens(lines)
        .groupBy("feed_id", minute, bitsets.page_index("n").alias("page"))
        .agg(
            *line_totals(),
            bit_count(bitsets.page_bits(col("n"))).alias("distinct_count"),
        )
        .withColumnRenamed("rejects", "bad_tokens")
    )


def _latest_time(lines: DataFrame, connections: DataFrame, feeds: DataFrame) -> Column:
    timestamps = (
        lines.select(col("received_at").alias("time"))
        .union(connections.select(greatest("opened_at", "closed_at")))
        .union(feeds.select(greatest("started_at", "stopped_at")))
    )
    return timestamps.agg(F.max("time")).scalar()


def _expand_connection_minutes(
    connections: DataFrame, feeds: DataFrame, latest_time: Column
) -> DataFrame:
    """Explode each connection into one row per minute, with its open time and a failure flag."""
    start_ms = col("since")
    end_ms = col("until")
    minute = col("minute")
    end_time = greatest("opened_at", coalesce("closed_at", "stopped_at", latest_time))
    intervals = connections.join(
        feeds.select("feed_id", "stopped_at"), "feed_id", "left"
    ).select(
        "conn_id",
        "feed_id",
        unix_millis("opened_at").alias("since"),
        unix_millis(end_time).alias("until"),
        col("end_reason").isin(REFUSED, "error", "eof").alias("failed"),
    )
    first_minute = clock.floor_div(start_ms, _MINUTE_MS)
    last_minute = clock.floor_div(end_ms, _MINUTE_MS)
    open_ms = least(end_ms, (minute + 1) * _MINUTE_MS) - greatest(
        start_ms, minute * _MINUTE_MS
    )
    return explode_range(
        intervals, first_minute, last_minute, "minute", ["conn_id"]
    ).select(
        "feed_id",
        "minute",
        open_ms.alias("listened_ms"),
        (col("failed") & (minute == last_minute)).cast("int").alias("failures"),
    )
