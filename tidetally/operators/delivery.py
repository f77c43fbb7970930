"""Reconcile produced and received values: delivery audits, latency and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    lit,
    unix_micros,
    when,
)

from tidetally.functions import bitsets
from tidetally.operators import ordered
from tidetally.operators.numbers import parse_numbers, parse_tokens
from tidetally.storage.workspace import materialize

REFUSED = "refused"


def audit_deliveries(values: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each feed's distinct produced, delivered, lost and unexplained integers."""
    n, was_sent = col("n"), col("was_sent")
    sent, received = col("sent"), col("got")
    return (
        values.select("feed_id", "n", lit(True).alias("was_sent"))
        .unionByName(
            parse_tokens(lines).select("feed_id", "n", lit(False).alias("was_sent"))
        )
        .groupBy("feed_id", bitsets.page_index(n))
        .agg(
            bitsets.page_bits(when(was_sent, n)).alias("sent"),
            bitsets.page_bits(when(~was_sent, n)).alias("got"),
        )
        .groupBy("feed_id")
        .agg(
            bitsets.cardinality(sent).alias("produced"),
            bitsets.cardinality(sent.bitwiseAND(received)).alias("delivered"),
            bitsets.cardinality(sent.bitwiseAND(bitwise_not(received))).alias("lost"),
            bitsets.cardinality(received.bitwiseAND(bitwise_not(sent))).alias(
                "unexplained"
            ),
        )
    )


def compute_latency_percentiles(values: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute exact per-feed percentiles of the latency from first production to first arrival."""
    latency = unix_micros(F.min("received_at")) - unix_micros(F.min("produced_at"))
    arrivals = parse_numbers(lines).select("feed_id", "n", "received_at")
    histogram = materialize(
        values.select("feed_id", "n", "produced_at")
        .unionByName(arrivals, allowMissingColumns=True)
        .groupBy("feed_id", "n")
        .agg(latency.alias("latency"))
        .filter(col("latency").isNotNull())
        .groupBy("feed_id", "latency")
        .agg(count("*").alias("cnt"))
    )
    cumulative = ordered.scan(
        histogram,
        ordered.sampled_order(histogram, ["latency"], key="feed_id"),
        so_far=ordered.running_sum(col("cnt")),
        matched=ordered.group_sum(col("cnt")),
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("so_far") * 100 >= col("matched") * percent
        return F.min(when(meets_threshold, col("latency"))).alias(f"p{percent}_us")

    return cumulative.groupBy("feed_id", "matched").agg(
        percentile(50), percentile(99), F.max("latency").alias("max_us")
    )


def find_outages(connections: DataFrame, values: DataFrame) -> DataFrame:
    """Find gaps between active connections and count the refusals and values produced in each.

    Open, close, refusal and value events are merged into one timeline per feed. A running count
    of active connections then assigns each event to its outage, avoiding a range join.
    """
    event_counts = materialize(
        _connection_events(connections)
        .unionByName(_value_events(values))
        .groupBy("feed_id", "at")
        .agg(
            *(
                count_if(col("event") == event).alias(event)
                for event in ("opened", "closed", "refused", "produced")
            )
        )
    )
    connection_delta = col("opened") - col("closed")
    timeline = ordered.scan(
        event_counts,
        ordered.sampled_order(event_counts, ["at"], key="feed_id"),
        listeners=ordered.running_sum(connection_delta),
        closed_before=ordered.greatest_before(when(col("closed") > 0, col("at"))),
    )
    in_outage = col("listeners") == 0
    ends_outage = ~in_outage & (col("listeners") == connection_delta)
    start = when(col("closed") > 0, col("at")).otherwise(col("closed_before"))
    return (
        timeline.filter((in_outage | ends_outage) & start.isNotNull())
        .groupBy("feed_id", start.alias("outage_start"))
        .agg(
            F.min(when(ends_outage, col("at"))).alias("outage_end"),
            F.sum(when(in_outage, col("refused"))).alias("refusals"),
            F.sum(when(in_outage, col("produced"))).alias("values_produced"),
        )
        .filter(col("outage_end").isNotNull())
    )


def _connection_events(connections: DataFrame) -> DataFrame:
    opened_at = col("opened_at")
    closed_at = col("closed_at")
    was_refused = col("end_reason").eqNullSafe(REFUSED)
    was_established = ~was_refused & (closed_at.isNull() | (closed_at > opened_at))
    event_times = connections.select(
        "feed_id",
        when(was_established, opened_at).alias("opened"),
        when(was_established, closed_at).alias("closed"),
        when(was_refused, opened_at).alias("refused"),
    )
    return event_times.unpivot("feed_id", None, "event", "at").filter(
        col("at").isNotNull()
    )


def _value_events(values: DataFrame) -> DataFrame:
    deduplicated = values.select(
        "feed_id", "value_id", col("produced_at").alias("at")
    ).distinct()
    return deduplicated.select("feed_id", lit("produced").alias("event"), "at")
