"""Strict distinct counts per connection: an invalid token fails only that connection's run."""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, struct, when, zeroifnull

from tidetally.functions import bitsets, clock
from tidetally.operators.numbers import summarise_lines
from tidetally.operators.salting import join_salted
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable
from tidetally.storage.workspace import cached
from tidetally.streaming.job import StreamJob
from tidetally.streaming.numbers import add_bits, get_added_bits

_INVALID_TOKEN_COLUMNS = ("received_at", "line_id", "pos", "token")
_OUTCOMES_SCHEMA = (
    "conn_id bigint, failed boolean, bad_interval bigint, bad_line_id bigint, bad_token string,"
    " published_count bigint"
)


class StrictRunsJob(StreamJob):
    """Counts each connection's distinct integers in one-second intervals until its first invalid token.

    Input from that token's interval onward is excluded, and the preceding count is final. Batches
    must arrive in `received_at` order. If a batch ends partway through an interval that later fails
    validation, that interval's contribution to the count is rolled back.
    """

    output_mode = "append"

    @cached_property
    def reports(self) -> BatchLog:
        """The `outcomes` changed by each batch, including every failure and its invalid token."""
        return self.output_log("reports", _OUTCOMES_SCHEMA)

    @cached_property
    def _runs(self) -> KeyedTable:
        schema = (
            "conn_id bigint, size bigint, last_interval bigint, last_gain bigint,"
            " bad struct<received_at: timestamp, line_id: bigint, pos: bigint, token: string>"
        )
        return self.state_table("runs", schema, ["conn_id"])

    @cached_property
    def _pages(self) -> KeyedTable:
        schema = "conn_id bigint, page bigint, bits bigint"
        return self.state_table("pages", schema, ["conn_id", "page"])

    def outcomes(self) -> DataFrame:
        """Return each run's failure status, failure location and latest count."""
        return _build_outcomes(self._runs.read())

    def plan(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {"lines": lines.withColumn("interval", clock.batch_index("received_at"))}

    def publish(self, batch_id: int, lines: DataFrame) -> None:
        with ExitStack() as stack:

            def cache(df: DataFrame) -> DataFrame:
                return stack.enter_context(cached(df))

            summary = cache(
                summarise_lines(
                    lines,
                    place=_INVALID_TOKEN_COLUMNS[:2],
                    keys=["conn_id", "interval"],
                )
            )
            runs = cache(self._validated(summary, batch_id))
            pages = cache(
                self._pages.changes(
                    cache(_get_valid_pages(summary, runs)), batch_id, add_bits
                )
            )
            self._pages.upsert(pages, batch_id)
            run_increments = cache(
                runs.join(_aggregate_count_increments(pages), "conn_id", "left")
            )
            changed_runs = cache(
                self._runs.changes(run_increments, batch_id, _update_run_state)
            )
            self._runs.upsert(changed_runs, batch_id)
            is_same_outcome = struct("size", "bad").eqNullSafe(
                struct("previous.size", "previous.bad")
            )
            published = self.reports.write(
                _build_outcomes(changed_runs.filter(~is_same_outcome)), batch_id
            )
        num_changed, num_failed = published.agg(
            count_if(~col("failed")), count_if("failed")
        ).first()
        self.report(
            f"{num_changed} counts changed and {num_failed} runs failed: see {self.reports.path}"
        )

    def _validated(self, summary: DataFrame, batch_id: int) -> DataFrame:
        """Return each run's last interval and first invalid token, excluding previously failed runs."""
        invalid_token = when(col("token").isNotNull(), struct(*_INVALID_TOKEN_COLUMNS))
        runs = summary.groupBy("conn_id").agg(
            F.max("interval").alias("last_interval"), F.min(invalid_token).alias("bad")
        )
        existing_runs = self._runs.read(
            before=batch_id, matching=summary.select("conn_id").distinct()
        )
        return runs.join(
            existing_runs.filter(col("bad").isNotNull()), "conn_id", "left_anti"
        )


def _get_valid_pages(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's pages before any failed interval; `earlier` holds bits predating `last_interval`."""
    interval = col("interval")
    pages = summary.filter(col("bits") != 0).select(
        "conn_id", "interval", "page", "bits"
    )
    earlier_bits = when(interval < col("last_interval"), col("bits"))
    return (
        join_salted(pages, runs, "conn_id", spread="page")
        .filter(col("bad").isNull() | (interval < clock.batch_index("bad.received_at")))
        .groupBy("conn_id", "page")
        .agg(bit_or("bits").alias("bits"), bit_or(earlier_bits).alias("earlier"))
    )


def _aggregate_count_increments(pages: DataFrame) -> DataFrame:
    latest_bits = bitsets.bitset_difference(get_added_bits(), col("arrival.earlier"))
    aggs = bitsets.cardinality(get_added_bits()).alias("gain"), bitsets.cardinality(
        latest_bits
    ).alias("last_gain")
    return pages.groupBy("conn_id").agg(*aggs)


def _update_run_state(old: Column, new: Column) -> dict[str, Column]:
    def get_stored_increment(interval: Column) -> Column:
        return when(old["last_interval"] == interval, old["last_gain"]).otherwise(0)

    rollback_count = get_stored_increment(clock.batch_index(new["bad"]["received_at"]))
    return {
        "size": zeroifnull(old["size"]) + zeroifnull(new["gain"]) - rollback_count,
        "last_interval": new["last_interval"],
        "last_gain": get_stored_increment(new["last_interval"])
        + zeroifnull(new["last_gain"]),
        "bad": new["bad"],
    }


def _build_outcomes(runs: DataFrame) -> DataFrame:
    return runs.select(
        "conn_id",
        col("bad").isNotNull().alias("failed"),
        clock.batch_index("bad.received_at").alias("bad_interval"),
        col("bad.line_id").alias("bad_line_id"),
        col("bad.token").alias("bad_token"),
        col("size").alias("published_count"),
    )
