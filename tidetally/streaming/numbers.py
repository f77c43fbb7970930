"""Jobs that count the distinct integers in a stream of text lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tidetally.functions import bitsets
from tidetally.operators import numbers, reports
from tidetally.operators.sketches import estimate_distinct_numbers
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable
from tidetally.storage.workspace import cached, materialize
from tidetally.streaming.job import StreamJob

_TOTAL_COLUMNS = ("lines", "numbers", "rejects", "distinct_count")
_REPLICATION_CHUNK_SIZE = 4096


class InvalidTokenError(ValueError):
    """Raised in strict mode when a token is not a valid 64-bit integer."""


@dataclass
class DistinctCountJob(StreamJob):
    """Reports the exact distinct count after every batch and quarantines invalid tokens.

    The set is stored as a table of 64-bit bitset pages. Each batch is read once, looks up only the
    pages for its integers, and upserts only those that change. With `strict`, an invalid token fails
    the job before its batch is reported.
    """

    strict: bool = False
    output_mode = "append"

    @cached_property
    def pages(self) -> KeyedTable:
        """The bitset pages, with one bit set per distinct integer seen."""
        return self.output_table("pages", "page bigint, bits bigint", ["page"])

    @cached_property
    def reports(self) -> BatchLog:
        """The running totals after each batch."""
        schema = "lines bigint, numbers bigint, rejects bigint, distinct_count bigint"
        return self.output_log("reports", schema)

    @cached_property
    def rejects(self) -> BatchLog:
        """The invalid tokens, with their `line_id` if the source provides one."""
        return self.output_log(
            "rejects", "line_id bigint, pos bigint, token string, reason string"
        )

    def totals(self) -> DataFrame:
        """Return the latest report, or zeros before the first batch."""
        return _default_to_zeros(self.reports.latest())

    def announce(self) -> None:
        self._report_count(
            sum(row.distinct_count for row in self.reports.latest().collect())
        )

    def plan(self, lines: DataFrame) -> dict[str, DataFrame]:
        line_id = col("line_id") if "line_id" in lines.columns else lit(None)
        return {"lines": lines.select(line_id.cast("bigint").alias("line_id"), "value")}

    def publish(self, batch_id: int, lines: DataFrame) -> None:
        with cached(numbers.summarise_lines(lines, place=["line_id"])) as summary:
            self._set_aside(summary.filter(col("rejects") > 0), batch_id)
            incoming_pages = summary.filter(col("bits") != 0).select("page", "bits")
            with cached(
                self.pages.changes(incoming_pages, batch_id, add_bits)
            ) as changed_pages:
                added_bits = changed_pages.select(
                    "page", get_added_bits().alias("bits")
                )
                added_counts = added_bits.select(
                    bit_count("bits").alias("distinct_count")
                )
                batch_counts = summary.unionByName(
                    added_counts, allowMissingColumns=True
                )
                sum_exprs = (
                    zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS
                )
                (increments,) = batch_counts.agg(*sum_exprs).collect()
                if increments.distinct_count:
                    self.pages.upsert(changed_pages, batch_id)
                    self._store_news(added_bits, batch_id)
        previous_totals = self.reports.previous_row(batch_id) or [0] * len(
            _TOTAL_COLUMNS
        )
        totals = {
            name: old + delta
            for name, old, delta in zip(_TOTAL_COLUMNS, previous_totals, increments)
        }
        self.reports.write_row(batch_id, **totals)
        self._report_count(totals["distinct_count"])

    def _set_aside(self, reject_counts: DataFrame, batch_id: int) -> None:
        """Write one row per rejected token occurrence, exploding in chunks to avoid large arrays."""
        remaining = explode(
            sequence(col("rejects"), lit(1), lit(-_REPLICATION_CHUNK_SIZE))
        )
        copy_index = explode(
            sequence(lit(1), least(col("left"), lit(_REPLICATION_CHUNK_SIZE)))
        )
        occurrences = reject_counts.withColumn("left", remaining).withColumn(
            "copy", copy_index
        )
        rejects = self.rejects.write(
            occurrences.withColumn("reason", numbers.reject_reason()), batch_id
        )
        if self.strict and (reject := rejects.orderBy("line_id", "pos").first()):
            raise InvalidTokenError(
                f"batch {batch_id} holds the token {reject.token!r}: {reject.reason}"
            )

    def _store_news(self, added_bits: DataFrame, batch_id: int) -> None:
        """Subclass hook, called with the bitset pages of a batch's new integers if there are any."""

    def _report_count(self, distinct_count: int) -> None:
        self.report(reports.format_count(distinct_count))


class NewNumbersJob(DistinctCountJob):
    """Counts distinct integers and appends each one to a table in the batch where it first appears."""

    @cached_property
    def numbers(self) -> BatchLog:
        """The distinct integers, one row each."""
        return self.output_log("numbers", "n bigint")

    def _store_news(self, added_bits: DataFrame, batch_id: int) -> None:
        members = explode(bitsets.members(col("page"), col("bits")))
        self.numbers.write(added_bits.select(members.alias("n")), batch_id)


class SortedNumbersJob(DistinctCountJob):
    """Counts distinct integers and reports the output path of the set.

    Ranks are not stored, because inserting one integer would shift the ranks of all larger ones.
    They are computed on read from the page cardinalities.
    """

    def sorted_set(self, before: int | None = None) -> DataFrame:
        """Return each integer `n` with its ascending `rank`, optionally as of before a given batch."""
        return numbers.rank_members(materialize(self.pages.read(before)))

    def _report_count(self, distinct_count: int) -> None:
        super()._report_count(distinct_count)
        if distinct_count:
            self.report(
                f"{reports.SORTED_SET_PREFIX}{distinct_count} in {self.pages.path}"
            )


class EstimatedCountJob(StreamJob):
    """Reports an approximate distinct count from a single sketch of at most 16 kB."""

    output_mode = "complete"

    @cached_property
    def reports(self) -> BatchLog:
        """The total integer count and approximate distinct count after each batch."""
        return self.output_log("reports", "numbers bigint, distinct_estimate bigint")

    def totals(self) -> DataFrame:
        """Return the latest report, or zeros before the first batch."""
        return _default_to_zeros(self.reports.latest())

    def announce(self) -> None:
        self._report_estimate(self.reports.latest())

    def plan(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {"estimate": estimate_distinct_numbers(lines)}

    def publish(self, batch_id: int, estimate: DataFrame) -> None:
        self._report_estimate(self.reports.write(estimate, batch_id))

    def _report_estimate(self, estimate: DataFrame) -> None:
        self.report(
            reports.format_count(
                sum(row.distinct_estimate for row in estimate.collect())
            )
        )


def add_bits(old: Column, new: Column) -> dict[str, Column]:
    """Merge incoming bits into a stored page with a bitwise OR."""
    return {"bits": new["bits"].bitwiseOR(zeroifnull(old["bits"]))}


def get_added_bits() -> Column:
    """Return the bits that `add_bits` newly set in a page."""
    return bitsets.bitset_difference(col("bits"), col("previous.bits"))


def _default_to_zeros(report: DataFrame) -> DataFrame:
    return report.agg(*(zeroifnull(F.max(name)).alias(name) for name in report.columns))
