"""Queries on the integers in the received lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetally.operators import history, numbers, reports
from tidetally.registries import NumberRegistry
from tidetally.sources.replay import replay_in_halves, split_into_loads
from tidetally.sources.tables import read_table, stream_table
from tidetally.storage.workspace import materialize, save, new_scratch_path
from tidetally.streaming.numbers import (
    DistinctCountJob,
    NewNumbersJob,
    SortedNumbersJob,
)
from tidetally.streaming.strict_runs import StrictRunsJob


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 64-bit integer in the feed lines, with its token position in the line.

    Returns one row of `line_id`, `pos` and `n` per occurrence. Replayed lines are not deduplicated.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    return numbers.parse_numbers(lines).select("line_id", "pos", "n")


def rejected_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the tokens that fail to parse, with their position and rejection reason.

    The `reason` is `out_of_range` for integers that overflow 64 bits and `not_integer` otherwise.
    Empty lines have no tokens, so they produce no rejects.
    """
    rejects = numbers.rejects(
        history.with_batch_id(read_table(spark, data_dir, "feed_lines"))
    )
    result = rejects.select("line_id", "batch_id", "pos", "token", "reason")
    return save(result, new_scratch_path(spark, "rejects"))


def strict_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's distinct count, or its first invalid token if any fails to parse.

    A `failed` connection has `bad_line_id` and `bad_token` set and a null count. Other connections
    are unaffected.
    """
    return numbers.strict_distinct_counts(
        read_table(spark, data_dir, "feed_lines"), "conn_id"
    )


def feed_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's distinct count and duplicate rate.

    Feeds that sent no numbers are included, with zero counts and a null range and `repeat_share`.
    """
    return numbers.distinct_counts(
        read_table(spark, data_dir, "feed_lines"), ["feed_id"]
    )


def distinct_numbers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the number job's two report lines (distinct count and sorted set) for each feed.

    A feed that sent no numbers gets the empty-state line and a null `set_line`.
    """
    sets = numbers.build_number_sets(
        read_table(spark, data_dir, "feed_lines"), ["feed_id"]
    )
    return reports.build_number_reports(sets, ["feed_id"])


def distinct_numbers_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each feed's sorted set as text in parts, for sets that are too large for one line.

    Each part covers a range of 65,536 integers starting at `part_no * 65536`. `size` is its member
    count, and `listed` holds the members in ascending order. Feeds without numbers have no parts.
    """
    sets = numbers.build_number_sets(
        read_table(spark, data_dir, "feed_lines"), ["feed_id"]
    )
    return reports.format_set_parts(sets, ["feed_id"]).filter("size > 0")


def running_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count that the number job reports after each one-second batch.

    `distinct_count` is the running sum of `new_count`. Seconds with no lines are omitted.
    """
    lines = history.with_batch_id(read_table(spark, data_dir, "feed_lines"))
    return history.running_distinct_counts(lines, numbers.parse_tokens(lines), "n")


def batch_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input counts and preceding idle time for each one-second batch.

    `lines`, `numbers` and `rejects` count all input, including replays. `idle_before` is the
    number of empty batches skipped.
    """
    return history.compute_batch_stats(
        history.with_batch_id(read_table(spark, data_dir, "feed_lines"))
    )


def sliding_distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct integer count over a one-minute window sliding every ten seconds.

    Counts are aggregated across all feeds. Windows with no numbers are omitted.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    return numbers.sliding_distinct_counts(lines, length_seconds=60, slide_seconds=10)


def sorted_distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct integers across all stored lines, ranked in ascending order."""
    pages = numbers.build_number_sets(read_table(spark, data_dir, "feed_lines"))
    return numbers.rank_members(materialize(pages))


def number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing integers in each feed's sorted set.

    `gap_start` and `gap_end` are the inclusive bounds of a gap. `missing` is a decimal because the
    gap size can overflow a bigint.
    """
    return numbers.find_gaps(read_table(spark, data_dir, "feed_lines"), "feed_id")


def number_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the distinct integers across all feeds into ranges of consecutive values.

    Both bounds are inclusive, and `rank` numbers the ranges in ascending order.
    """
    return numbers.find_ranges(read_table(spark, data_dir, "feed_lines"))


def number_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three loads into a registry of each integer's first and last seen times and count.

    Replayed lines are deduplicated; every occurrence of an integer within a line is counted.
    """
    registry = NumberRegistry(spark, new_scratch_path(spark, "number-registry"))
    for load in split_into_loads(read_table(spark, data_dir, "feed_lines"), loads=3):
        registry.merge(load)
    return registry.read()


def stream_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct integer count from the number job's latest report.

    The result is a single row covering all feeds. Invalid tokens go to the job's rejects table.
    """
    job = DistinctCountJob.in_workspace(spark).catch_up(
        stream_table(spark, data_dir, "feed_lines")
    )
    return job.totals().select("distinct_count")


def stream_sorted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest set of integers published by the number job, in ascending order."""
    job = SortedNumbersJob.in_workspace(spark).catch_up(
        stream_table(spark, data_dir, "feed_lines")
    )
    return job.sorted_set()


def stream_distinct_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each integer with the batch in which it first appeared, across a job restart.

    The job stops after the first half of the input, then resumes from its checkpoint for the rest.
    """
    job = NewNumbersJob.in_workspace(spark)
    for lines in replay_in_halves(read_table(spark, data_dir, "feed_lines")):
        job.catch_up(lines)
    return job.numbers.read()


def stream_strict_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's last published distinct count and first invalid token, if any.

    A connection's input is ignored from the start of the second that contains the invalid token.
    Other connections are unaffected.
    """
    lines = read_table(spark, data_dir, "feed_lines").drop("feed_id")
    return StrictRunsJob.in_workspace(spark).play(replay_in_halves(lines)).outcomes()
