"""Reassemble a feed's snapshots from the received lines.

Within each connection, lines are ordered by `line_id` and an empty line terminates a snapshot.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    try_add,
    when,
)

from tidetally.functions import bitsets
from tidetally.functions.clock import floor_div
from tidetally.functions.text import is_signed_digits
from tidetally.operators import ordered
from tidetally.operators.numbers import line_totals, parse_tokens
from tidetally.storage.workspace import materialize


def reassemble(lines: DataFrame) -> DataFrame:
    """Return each snapshot's first line, a summary of its numbers and whether it was terminated."""
    number_pos = when(col("n").isNotNull(), col("pos"))
    line_stats = (
        _parse_tokens_with_terminators(lines)
        .groupBy("conn_id", "line_id", "ends")
        .agg(
            *line_totals(),
            min_by("n", number_pos).alias("first_n"),
            max_by("n", number_pos).alias("last_n"),
        )
        # Duplicates of a line each add the same numbers to the group, so divide by their count.
        .withColumn("numbers", floor_div(col("numbers"), col("lines")))
    )
    end_flag = col("ends").cast("int")
    number_line_id = when(col("numbers") > 0, col("line_id"))
    return (
        ordered.scan(
            line_stats, _reading_order(lines), ended=ordered.running_sum(end_flag)
        )
        .groupBy("conn_id", (col("ended") - end_flag + 1).alias("snapshot_no"))
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.sum("numbers").alias("numbers"),
            min_by("first_n", number_line_id).alias("first_n"),
            max_by("last_n", number_line_id).alias("last_n"),
            bool_or("ends").alias("complete"),
        )
    )


def compute_overlaps(lines: DataFrame) -> DataFrame:
    """Measure the overlap and gaps between consecutive snapshots on each connection.

    Snapshots without numbers are ignored. Each snapshot's bitset pages are also keyed to the next
    snapshot, so an aggregation can compare adjacent snapshots without a join or a second sort.
    """
    order = _reading_order(lines)
    # `is_cut` is null for a null connection. Coalesce it because it is used to split lines below.
    order = replace(order, is_cut=coalesce(order.is_cut, lit(False)))
    pages = (
        ordered.with_run_number(
            _line_pages(lines, order.is_cut),
            order,
            col("ends"),
            breaks=lambda prev_is_end, is_end: prev_is_end & ~is_end,
        )
        .filter(~col("ends"))
        .groupBy("conn_id", "run_no", "page")
        .agg(bit_or("bits").alias("bits"))
    )
    is_current = col("snapshot") == col("run_no")
    page = col("page")
    snapshot_stats = (
        pages.withColumn("snapshot", explode(array(col("run_no"), col("run_no") + 1)))
        .groupBy("conn_id", "snapshot", "page")
        .agg(
            F.max(when(is_current, col("bits"))).alias("bits"),
            F.max(when(~is_current, col("bits"))).alias("bits_before"),
        )
        .groupBy("conn_id", "snapshot")
        .agg(
            bitsets.cardinality("bits").alias("size"),
            bitsets.cardinality(col("bits").bitwiseAND(col("bits_before"))).alias(
                "repeated"
            ),
            F.min(bitsets.least(page, col("bits"))).alias("least"),
            F.max(bitsets.max_member(page, col("bits_before"))).alias(
                "greatest_before"
            ),
        )
        .filter(col("size") > 0)
    )
    return snapshot_stats.groupBy("conn_id").agg(
        count("*").alias("snapshots"),
        F.sum("repeated").alias("repeated"),
        F.sum(col("size") - col("repeated")).alias("fresh"),
        count_if(col("least") > try_add("greatest_before", lit(1))).alias("skips"),
    )


def _line_pages(lines: DataFrame, is_split: Column) -> DataFrame:
    """Return terminator lines, plus the numbers on other lines encoded as `page` and `bits`.

    Merging requires a shuffle, and a single-token line can only merge with its duplicates, which
    do not change the set. Such lines skip the merge unless their connection `is_split` and may
    have many duplicates. Merged lines are materialized because split connections are read twice.
    """
    value, n = col("value"), col("n")
    has_separator = value.isNotNull() & (value.contains(" ") | value.contains("\n"))
    group_keys = ["conn_id", "line_id", "ends", bitsets.page_index(n).alias("page")]
    merged = materialize(
        _parse_numbers_and_terminators(lines.filter(has_separator | is_split))
        .groupBy(*group_keys)
        .agg(bitsets.page_bits(n).alias("bits"))
    )
    unmerged = _parse_numbers_and_terminators(lines.filter(~has_separator)).withColumn(
        "bits", bitsets.bit_mask(n)
    )
    return unmerged.select(*group_keys, "bits").filter(~is_split).unionByName(merged)


def _parse_numbers_and_terminators(lines: DataFrame) -> DataFrame:
    # Filtering on the parsed `n` would evaluate the regex twice per token.
    is_end, token = col("ends"), col("token")
    tokens = _parse_tokens_with_terminators(lines).filter(
        is_end | is_signed_digits(token)
    )
    return tokens.withColumn("n", token.try_cast("bigint")).filter(
        is_end | col("n").isNotNull()
    )


def _parse_tokens_with_terminators(lines: DataFrame) -> DataFrame:
    return parse_tokens(lines.withColumn("ends", col("value").eqNullSafe("")))


def _reading_order(lines: DataFrame) -> ordered.Order:
    return ordered.sampled_order(lines, ["line_id"], key="conn_id")
