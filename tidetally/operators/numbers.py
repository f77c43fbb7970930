"""Integers in text lines: parsing, rejects and exact distinct sets.

Lines are read from the string column `value`. `parse_tokens`, `parse_numbers` and `rejects`
preserve the other columns and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from tidetally.functions import bitsets, clock
from tidetally.functions.text import is_signed_digits, to_integer, tokens
from tidetally.operators import ordered
from tidetally.storage.workspace import materialize

# Fast path: most lines are empty or a single integer too short to overflow, and need no splitting.
_CLEAN_LINE = r"\A(?:-?[0-9]{1,18})?\z"


def parse_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per `token`, with its `pos` in the line and its value `n` if it is an integer.

    A line without tokens keeps one row of nulls, so its feed or batch still appears in aggregates.
    """
    return (
        lines.select("*", posexplode_outer(tokens("value")).alias("pos", "token"))
        .withColumns(
            {"pos": col("pos").cast("bigint") + 1, "n": to_integer(col("token"))}
        )
        .drop("value")
    )


def line_totals() -> list[Column]:
    """Return aggregates that count `lines`, `numbers` and `rejects` in `parse_tokens` output."""
    return [
        count_if(coalesce("pos", lit(1)) == 1).alias("lines"),
        count("n").alias("numbers"),
        (count("token") - count("n")).alias("rejects"),
    ]


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Return one row per integer `n`, with its `pos` among all the tokens of its line."""
    return (
        parse_tokens(lines)
        .filter(is_signed_digits(col("token")))
        .withColumn("n", col("token").try_cast("bigint"))
        .filter(col("n").isNotNull())
        .drop("token")
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Return one row per `token` that is not a 64-bit integer, with its `pos` and `reason`."""
    return (
        parse_tokens(lines.filter(~col("value").rlike(_CLEAN_LINE)))
        .filter(is_reject())
        .withColumn("reason", reject_reason())
        .drop("n")
    )


def is_reject() -> Column:
    """Return whether a `parse_tokens` row has a token that is not a valid integer."""
    return col("token").isNotNull() & col("n").isNull()


def reject_reason() -> Column:
    """Return the reason a rejected `token` is not a valid 64-bit integer."""
    return when(is_signed_digits(col("token")), "out_of_range").otherwise("not_integer")


def summarise_lines(
    lines: DataFrame, place: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the bitsets, rejects and counts that the number jobs need in a single pass.

    Each group has one row of `page` and `bits` per bitset page, and one row per rejected `token`
    with its `pos` and the location columns named in `place`. Every row includes `line_totals`.
    """
    reject_cols = [
        when(is_reject(), col(name)).alias(name) for name in (*place, "pos", "token")
    ]
    grouped = parse_tokens(lines).groupBy(
        *keys, bitsets.page_index("n").alias("page"), *reject_cols
    )
    return grouped.agg(bitsets.page_bits(col("n")).alias("bits"), *line_totals())


def pack_bitsets(numbers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pack each group's integers `n` into bitset rows of `page` and `bits`.

    Nulls map to an empty page, so every group has at least one row.
    """
    pages = numbers.groupBy(*keys, bitsets.page_index("n").alias("page"))
    return pages.agg(bitsets.page_bits(col("n")).alias("bits"))


def build_number_sets(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse the integers in each group's lines and pack them into bitset pages."""
    return pack_bitsets(parse_tokens(lines), keys)


def distinct_counts(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the count, distinct count, min, max and duplicate ratio of each group's integers."""
    duplicate_count = col("numbers") - col("distinct_count")
    return (
        parse_tokens(lines)
        .groupBy(*keys, bitsets.page_index("n"))
        .agg(
            bitsets.page_bits(col("n")).alias("bits"),
            count("n").alias("numbers"),
            F.min("n").alias("min_n"),
            F.max("n").alias("max_n"),
        )
        .groupBy(*keys)
        .agg(
            coalesce(F.sum("numbers"), lit(0)).alias("numbers"),
            bitsets.cardinality("bits").alias("distinct_count"),
            F.min("min_n").alias("min_n"),
            F.max("max_n").alias("max_n"),
        )
        .withColumn("repeat_share", try_divide(duplicate_count, col("numbers")))
    )


def strict_distinct_counts(lines: DataFrame, key: str) -> DataFrame:
    """Return each group's distinct count, or its first invalid token by `line_id` if it has one."""
    failed = col("bad").isNotNull()
    return (
        parse_tokens(lines)
        .withColumn("bad", when(is_reject(), struct("line_id", "pos", "token")))
        .groupBy(key, bitsets.page_index("n"), "bad")
        .agg(bitsets.page_bits(col("n")).alias("bits"))
        .groupBy(key)
        .agg(F.min("bad").alias("bad"), bitsets.cardinality("bits").alias("size"))
        .select(
            key,
            failed.alias("failed"),
            col("bad.line_id").alias("bad_line_id"),
            col("bad.token").alias("bad_token"),
            when(~failed, col("size")).alias("distinct_count"),
        )
    )


def sliding_distinct_counts(
    lines: DataFrame, length_seconds: int, slide_seconds: int
) -> DataFrame:
    """Return the exact distinct count of each sliding window over `received_at` that has integers.

    Lines are pre-aggregated to one bitset per pane, so only its pages are replicated to the windows.
    """
    windows = clock.windows_covering_pane(
        col("pane"), clock.count_panes(length_seconds, slide_seconds)
    )
    lines_with_pane = lines.withColumn(
        "pane", clock.period_index("received_at", slide_seconds)
    )
    return (
        build_number_sets(lines_with_pane, ["pane"])
        .filter(col("bits") != 0)
        .withColumn("window", explode(windows))
        .groupBy("window", "page")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(clock.period_start(col("window"), slide_seconds).alias("window_start"))
        .agg(bitsets.cardinality("bits").alias("distinct_count"))
    )


def find_gaps(lines: DataFrame, key: str) -> DataFrame:
    """Return the ranges of missing integers between each group's minimum and maximum."""
    page_runs = _find_page_runs(lines, [key])
    order = ordered.sampled_order(page_runs, ["low"], key)
    gap_size = col("low").cast("decimal(20,0)") - col("below") - 1
    return (
        ordered.scan(page_runs, order, below=ordered.greatest_before(col("high")))
        .filter(col("below") + 1 < col("low"))
        .select(
            key,
            (col("below") + 1).alias("gap_start"),
            (col("low") - 1).alias("gap_end"),
            gap_size.cast("decimal(20,0)").alias("missing"),
        )
    )


def find_ranges(lines: DataFrame) -> DataFrame:
    """Return the distinct integers as ranked, maximal ranges of consecutive values."""
    page_runs = _find_page_runs(lines, [])
    runs = ordered.with_run_number(
        page_runs,
        ordered.sampled_order(page_runs, ["low"]),
        struct("low", "high"),
        breaks=lambda previous, current: previous["high"] + 1 < current["low"],
    )
    return (
        runs.groupBy(col("run_no").alias("rank"))
        .agg(F.min("low").alias("range_start"), F.max("high").alias("range_end"))
        .withColumn("size", col("range_end") - col("range_start") + 1)
    )


def rank_members(pages: DataFrame) -> DataFrame:
    """Return each integer `n` of a single bitset with its ascending, 1-based `rank`.

    Only pages are sorted; members are numbered within each page. Materialize or cache `pages` first.
    """
    member_count = bit_count("bits")
    order = ordered.sampled_order(pages, ["page"])
    members = posexplode(bitsets.members(col("page"), col("bits"))).alias("index", "n")
    return (
        ordered.scan(pages, order, through=ordered.running_sum(member_count))
        .select((col("through") - member_count).alias("before"), members)
        .select((col("before") + col("index") + 1).alias("rank"), "n")
    )


def _find_page_runs(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return runs of consecutive integers from `low` to `high`, split at page boundaries."""
    page_runs = bitsets.consecutive_runs(col("page"), col("bits"))
    return materialize(build_number_sets(lines, keys).select(*keys, inline(page_runs)))
