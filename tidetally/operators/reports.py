"""Console reports for the number job and the word job."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from tidetally.functions import bitsets

# Consumers of the console output match these strings exactly, including whitespace.
REPORT_PREFIX = "############## "
NO_NUMBERS_MESSAGE = REPORT_PREFIX + "Empty RDD"
DISTINCT_COUNT_PREFIX = REPORT_PREFIX + "Distinct numbers up to date: "
SORTED_SET_PREFIX = REPORT_PREFIX + "Numbers up to date: "
NO_WORDS_MESSAGE = REPORT_PREFIX + " Empty RDD"
TOP_WORDS_HEADING = REPORT_PREFIX + "Top {size} words"
# Each part of a formatted set covers 2^10 pages: 65,536 integers and at most 1.5 MB of text.
_PART_PAGES_SHIFT = 10


def format_count(distinct_count: int) -> str:
    """Format a Python integer the same way as `count_line`."""
    return (
        f"{DISTINCT_COUNT_PREFIX}{distinct_count}"
        if distinct_count
        else NO_NUMBERS_MESSAGE
    )


def count_line(distinct_count: Column) -> Column:
    """Return the report line for a distinct count, or `NO_NUMBERS_MESSAGE` if there are none."""
    line = concat(lit(DISTINCT_COUNT_PREFIX), distinct_count.cast("string"))
    return when(distinct_count > 0, line).otherwise(NO_NUMBERS_MESSAGE)


def format_set_parts(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Format each bitset as bounded-length parts with `part_no`, `size` and the `listed` integers.

    Part p lists integers from 65,536 * p in ascending order. The empty page yields a part of size 0.
    """
    text = array_join(
        bitsets.members(col("page"), col("bits")).cast("array<string>"), ", "
    )
    part_no = shiftright("page", _PART_PAGES_SHIFT).alias("part_no")
    size = bitsets.cardinality("bits").alias("size")
    return pages.groupBy(*keys, part_no).agg(
        size, _concat_ordered("page", text).alias("listed")
    )


def build_number_reports(pages: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Format each bitset as a `count_line` and a `set_line` listing its members in ascending order.

    Only the output of `format_set_parts` is collected. Each set still becomes a single string, so
    publish the parts directly for sets that exceed the 2 GB string limit.
    """
    size = F.sum("size")
    set_line = concat(
        lit(SORTED_SET_PREFIX + "["),
        _concat_ordered("part_no", col("listed")),
        lit("]"),
    )
    lines = count_line(size).alias("count_line"), when(size > 0, set_line).alias(
        "set_line"
    )
    return format_set_parts(pages, keys).groupBy(*keys).agg(*lines)


def build_word_report(ranked_words: DataFrame, size: int) -> DataFrame:
    """Format a ranking of at most `size` words as numbered lines: heading, words and footer."""
    entry = struct(
        "rank", concat_ws("\t", "word", col("cnt").cast("string")).alias("line")
    )
    heading = lit(TOP_WORDS_HEADING.format(size=size))
    full_report = concat(array(heading), col("entries.line"), array(lit(REPORT_PREFIX)))
    lines = when(F.size("entries") > 0, full_report).otherwise(
        array(lit(NO_WORDS_MESSAGE))
    )
    return (
        ranked_words.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode(lines).alias("place", "line"))
        .select((col("place").cast("bigint") + 1).alias("line_no"), "line")
    )


def format_ranking(ranked_words: Iterable[tuple[int, str, int]], size: int) -> str:
    """Format (rank, word, count) tuples as a printable string matching `build_word_report`."""
    lines = [f"{word}\t{cnt}" for _, word, cnt in sorted(ranked_words)]
    return (
        "\n".join([TOP_WORDS_HEADING.format(size=size), *lines, REPORT_PREFIX])
        if lines
        else NO_WORDS_MESSAGE
    )


def parse_report(text: str) -> list[tuple[int, str | None, int]]:
    """Parse a printed report into (rank, word, count) tuples. Count-only reports have no word."""
    if text in (NO_NUMBERS_MESSAGE, NO_WORDS_MESSAGE):
        return [(1, None, 0)]
    if text.startswith(DISTINCT_COUNT_PREFIX):
        return [(1, None, int(text.removeprefix(DISTINCT_COUNT_PREFIX)))]
    entries = (line.rpartition("\t") for line in text.split("\n")[1:-1])
    return [(rank, word, int(cnt)) for rank, (word, _, cnt) in enumerate(entries, 1)]


def format_report(report: DataFrame) -> str:
    """Collect the small output of `build_word_report` into a printable string, in line order."""
    return "\n".join(
        line for _, line in sorted(report.select("line_no", "line").collect())
    )


def _concat_ordered(order_col: str, text: Column) -> Column:
    """Aggregate `text` into a comma-separated string sorted by `order_col`, skipping null keys."""
    entry = when(col(order_col).isNotNull(), struct(order_col, text.alias("listed")))
    return array_join(sort_array(collect_list(entry))["listed"], ", ")
