"""Reconstruct the per-batch output of the streaming jobs from stored rows.

The `batch_id` column represents arrival time. No operator here iterates over the batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode_outer,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tidetally.functions.clock import BATCH_MS, batch_index, floor_div
from tidetally.functions.text import is_word, pieces
from tidetally.operators import ordered
from tidetally.operators.numbers import line_totals, parse_tokens
from tidetally.operators.ranking import TOP_SIZE, top_words
from tidetally.operators.words import word_counts
from tidetally.storage.workspace import materialize, materialize_with_metrics

_LEADERBOARD_TYPE = "array<struct<rarity: bigint, word: string>>"
_STEPS_PER_BLOCK = 128


def with_batch_id(df: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Add a `batch_id` column derived from `received_at`."""
    return df.withColumn("batch_id", batch_index("received_at", batch_ms))


def compute_batch_stats(lines: DataFrame) -> DataFrame:
    """Count lines, feeds, numbers, rejects and preceding idle batches for each non-empty batch."""
    batch_stats = materialize(
        parse_tokens(lines)
        .groupBy("batch_id", "feed_id")
        .agg(*line_totals())
        .groupBy("batch_id")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("feeds"),
            F.sum("numbers").alias("numbers"),
            F.sum("rejects").alias("rejects"),
        )
    )
    prev_batch_id = ordered.greatest_before(col("batch_id"))
    return (
        ordered.scan(
            batch_stats, ordered.sequential_order("batch_id"), previous=prev_batch_id
        )
        .withColumn(
            "idle_before", coalesce(col("batch_id") - col("previous") - 1, lit(0))
        )
        .drop("previous")
    )


def running_distinct_counts(
    df: DataFrame, occurrences: DataFrame, value_col: str
) -> DataFrame:
    """Return `new_count` (first-seen values) and the running `distinct_count` per batch of `df`.

    `occurrences` holds the values extracted from `df`, each with its `batch_id`.
    """
    new_counts = (
        occurrences.groupBy(value_col)
        .agg(F.min("batch_id").alias("batch_id"))
        .unionByName(df.select("batch_id"), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(count(value_col).alias("new_count"))
    )
    cumulative = ordered.running_sum(col("new_count"))
    return ordered.scan(
        new_counts, ordered.sequential_order("batch_id"), distinct_count=cumulative
    )


def running_word_counts(posts: DataFrame) -> DataFrame:
    """Return each word's cumulative `cnt` after every batch in which it occurs.

    Each window partition has at most one row per batch, regardless of the word's frequency.
    """
    return _running_totals(word_counts(posts, ["batch_id"]))


def running_top_words(posts: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    """Return the top words by cumulative count after every batch that contains a post.

    Totals only increase, so a batch's top words come from the previous top words and the top words
    it updated. Each batch is reduced to a leaderboard of its updated words, and the leaderboards
    are merged cumulatively. This avoids ranking or enumerating the full vocabulary per batch.
    """
    word = col("word")
    # A post without words yields a null word, so its batch still gets a leaderboard. It ranks last.
    exploded = posts.select("batch_id", explode_outer(pieces("text")).alias("word"))
    occurrences = exploded.withColumn("word", when(is_word(word), word))
    counts = occurrences.groupBy("batch_id", "word").agg(count(word).alias("cnt"))
    top_updated = top_words(_running_totals(counts), size, ["batch_id"])
    entry = when(word.isNotNull(), struct((-col("cnt")).alias("rarity"), word))
    leaderboards, batch_range = materialize_with_metrics(
        top_updated.groupBy("batch_id").agg(collect_list(entry).alias("board")),
        first=F.min("batch_id"),
        last=F.max("batch_id"),
    )
    first_batch = batch_range["first"] or 0
    last_batch = batch_range["last"] or 0
    steps = leaderboards.select((col("batch_id") - first_batch).alias("step"), "board")
    return (
        _accumulate_leaderboards(steps, last_batch - first_batch, size)
        .select("step", posexplode("after").alias("place", "entry"))
        .select(
            (col("step") + first_batch).alias("batch_id"),
            (col("place").cast("bigint") + 1).alias("rank"),
            "entry.word",
            (-col("entry.rarity")).alias("cnt"),
        )
    )


def _running_totals(counts: DataFrame) -> DataFrame:
    cumulative_window = (
        Window.partitionBy("word")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("cnt", F.sum("cnt").over(cumulative_window))


def _accumulate_leaderboards(steps: DataFrame, last_step: int, size: int) -> DataFrame:
    """Return the cumulative leaderboard `before` and `after` each `step`, given its own `board`.

    This is a prefix scan over fixed-size blocks of steps. Each block's initial leaderboard is
    computed recursively by treating every block as a single step.
    """

    def merge(earlier: Column, later: Column) -> Column:
        unchanged = F.filter(
            earlier, lambda entry: ~array_contains(later["word"], entry["word"])
        )
        return F.slice(sort_array(concat(later, unchanged)), 1, size)

    def append_merged(acc: Column, leaderboard: Column) -> Column:
        return concat(acc, array(merge(element_at(acc, -1), leaderboard)))

    empty = array().cast(_LEADERBOARD_TYPE)
    blocks = steps.groupBy(floor_div(col("step"), _STEPS_PER_BLOCK).alias("block")).agg(
        sort_array(collect_list(struct("step", "board"))).alias("steps")
    )
    if last_step < _STEPS_PER_BLOCK:
        blocks = blocks.withColumn("before", empty)
    else:
        summaries = blocks.select(
            col("block").alias("step"),
            aggregate("steps.board", empty, merge).alias("board"),
        )
        prefixes = _accumulate_leaderboards(
            summaries, last_step // _STEPS_PER_BLOCK, size
        )
        blocks = blocks.join(
            prefixes.select(col("step").alias("block"), "before"), "block"
        )

    initial = array("before").cast(f"array<{_LEADERBOARD_TYPE}>")
    by_step = arrays_zip(
        col("steps.step").alias("step"),
        F.slice("trail", 1, F.size("steps")).alias("before"),
        F.slice("trail", 2, F.size("steps")).alias("after"),
    )
    accumulated = blocks.withColumn(
        "trail", aggregate("steps.board", initial, append_merged)
    )
    return accumulated.select(inline(by_step))
