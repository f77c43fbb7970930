"""Time-windowed word rankings, which show recent trends that cumulative totals hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit

from tidetally.functions import clock
from tidetally.operators.ranking import TOP_SIZE, top_rows, top_words
from tidetally.operators.words import word_counts
from tidetally.storage.workspace import materialize


def period_word_counts(posts: DataFrame, seconds: int) -> DataFrame:
    """Count occurrences of each word per `period`, the tumbling window index of `received_at`."""
    return word_counts(
        posts, [clock.period_index("received_at", seconds).alias("period")]
    )


def sliding_top_words(
    posts: DataFrame, length_seconds: int, slide_seconds: int, size: int = TOP_SIZE
) -> DataFrame:
    """Return the exact top words for each sliding window over `received_at`.

    Words are counted once per pane. Only candidates for the top `size` are replicated to the
    overlapping windows, which keeps the long tail of the vocabulary out of that shuffle.
    """
    panes_per_window = clock.count_panes(length_seconds, slide_seconds)
    panes = materialize(period_word_counts(posts, slide_seconds))
    candidates = panes.join(
        _find_candidate_words(panes, panes_per_window, size), "word", "left_semi"
    )
    window_start = clock.period_start(col("window"), slide_seconds).alias(
        "window_start"
    )
    return top_words(
        _window_totals(candidates, panes_per_window), size, ["window"]
    ).select(window_start, "rank", "word", "cnt")


def trending_words(posts: DataFrame, seconds: int, size: int = TOP_SIZE) -> DataFrame:
    """Return each period's top words by smoothed count growth over the previous period."""
    prev_period = Window.partitionBy("word").orderBy("period").rangeBetween(-1, -1)
    trending = (
        period_word_counts(posts, seconds)
        .withColumn("prev_cnt", coalesce(F.sum("cnt").over(prev_period), lit(0)))
        .filter(col("cnt") > col("prev_cnt"))
        .select(
            clock.period_start(col("period"), seconds).alias("period_start"),
            "word",
            "cnt",
            "prev_cnt",
            ((col("cnt") + 1) / (col("prev_cnt") + 1)).alias("growth"),
        )
    )
    return top_rows(
        trending, [desc("growth"), desc("cnt"), "word"], size, ["period_start"]
    )


def _find_candidate_words(
    panes: DataFrame, panes_per_window: int, size: int
) -> DataFrame:
    """Return a superset of the words that rank in the top `size` of any window.

    The top words per pane give a lower bound on the count of a window's last-ranked word. To reach
    that bound, a word's count in at least one pane must be at least bound / non-empty pane count.
    """
    top_by_pane = materialize(top_words(panes, size, ["period"]))
    partial_counts = top_words(
        _window_totals(top_by_pane, panes_per_window), size, ["window"]
    )
    bounds = partial_counts.filter(col("rank") == size).select(
        "window", col("cnt").alias("bar")
    )
    nonempty_pane_count = count("*").over(Window.partitionBy("window"))
    thresholds = (
        _explode_windows(top_by_pane.filter(col("rank") == 1), panes_per_window)
        .join(bounds, "window", "left")
        .withColumn(
            "share", clock.ceil_div(coalesce("bar", lit(0)), nonempty_pane_count)
        )
        .groupBy("period")
        .agg(F.min("share").alias("share"))
    )
    candidates = panes.join(materialize(thresholds), "period").filter(
        col("cnt") >= col("share")
    )
    return materialize(candidates.select("word").distinct())


def _explode_windows(panes: DataFrame, panes_per_window: int) -> DataFrame:
    windows = clock.windows_covering_pane(col("period"), panes_per_window)
    return panes.withColumn("window", explode(windows))


def _window_totals(panes: DataFrame, panes_per_window: int) -> DataFrame:
    grouped = _explode_windows(panes, panes_per_window).groupBy("window", "word")
    return grouped.agg(F.sum("cnt").alias("cnt"))
