"""Recent word counts using sliding windows, idle timeouts and exponential decay.

All times come from the posts' timestamps, so a replay gives the same results as the live run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    unix_micros,
)

from tidetally.functions import clock
from tidetally.functions.text import is_word, pieces
from tidetally.operators.ranking import TOP_SIZE, top_words
from tidetally.operators.words import (
    POST_TOTAL_SENTINEL,
    explode_words,
    words_with_sentinel,
)
from tidetally.sources.tables import SCHEMAS
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable
from tidetally.storage.workspace import cached
from tidetally.streaming.job import StreamJob, WindowedJob

_TEN_MINUTES = 10 * clock.SECONDS_PER_MINUTE
_HALF_LIVES_PER_ERA = 256


@dataclass
class SlidingCountsJob(WindowedJob):
    """Counts words in sliding windows over `created_at`.

    Lateness is `received_at` minus `created_at`, so results do not depend on processing order.
    """

    length_seconds: int = _TEN_MINUTES
    slide_seconds: int = 5 * clock.SECONDS_PER_MINUTE
    max_delay_seconds: int = _TEN_MINUTES

    @cached_property
    def counts(self) -> KeyedTable:
        """The word counts per window."""
        schema = "window_start timestamp, word string, cnt bigint"
        return self.output_table("window_counts", schema, ["window_start", "word"])

    @cached_property
    def late_posts(self) -> BatchLog:
        """The posts that exceeded `max_delay_seconds` or have a null `created_at`."""
        return self.output_log("late_posts", SCHEMAS["posts"])

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        delay_micros = unix_micros("received_at") - unix_micros("created_at")
        is_on_time = (
            delay_micros <= self.max_delay_seconds * clock.MICROS_PER_SECOND
        ).eqNullSafe(True)
        windows = clock.windows_covering_pane(
            clock.period_index("created_at", self.slide_seconds),
            clock.count_panes(self.length_seconds, self.slide_seconds),
        )
        windowed_posts = (
            posts.filter(is_on_time)
            .select("created_at", pieces("text").alias("pieces"))
            .select("pieces", explode(windows).alias("window"))
            .withColumn(
                "window_start", clock.period_start(col("window"), self.slide_seconds)
            )
        )
        # Without coalesce, the optimiser would tokenize a second time to filter out empty arrays.
        window_counts = (
            self.closing(windowed_posts, "window_start", self.length_seconds)
            .select("window_start", explode(coalesce("pieces", array())).alias("word"))
            .filter(is_word(col("word")))
            .groupBy("window_start", "word")
            .agg(count("*").alias("cnt"))
        )
        return {"changed": window_counts, "late": posts.filter(~is_on_time)}

    def publish(self, batch_id: int, changed: DataFrame, late: DataFrame) -> None:
        self.counts.upsert(changed, batch_id)
        self.late_posts.write(late, batch_id)


@dataclass
class ExpiringCountsJob(StreamJob):
    """Maintains running counts only for words seen within the last `idle_seconds`.

    The current time is the maximum `received_at` so far, so a late batch cannot restore an expired
    word. State is a table in the checkpoint directory that each batch overwrites; it is bounded by
    the vocabulary of one idle timeout period.
    """

    idle_seconds: int = _TEN_MINUTES
    size: int = TOP_SIZE
    output_mode = "append"

    @cached_property
    def state(self) -> KeyedTable:
        """The words that have not expired."""
        schema = "word string, cnt bigint, first_seen timestamp, last_seen timestamp"
        return self.state_table("live_words", schema, ["word"])

    @cached_property
    def _present(self) -> BatchLog:
        return BatchLog(self.spark, self.state_path("present"), "micros bigint")

    @cached_property
    def reports(self) -> BatchLog:
        """The top unexpired words after each batch."""
        return self.output_log("reports", "rank bigint, word string, cnt bigint")

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        return {"posts": posts.select("received_at", "text")}

    def publish(self, batch_id: int, posts: DataFrame) -> None:
        idle_micros = self.idle_seconds * clock.MICROS_PER_SECOND
        arrival_times = posts.select(unix_micros("received_at").alias("micros"))
        now_micros = (
            arrival_times.union(self._present.previous(batch_id))
            .agg(F.max("micros"))
            .first()[0]
        )
        self._present.write_row(batch_id, micros=now_micros)
        sessions = self.state.read(before=batch_id)
        if now_micros is not None:
            sessions = _merge_spans(
                sessions.unionByName(self._spans(posts)), idle_micros
            )
            sessions = sessions.filter(
                unix_micros("last_seen") >= now_micros - idle_micros
            )
        self.state.replace(sessions, batch_id)
        self.reports.write(top_words(self.state.read(), self.size), batch_id)

    def _spans(self, posts: DataFrame) -> DataFrame:
        """Pre-aggregate by word and period; no gap within a period can exceed the idle timeout."""
        period = clock.period_index("received_at", self.idle_seconds).alias("period")
        return (
            explode_words(posts)
            .groupBy("word", period)
            .agg(
                count("*").alias("cnt"),
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
            )
            .drop("period")
        )


@dataclass
class DecayedScoresJob(StreamJob):
    """Scores words by exponentially decayed counts with a half-life of `half_life_seconds`.

    Uses forward decay: later occurrences get larger weights, so a score is an order-independent sum
    that need not be decayed in every batch. Weights are relative to the start of an era, a period
    short enough to prevent overflow, and are rescaled to the latest post's time on read.
    """

    half_life_seconds: int = _TEN_MINUTES
    size: int = TOP_SIZE
    rereads_batch = True

    @cached_property
    def weights(self) -> KeyedTable:
        """The total weight per word and era."""
        schema = "word string, era bigint, weight double, cnt bigint, latest timestamp"
        return self.output_table("weights", schema, ["word", "era"], bucket_by=["word"])

    @cached_property
    def reports(self) -> BatchLog:
        """The highest scores after each batch."""
        return self.output_log(
            "reports", "rank bigint, word string, score double, cnt bigint"
        )

    def scores(self) -> DataFrame:
        """Return each word's `score` and `cnt` as of the latest post."""
        return self._faded(self.weights.read())

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        posts_with_era = posts.withColumn(
            "era", clock.period_index("received_at", self._era_seconds)
        )
        weights = (
            posts_with_era.withColumn(
                "weight", self._growth_until(unix_micros("received_at"))
            )
            .withColumn("word", explode(words_with_sentinel("text")))
            .groupBy("word", "era")
            .agg(
                F.sum("weight").alias("weight"),
                count("*").alias("cnt"),
                F.max("received_at").alias("latest"),
            )
        )
        return {"changed": weights}

    def publish(self, batch_id: int, changed: DataFrame) -> None:
        self.weights.upsert(changed, batch_id)
        # All scores decay at the same rate, so only words in this batch can displace a top word.
        previous_top_words = self.reports.previous(batch_id).select("word")
        lookup_keys = (
            changed.select("word").union(previous_top_words).union(self._every_post())
        )
        with cached(self.weights.read(matching=lookup_keys)) as candidate_weights:
            top_scores = top_words(
                self._faded(candidate_weights), self.size, by="score"
            )
            ranking = sorted(self.reports.write(top_scores, batch_id).collect())
        self.report("\n".join(f"{row.word}\t{row.score:.3f}" for row in ranking))

    def _every_post(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(lit(POST_TOTAL_SENTINEL))

    def _faded(self, weights: DataFrame) -> DataFrame:
        post_totals = weights.filter(col("word") == POST_TOTAL_SENTINEL)
        now_micros = post_totals.agg(unix_micros(F.max("latest"))).scalar()
        score = F.sum(col("weight") / self._growth_until(now_micros))
        # Cap the score so floating-point error cannot push a new word's score above its count.
        by_word = weights.filter(col("word") != POST_TOTAL_SENTINEL).groupBy("word")
        return by_word.agg(
            least(score, F.sum("cnt")).alias("score"), F.sum("cnt").alias("cnt")
        )

    def _growth_until(self, timestamp_micros: Column) -> Column:
        """Return the forward-decay weight at the given time, relative to 1 at the start of `era`."""
        elapsed_micros = (
            timestamp_micros - col("era") * self._era_seconds * clock.MICROS_PER_SECOND
        )
        return F.pow(
            2.0, elapsed_micros / (self.half_life_seconds * clock.MICROS_PER_SECOND)
        )

    @property
    def _era_seconds(self) -> int:
        return self.half_life_seconds * _HALF_LIVES_PER_ERA


def _merge_spans(spans: DataFrame, idle_micros: int) -> DataFrame:
    """Merge each word's time spans into sessions, splitting on gaps longer than `idle_micros`."""
    word_window = Window.partitionBy("word").orderBy("first_seen", "last_seen")
    previous_last_seen = F.max("last_seen").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("first_seen") - unix_micros(previous_last_seen) > idle_micros
    )
    return (
        spans.withColumn("restarts", is_new_session)
        .withColumn("run", count_if("restarts").over(word_window))
        .groupBy("word", "run")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
