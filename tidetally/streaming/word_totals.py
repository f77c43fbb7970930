"""Streaming jobs that persist cumulative counts for every word."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    sha2,
    unhex,
    zeroifnull,
)

from tidetally.functions import clock
from tidetally.functions.text import words
from tidetally.operators import reports
from tidetally.operators.ranking import TOP_SIZE, top_words
from tidetally.operators.words import explode_words, word_counts
from tidetally.registries import POST_VERSIONS_SCHEMA, apply_news, extract_post_versions
from tidetally.sources.streams import read_file_stream
from tidetally.storage import folders
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable, add_count
from tidetally.storage.workspace import cached
from tidetally.streaming.dedupe import drop_local_duplicates
from tidetally.streaming.job import StreamJob

_COUNTS_SCHEMA = "word string, cnt bigint"


class WordTotalsJob(StreamJob):
    """Upserts the word totals that changed in each batch.

    It writes totals rather than increments, so replaying a batch is idempotent.
    """

    @cached_property
    def totals(self) -> KeyedTable:
        """Output table of cumulative counts per word."""
        return self.output_table("totals", _COUNTS_SCHEMA, ["word"])

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        return {"changed": word_counts(posts)}

    def publish(self, batch_id: int, changed: DataFrame) -> None:
        self.totals.upsert(changed, batch_id)


class DistinctPostTotalsJob(WordTotalsJob):
    """Deduplicates posts by ID and text before counting, no matter how late duplicates arrive.

    The deduplication state stores a SHA-256 digest instead of the full text.
    """

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        texts = drop_local_duplicates(
            posts.filter(col("text").isNotNull()).select("post_id", "text")
        )
        hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
        return super().plan(hashed_texts.dropDuplicates(["post_id", "digest"]))


class BackfilledTotalsJob(WordTotalsJob):
    """Adds live word counts to the totals from an archive. Call `backfill` before the first run."""

    @cached_property
    def totals(self) -> KeyedTable:
        """Output table of archive, live and combined counts per word."""
        schema = "word string, archive_cnt bigint, live_cnt bigint, cnt bigint"
        return self.output_table("totals", schema, ["word"])

    def backfill(self, archive: DataFrame) -> BackfilledTotalsJob:
        """Write the word counts of archived posts as the initial state, unless it already exists."""
        if not folders.is_write_complete(self.spark, self._starting_totals):
            folders.overwrite_directory(word_counts(archive), self._starting_totals)
        return self

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        # Read archive counts as a second source so they enter state exactly once, even on restart.
        archive_counts = read_file_stream(
            self.spark, self._starting_totals, _COUNTS_SCHEMA
        )
        live_words = explode_words(posts).select("word", lit(1).alias("live_cnt"))
        count_columns = ("archive_cnt", "live_cnt")
        changed = (
            archive_counts.withColumnRenamed("cnt", "archive_cnt")
            .unionByName(live_words, allowMissingColumns=True)
            .groupBy("word")
            .agg(*(zeroifnull(F.sum(column)).alias(column) for column in count_columns))
            .withColumn("cnt", col("archive_cnt") + col("live_cnt"))
        )
        return {"changed": changed}

    @property
    def _starting_totals(self) -> str:
        return self.state_path("archive_totals")


@dataclass
class ActivePostTotalsJob(StreamJob):
    """Counts words in the active posts of a raw stream and reports the top `size` words.

    Updating or deleting a post retracts its previous counts, and words whose count reaches zero are
    removed from the table. Deletions are kept as tombstones, so arrival order does not matter.
    """

    size: int = TOP_SIZE
    output_mode = "append"

    @cached_property
    def totals(self) -> KeyedTable:
        """Output table of word counts across active posts."""
        return self.output_table("totals", _COUNTS_SCHEMA, ["word"])

    @cached_property
    def reports(self) -> BatchLog:
        """Output log of the word ranking after each batch."""
        return self.output_log("reports", f"rank bigint, {_COUNTS_SCHEMA}")

    @cached_property
    def _posts(self) -> KeyedTable:
        return self.state_table("posts", POST_VERSIONS_SCHEMA, ["post_id"])

    def plan(self, raw: DataFrame) -> dict[str, DataFrame]:
        return {"raw": raw}

    def publish(self, batch_id: int, raw: DataFrame) -> None:
        with ExitStack() as stack:
            versions = stack.enter_context(cached(extract_post_versions(raw)))
            posts = stack.enter_context(
                cached(self._posts.changes(versions, batch_id, apply_news))
            )
            self._posts.upsert(posts, batch_id)
            deltas = stack.enter_context(cached(_compute_word_count_deltas(posts)))
            changed = stack.enter_context(
                cached(self.totals.changes(deltas, batch_id, add_count))
            )
            self.totals.upsert(changed, batch_id, deleted=col("cnt") == 0)
            ranking = self.reports.write(self._leaders(changed, batch_id), batch_id)
        self.report(reports.format_ranking(ranking.collect(), self.size))

    def _leaders(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Compute the new ranking. Unchanged words can enter only if a top word's count decreased."""
        previous_top = self.reports.previous(batch_id).select("word", "cnt")
        decreased = changed.filter(col("cnt") < col("previous.cnt")).join(
            previous_top, "word", "semi"
        )
        if not decreased.isEmpty():
            return top_words(self.totals.read(), self.size)
        positive_counts = changed.filter(col("cnt") > 0).select("word", "cnt")
        candidates = (
            top_words(positive_counts, self.size).drop("rank").union(previous_top)
        )
        return top_words(
            candidates.groupBy("word").agg(F.max("cnt").alias("cnt")), self.size
        )


@dataclass
class WordSnapshotsJob(StreamJob):
    """Passes a full snapshot of the word totals to `sink(totals, batch_id)` after each batch.

    The default sink writes one directory per batch. If `period_seconds` is set, the ID is the period
    index of the latest post so far, which is useful for replays; otherwise IDs count up from 0.
    """

    sink: Callable[[DataFrame, int], object] | None = None
    period_seconds: int | None = None
    output_mode = "complete"
    rereads_batch = True

    @cached_property
    def snapshots(self) -> BatchLog:
        """Output log of the snapshots written by the default sink."""
        return self.output_log("snapshots", _COUNTS_SCHEMA)

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        # Keep posts without words under a null key, since they still advance the latest timestamp.
        by_word = posts.withColumn("word", explode_outer(words("text"))).groupBy("word")
        state = by_word.agg(
            count("*").alias("cnt"), F.max("received_at").alias("latest")
        )
        return {"state": state}

    def publish(self, batch_id: int, state: DataFrame) -> None:
        # This also evaluates the full batch, so state is committed even if the sink reads only part.
        period = state.agg(
            clock.period_index(F.max("latest"), self.period_seconds or 1)
        ).first()[0]
        snapshot_id = batch_id if self.period_seconds is None else period
        if snapshot_id is not None:
            totals = state.filter(col("word").isNotNull()).select("word", "cnt")
            (self.sink or self.snapshots.write)(totals, snapshot_id)


def _compute_word_count_deltas(changed_posts: DataFrame) -> DataFrame:
    """Return the nonzero change in `cnt` per word between the posts' previous and new text."""
    signed_texts = F.stack(lit(2), "previous.post.text", lit(-1), "post.text", lit(1))
    signed_words = explode_words(
        changed_posts.select(signed_texts.alias("text", "sign"))
    )
    return (
        signed_words.groupBy("word")
        .agg(F.sum("sign").alias("cnt"))
        .filter(col("cnt") != 0)
    )
