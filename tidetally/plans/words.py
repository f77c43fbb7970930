"""Word count and ranking queries over posts and documents."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidetally.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE, period_start
from tidetally.operators import history, ranking, reports, trends, word_profiles
from tidetally.operators.words import posexplode_words, word_counts
from tidetally.sources.replay import replay_hourly, replay_in_halves
from tidetally.sources.tables import read_table, stream_table
from tidetally.storage.workspace import materialize
from tidetally.streaming.folds import FoldJob, word_streaks
from tidetally.streaming.recent_words import (
    DecayedScoresJob,
    ExpiringCountsJob,
    SlidingCountsJob,
)
from tidetally.streaming.top_words import TopWordsJob
from tidetally.streaming.word_totals import (
    BackfilledTotalsJob,
    DistinctPostTotalsJob,
    WordSnapshotsJob,
    WordTotalsJob,
)

ARCHIVE_END = datetime(2024, 3, 1, tzinfo=timezone.utc)


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each post into one row per word, with its position in the text.

    `pos` is 1-based. Redelivered posts are not deduplicated.
    """
    return posexplode_words(
        read_table(spark, data_dir, "posts").select("post_id", "text")
    )


def document_word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words in the documents by frequency.

    Every word is included and gets a unique `rank`.
    """
    return ranking.rank_vocabulary(
        word_counts(read_table(spark, data_dir, "documents"))
    )


def top_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the documents' top five words in the word count job's console format.

    The result has one row per `line`, numbered by `line_no`.
    """
    top_words = ranking.top_words(word_counts(read_table(spark, data_dir, "documents")))
    report = materialize(reports.build_word_report(top_words, ranking.TOP_SIZE))
    print(reports.format_report(report))
    return report


def batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per one-second batch, by arrival time.

    Counts are not cumulative. Redelivered posts are not deduplicated.
    """
    return word_counts(
        history.with_batch_id(read_table(spark, data_dir, "posts")), ["batch_id"]
    )


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running total after every one-second batch that contains it.

    This is the changelog of the word count job's state. Totals never expire.
    """
    return history.running_word_counts(
        history.with_batch_id(read_table(spark, data_dir, "posts"))
    )


def running_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words that the word count job reports after each one-second batch.

    Counts are cumulative, so a top word stays ranked in batches that do not contain it.
    """
    return history.running_top_words(
        history.with_batch_id(read_table(spark, data_dir, "posts"))
    )


def sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per ten-minute window, sliding every minute.

    Windows are keyed by `window_start`. Partial windows at either end of the data are included.
    """
    return trends.sliding_top_words(
        read_table(spark, data_dir, "posts"),
        10 * SECONDS_PER_MINUTE,
        SECONDS_PER_MINUTE,
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-growing words in each ten-minute period.

    `growth` is (`cnt` + 1) / (`prev_cnt` + 1), which keeps it finite for new words.
    """
    return trends.trending_words(
        read_table(spark, data_dir, "posts"), 10 * SECONDS_PER_MINUTE
    )


def language_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per language, with their share of its total word count.

    Posts with a null language are grouped under `und`.
    """
    return word_profiles.top_words_by_language(read_table(spark, data_dir, "posts"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams, scored by strength of association.

    Only bigrams that occur at least five times are included. `lift` is the observed count divided
    by the count expected if the two words were independent.
    """
    return word_profiles.frequent_phrases(
        read_table(spark, data_dir, "posts"), min_count=5
    )


def flooded_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose occurrences mostly come from one author, who may be gaming the ranking.

    A word must occur at least twenty times. Posts with a null author count toward the total only.
    """
    return word_profiles.flooded_words(
        read_table(spark, data_dir, "posts"), min_count=20
    )


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count job's final report: the top five words across all posts.

    Counts are of occurrences rather than posts. Redelivered posts are not deduplicated.
    """
    posts = stream_table(spark, data_dir, "posts")
    return TopWordsJob.in_workspace(spark).catch_up(posts).reports.latest()


def stream_word_totals_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored word totals after two runs that share a checkpoint.

    The job restarts after the first half of the posts. The result matches an uninterrupted run.
    """
    job = WordTotalsJob.in_workspace(spark)
    for posts in replay_in_halves(_read_timestamped_texts(spark, data_dir)):
        job.catch_up(posts)
    return job.totals.read()


def stream_dedup_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals after deduplicating redelivered posts.

    The deduplication key is `post_id` together with the post's text.
    """
    posts = stream_table(spark, data_dir, "posts")
    return DistinctPostTotalsJob.in_workspace(spark).catch_up(posts).totals.read()


def backfill_then_stream_words(
    spark: SparkSession, data_dir: str, archive_end: datetime = ARCHIVE_END
) -> DataFrame:
    """Backfill word totals from the archive, then update them from the stream.

    Posts received before `archive_end` count toward `archive_cnt`, the rest toward `live_cnt`.
    """
    is_archived = col("received_at") < lit(archive_end)
    job = BackfilledTotalsJob.in_workspace(spark)
    job.backfill(read_table(spark, data_dir, "posts").filter(is_archived))
    return job.catch_up(
        stream_table(spark, data_dir, "posts").filter(~is_archived)
    ).totals.read()


def word_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word totals as of the end of each hour, from per-batch state snapshots.

    `batch_id` is the number of hours since the epoch.
    """
    job = WordSnapshotsJob.in_workspace(spark, period_seconds=SECONDS_PER_HOUR)
    job.play(replay_hourly(_read_timestamped_texts(spark, data_dir)))
    return job.snapshots.read().select("batch_id", "word", "cnt")


def stream_sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ten-minute event-time windows, sliding every five minutes.

    A post is late if it arrives over ten minutes after its creation time, or that time is null.
    Late posts are excluded from the counts and written to a separate table.
    """
    posts = stream_table(spark, data_dir, "posts")
    return SlidingCountsJob.in_workspace(spark).catch_up(posts).counts.read()


def stream_expiring_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals, expiring each word's state after ten minutes of inactivity.

    An expired word restarts from zero; `first_seen` and `last_seen` cover only its current count.
    """
    job = ExpiringCountsJob.in_workspace(spark)
    job.play(replay_hourly(_read_timestamped_texts(spark, data_dir)))
    return job.state.read()


def stream_decayed_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score word popularity using exponential decay with a ten-minute half-life.

    `score` is as of the latest post, and `cnt` is the unweighted count.
    """
    posts = stream_table(spark, data_dir, "posts")
    return DecayedScoresJob.in_workspace(spark).catch_up(posts).scores()


def stream_word_streak_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each word's streaks of consecutive minutes, to tell sustained use from spikes.

    `peak_cnt` is the highest per-minute count. Ties for the longest streak go to the earliest.
    """
    job = FoldJob.in_workspace(spark, fold=word_streaks())
    job.play(replay_in_halves(_read_timestamped_texts(spark, data_dir)))
    longest_start = period_start(col("longest_start"), SECONDS_PER_MINUTE).alias(
        "longest_start"
    )
    return job.state.read().select(
        "word", "cnt", "peak_cnt", "streaks", "longest_streak", longest_start
    )


def _read_timestamped_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts").select("received_at", "text")
