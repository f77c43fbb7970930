"""Registry of named streaming jobs that run on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidetally.sources.tables import read_table, stream_table
from tidetally.streaming.bursts import TrackBurstsJob
from tidetally.streaming.feed_health import (
    DeliveryMatchJob,
    RejectAlertsJob,
    SessionsJob,
)
from tidetally.streaming.folds import (
    FoldJob,
    build_feed_profile_fold,
    newest_values,
    word_streaks,
)
from tidetally.streaming.job import StreamJob, WindowedJob
from tidetally.streaming.landing import (
    LineArchiveJob,
    PayloadDecodeJob,
    TrackRoutingJob,
)
from tidetally.streaming.recent_words import (
    DecayedScoresJob,
    ExpiringCountsJob,
    SlidingCountsJob,
)
from tidetally.streaming.stories import StoriesJob
from tidetally.streaming.strict_runs import StrictRunsJob
from tidetally.streaming.top_words import FrequentWordsJob
from tidetally.streaming.word_totals import (
    DistinctPostTotalsJob,
    ActivePostTotalsJob,
    WordSnapshotsJob,
    WordTotalsJob,
)


@dataclass(frozen=True)
class JobSpec:
    """A job definition with its streaming source tables and static lookup tables."""

    purpose: str
    make: Callable[..., StreamJob]
    streams: tuple[str, ...] = ("posts",)
    fixed: tuple[tuple[str, str], ...] = ()

    @property
    def has_windows(self) -> bool:
        """Whether the job takes `close_after_seconds`."""
        return isinstance(self.make, type) and issubclass(self.make, WindowedJob)

    def build(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        checkpoint: str,
        **options: object,
    ) -> StreamJob:
        """Create the job, passing each static table in `fixed` as a keyword argument."""
        static_tables = {
            arg_name: read_table(spark, data_dir, table)
            for arg_name, table in self.fixed
        }
        return self.make(spark, output, checkpoint, **static_tables, **options)

    def sources(self, spark: SparkSession, data_dir: str) -> list[DataFrame]:
        """Return a streaming DataFrame for each source table."""
        return [stream_table(spark, data_dir, table) for table in self.streams]


_LINE_TABLES = ("feed_lines",)

JOBS = {
    "line-archive": JobSpec(
        "Store each line once, by hour.", LineArchiveJob, _LINE_TABLES
    ),
    "feed-sessions": JobSpec(
        "Split each feed's traffic at its stalls.", SessionsJob, _LINE_TABLES
    ),
    "feed-profiles": JobSpec(
        "Keep each feed's counts, sum and last number.",
        partial(FoldJob, fold=build_feed_profile_fold()),
        _LINE_TABLES,
    ),
    "newest-values": JobSpec(
        "Keep each feed's newest three values.",
        partial(FoldJob, fold=newest_values(3)),
        ("feed_values",),
    ),
    "strict-runs": JobSpec(
        "Count each connection up to a bad token.", StrictRunsJob, _LINE_TABLES
    ),
    "reject-alerts": JobSpec(
        "Alert on feeds and minutes with too many bad tokens.",
        RejectAlertsJob,
        _LINE_TABLES,
        fixed=(("feeds", "feeds"),),
    ),
    "delivery-match": JobSpec(
        "Alert on values that no line delivers within ten seconds.",
        DeliveryMatchJob,
        ("feed_values", "feed_lines"),
    ),
    "payload-decode": JobSpec(
        "Sort raw payloads into posts, notices and a quarantine.",
        PayloadDecodeJob,
        ("post_payloads",),
    ),
    "track-routing": JobSpec(
        "Deliver each post to every subscription that wants it.",
        TrackRoutingJob,
        fixed=(("tracks", "keyword_tracks"),),
    ),
    "track-bursts": JobSpec(
        "Alert when a subscription's traffic jumps above its recent rate.",
        TrackBurstsJob,
        fixed=(("tracks", "keyword_tracks"),),
    ),
    "standing-totals": JobSpec(
        "Count words, and take back those of deleted and replaced posts.",
        ActivePostTotalsJob,
        ("post_payloads",),
    ),
    "word-streaks": JobSpec(
        "Follow each word's streaks of consecutive minutes.",
        lambda *args: FoldJob(*args, fold=word_streaks()),
    ),
    "word-totals": JobSpec("Keep a table of all word totals.", WordTotalsJob),
    "distinct-post-totals": JobSpec(
        "The same, without redeliveries.", DistinctPostTotalsJob
    ),
    "word-snapshots": JobSpec(
        "Store all word totals after every batch.", WordSnapshotsJob
    ),
    "sliding-counts": JobSpec(
        "Count words in windows of writing time.", SlidingCountsJob
    ),
    "expiring-counts": JobSpec(
        "Count words and forget the idle ones.", ExpiringCountsJob
    ),
    "decayed-scores": JobSpec("Score words by fading occurrences.", DecayedScoresJob),
    "heavy-words": JobSpec("List frequent words from bounded state.", FrequentWordsJob),
    "stories": JobSpec("Group posts into running stories.", StoriesJob),
}
