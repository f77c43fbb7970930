"""Tests for per-batch output and stop/resume behaviour of streaming jobs, using synthetic data."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat_ws, unix_seconds, when

from tests.awkward_tables import at
from tests.comparing import assert_matches_sql
from tests.frames import make_df, rows
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.plans import numbers, numbers_sql
from tidetally.session import configured
from tidetally.sources.replay import replay_hourly
from tidetally.sources.streams import generate_counter_stream
from tidetally.storage.workspace import materialize
from tidetally.streaming.bursts import TrackBurstsJob
from tidetally.streaming.dedupe import drop_local_duplicates
from tidetally.streaming.feed_health import (
    DeliveryMatchJob,
    RejectAlertsJob,
    SessionsJob,
)
from tidetally.streaming.folds import (
    Fold,
    FoldJob,
    newest_values,
    fold_from_function,
    word_streaks,
)
from tidetally.streaming.job import FolderMismatchError
from tidetally.streaming.landing import PayloadDecodeJob, TrackRoutingJob
from tidetally.streaming.numbers import (
    DistinctCountJob,
    NewNumbersJob,
    SortedNumbersJob,
)
from tidetally.streaming.recent_words import (
    DecayedScoresJob,
    ExpiringCountsJob,
    SlidingCountsJob,
)
from tidetally.streaming.strict_runs import StrictRunsJob
from tidetally.streaming.top_words import PayloadTopWordsJob, TopWordsJob
from tidetally.streaming.word_totals import (
    BackfilledTotalsJob,
    ActivePostTotalsJob,
    WordSnapshotsJob,
)

EMPTY_RDD_MESSAGE = "############## Empty RDD"
DISTINCT_COUNT_PREFIX = "############## Distinct numbers up to date: "
SET = "############## Numbers up to date: "


def post(text, second=0, **columns):
    return dict(post_id=second, received_at=at(second), text=text) | columns


def line(line_id, second, value):
    return dict(
        line_id=line_id, feed_id=1, conn_id=1, received_at=at(second), value=value
    )


def test_sorted_numbers_job_reports_each_batch_and_resumes(spark, inbox, job_folders):
    printed = []
    lines = inbox.add_text("abc\n\n", "0\r\n0\r1\n2\n\n", "\n", "+2 002 -1 10 1.5")
    SortedNumbersJob(spark, *job_folders, printed.append).catch_up(lines)
    job = SortedNumbersJob(spark, *job_folders, printed.append).catch_up(
        inbox.add_text("10 11\n")
    )

    sizes = [3, 3, 5, 5, 6]
    expected = [
        [f"{DISTINCT_COUNT_PREFIX}{size}", f"{SET}{size} in {job.pages.path}"]
        for size in sizes
    ]
    assert printed == [EMPTY_RDD_MESSAGE] * 2 + sum(expected, [])
    assert rows(job.sorted_set(before=3)) == list(enumerate([0, 1, 2], 1))
    assert rows(job.sorted_set()) == list(enumerate([-1, 0, 1, 2, 10, 11], 1))
    assert sorted(int(commit[:12]) for commit in os.listdir(job.pages.path)) == [
        1,
        3,
        4,
    ]
    assert rows(job.rejects.read().select("batch_id", "token")) == [
        (0, "abc"),
        (3, "1.5"),
    ]
    assert rows(job.totals()) == [(10, 10, 2, 6)]


def test_sorted_numbers_job_reads_input_once_and_keeps_report_format_for_large_sets(
    spark, inbox, job_folders
):
    printed = []
    job = SortedNumbersJob(spark, *job_folders, printed.append)
    query = job.start(
        inbox.add_text("x\n" * 5000 + "\n".join(map(str, range(20_000)))), batch_ms=1
    )
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 25_000
    assert printed == [
        EMPTY_RDD_MESSAGE,
        f"{DISTINCT_COUNT_PREFIX}20000",
        f"{SET}20000 in {job.pages.path}",
    ]
    assert job.rejects.read().count() == 5000


def test_strict_run_discards_invalid_interval_spanning_batches(
    spark, inbox, job_folders
):
    batches = [
        [line(1, 0, "1 2"), line(2, 1.1, "2 3"), line(9, 1, "7") | {"conn_id": 2}],
        [line(3, 1.2, "4")],
        [line(5, 1.3, "5 x y"), line(4, 1.4, "z"), line(10, 2, "8") | {"conn_id": 2}],
        [line(6, 3, "6")],
    ]
    job = StrictRunsJob(spark, *job_folders).catch_up(
        inbox.add_rows("feed_lines", *batches)
    )
    outcomes = [(1, True, 1, 5, "x", 2), (2, False, None, None, None, 2)]
    assert rows(job.outcomes()) == rows(job.reports.read_batch(2)) == outcomes
    assert rows(job.reports.read_batch(3)) == []


def test_number_is_appended_in_its_first_seen_batch(spark, inbox, job_folders):
    job = NewNumbersJob(spark, *job_folders).catch_up(
        inbox.add_text("0 2", "+2 -1 1", "1")
    )
    assert rows(job.numbers.read()) == [(-1, 1), (0, 0), (1, 1), (2, 0)]


def test_first_seen_numbers_persist_across_restarts(spark, awkward_dir):
    result = numbers.stream_distinct_resume(spark, awkward_dir)
    assert rows(result.select("batch_id").distinct()) == [(0,), (1,)]
    expected_sql = f"SELECT n FROM ({numbers_sql.STREAM_SORTED_NUMBERS})"
    assert_matches_sql(result.select("n"), awkward_dir, expected_sql)


def test_new_checkpoint_starts_empty_and_rejects_mismatched_output(
    spark, inbox, job_folders
):
    output, checkpoint = job_folders
    lines = inbox.add_text("1 2")
    NewNumbersJob(spark, output, checkpoint).catch_up(lines)
    new_job = NewNumbersJob(spark, output + "2", checkpoint + "2").catch_up(lines)
    assert rows(new_job.numbers.read()) == [(1, 0), (2, 0)]
    for suffixes in [("", "2"), ("", "3"), ("3", "")]:
        with pytest.raises(FolderMismatchError):
            NewNumbersJob(
                spark, output + suffixes[0], checkpoint + suffixes[1]
            ).catch_up(lines)


def test_strict_job_fails_before_reporting_invalid_batch(spark, inbox, job_folders):
    printed = []
    job = DistinctCountJob(spark, *job_folders, printed.append, strict=True)
    with pytest.raises(StreamingQueryException, match="'1e3'"):
        job.catch_up(inbox.add_text("1 2", "3 1e3"))
    assert printed == [EMPTY_RDD_MESSAGE, DISTINCT_COUNT_PREFIX + "2"]


def test_follow_restarts_job_after_failure(spark, inbox, job_folders):
    printed = []

    def failing_console(text):
        printed.append(text)
        if len(printed) % 2 == 0:
            raise OSError("console failure made up for the test")

    job = DistinctCountJob(spark, *job_folders, failing_console)
    with pytest.raises(StreamingQueryException):
        job.follow(inbox.add_text("1 2"), batch_ms=10, restarts=1, pause_seconds=0)
    assert printed == [EMPTY_RDD_MESSAGE] + [DISTINCT_COUNT_PREFIX + "2"] * 3


def test_job_restores_session_config_and_stops_its_queries(spark, inbox, job_folders):
    original_conf = spark.conf.getAll
    DistinctCountJob(spark, *job_folders).catch_up(inbox.add_text("1"))
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])


def test_top_word_stays_ranked_when_absent_from_later_batches(
    spark, inbox, job_folders
):
    printed = []
    texts = ["red red", "go red red red", "GO blue blue \t", "skipped", "go blue blue"]
    posts = inbox.add_rows("posts", *([post(text)] for text in texts))
    TopWordsJob(spark, *job_folders, printed.append, keywords=["go"], size=2).catch_up(
        posts
    )
    rankings = [
        "red\t3\ngo\t1",
        "red\t3\nblue\t2",
        "red\t3\nblue\t2",
        "blue\t4\nred\t3",
    ]
    assert printed == ["##############  Empty RDD"] * 2 + [
        f"############## Top 2 words\n{ranking}\n############## "
        for ranking in rankings
    ]


@pytest.mark.parametrize("job_type", [PayloadTopWordsJob, PayloadDecodeJob])
def test_malformed_payloads_are_quarantined_with_raw_text(
    spark, inbox, job_folders, job_type
):
    lines = ['{"id":1,"text":"a"}', "", '{"id":2,"te']
    payloads = [
        dict(payload_id=i, received_at=at(0), payload=text)
        for i, text in enumerate(lines)
    ]
    job = job_type(spark, *job_folders).catch_up(
        inbox.add_rows("post_payloads", payloads)
    )
    assert rows(job.quarantine.read().select("payload_id", "payload")) == [
        (2, lines[2])
    ]


def test_custom_sink_receives_full_state_across_restarts(spark, inbox, job_folders):
    snapshots = {}
    for text in ("a b", "b"):
        job = WordSnapshotsJob(
            spark, *job_folders, sink=lambda df, n: snapshots.update({n: rows(df)})
        )
        job.catch_up(inbox.add_rows("posts", [post(text)]))
    assert snapshots == {0: [("a", 1), ("b", 1)], 1: [("a", 1), ("b", 2)]}


def test_replay_runs_single_query_with_one_batch_per_hour(spark, job_folders):
    printed = []
    posts = [(at(hour * 3600), "a") for hour in (9, 0, 0, 2)]
    replay = replay_hourly(make_df(spark, "received_at timestamp, text string", posts))
    TopWordsJob(spark, *job_folders, printed.append).play(replay)
    assert [text.splitlines()[1:2] for text in printed] == [
        [],
        ["a\t2"],
        ["a\t3"],
        ["a\t4"],
    ]


def test_word_counts_are_retracted_for_deleted_and_replaced_posts(
    spark, inbox, job_folders
):
    batches = [
        ['{"id":1,"text":"a a a"}', '{"id":2,"text":"b b"}', '{"delete":{"id":4}}'],
        ['{"id":3,"text":"c"}', '{"id":4,"text":"d d d d"}', '{"delete":{"id":1}}'],
        ['{"id":3,"text":"e e e"}'],
    ]
    payload_batches = (
        [
            dict(payload_id=batch_id, received_at=at(batch_id), payload=payload)
            for payload in batch
        ]
        for batch_id, batch in enumerate(batches)
    )
    job = ActivePostTotalsJob(spark, *job_folders, size=1)
    job.catch_up(inbox.add_rows("post_payloads", *payload_batches))
    assert rows(job.reports.read().select("batch_id", "word")) == [
        (0, "a"),
        (1, "b"),
        (2, "e"),
    ]
    assert rows(job.totals.read()) == [("b", 2), ("e", 3)]


def test_late_posts_create_extend_and_retract_bursts(spark, inbox, job_folders):
    def make_posts(minute, count, text="go"):
        return [post(text, 60 * minute, post_id=post_id) for post_id in range(count)]

    batches = [
        make_posts(10, 6) * 2,
        make_posts(0, 1, "other"),
        make_posts(11, 9),
        make_posts(5, 20),
    ]
    tracks = make_df(spark, "track_id bigint, keywords string", [(1, "go")])
    job = TrackBurstsJob(spark, *job_folders, tracks=tracks)
    job.catch_up(inbox.add_rows("posts", *batches))
    minutes = [unix_seconds(name) / 60 for name in ("first_minute", "last_minute")]
    alerts = (job.bursts.read(before=batch_id) for batch_id in (1, 2, 3, 4))
    assert [
        rows(bursts.select(*minutes, "volume", "peak_volume")) for bursts in alerts
    ] == [
        [],
        [(10, 10, 6, 6)],
        [(10, 11, 15, 9)],
        [(11, 11, 9, 9)],
    ]


def test_archive_backfill_is_idempotent(spark, inbox, job_folders):
    archive = make_df(spark, "text string", [("old both both",)])
    for text in ("both new", "new"):
        job = BackfilledTotalsJob(spark, *job_folders).backfill(archive)
        job.catch_up(inbox.add_rows("posts", [post(text)]))
    assert rows(job.totals.read()) == [
        ("both", 2, 1, 3),
        ("new", 0, 2, 2),
        ("old", 1, 0, 1),
    ]


def test_late_posts_are_written_to_separate_table(spark, inbox, job_folders):
    posts = [
        post("a", 600, created_at=at(0)),
        post("b", 601, created_at=at(0)),
        post("c"),
    ]
    job = SlidingCountsJob(spark, *job_folders).catch_up(inbox.add_rows("posts", posts))
    assert rows(job.late_posts.read().select("text")) == [("b",), ("c",)]
    assert rows(job.counts.read().select("word", "cnt")) == [("a", 1), ("a", 1)]


def test_idle_words_are_evicted_from_state(spark, inbox, job_folders):
    batches = [[post("kept gone")], [], [post("kept", 600)], [post(None, 601)]]
    batches.append([post("late")])
    job = ExpiringCountsJob(spark, *job_folders).catch_up(
        inbox.add_rows("posts", *batches)
    )
    assert rows(job.state.read(before=3).select("word", "cnt")) == [
        ("gone", 1),
        ("kept", 2),
    ]
    assert rows(job.state.read().select("word", "cnt")) == [("kept", 2)]


def test_scores_decay_in_each_report_and_across_multi_year_gaps(
    spark, inbox, job_folders
):
    batches = [
        [post("a a a a b")],
        [post("c c c", 600)],
        [post("", 1200)],
        [post("b", 10**9)],
    ]
    job = DecayedScoresJob(spark, *job_folders, size=2).catch_up(
        inbox.add_rows("posts", *batches)
    )
    reports = [
        rows(job.reports.read_batch(n).select("rank", "word", "score"))
        for n in range(4)
    ]
    assert reports == [
        [(1, "a", 4.0), (2, "b", 1.0)],
        [(1, "c", 3.0), (2, "a", 2.0)],
        [(1, "c", 1.5), (2, "a", 1.0)],
        [(1, "b", 1.0), (2, "a", 0.0)],
    ]


def test_late_line_merges_two_sessions(spark, inbox, job_folders):
    lines = inbox.add_rows(
        "feed_lines", [line(1, 0, ""), line(2, 20, "")], [line(3, 10, None)]
    )
    sessions = SessionsJob(spark, *job_folders).catch_up(lines).sessions
    assert rows(sessions.read(before=1).select("lines")) == [(1,), (1,)]
    assert rows(sessions.read().select("lines")) == [(3,)]


def test_batch_writes_only_updated_sessions(spark, inbox, job_folders):
    first_batch = [line(n, 100 * n, "") | {"feed_id": n % 2} for n in range(50)]
    job = SessionsJob(spark, *job_folders)
    job.catch_up(inbox.add_rows("feed_lines", first_batch, [line(50, 105, "")]))
    last_commit = f"{job.sessions.path}/{max(os.listdir(job.sessions.path))}"
    assert rows(spark.read.parquet(last_commit).select("feed_id", "lines")) == [(1, 2)]
    assert job.sessions.read().count() == 50


def test_late_line_retracts_alert(spark, inbox, job_folders):
    lines = inbox.add_rows(
        "feed_lines", [line(1, 0, "x" + " 1" * 18)], [line(2, 59, "1")]
    )
    feeds = make_df(spark, "feed_id bigint, endpoint string", [])
    alerts = RejectAlertsJob(spark, *job_folders, feeds=feeds).catch_up(lines).alerts
    assert rows(alerts.read(before=1).select("endpoint", "tokens", "rejects")) == [
        (None, 19, 1)
    ]
    assert rows(alerts.read()) == []


def test_session_is_written_once_and_only_after_closing(spark, inbox, job_folders):
    batches = [
        [line(1, 100, ""), line(2, 120, "")],
        [line(3, 110, "")],
        [line(4, 900, "")],
    ]
    job = SessionsJob(spark, *job_folders, close_after_seconds=60)
    job.catch_up(inbox.add_rows("feed_lines", *batches))
    assert rows(job.sessions.read().select("lines")) == [(3,)]


def count_state_rows(job):
    return job.spark.read.format("statestore").load(f"{job.checkpoint}/query").count()


def test_closed_window_is_evicted_from_state_and_keeps_its_alert(
    spark, inbox, job_folders
):
    feeds = make_df(spark, "feed_id bigint, endpoint string", [])
    job = RejectAlertsJob(spark, *job_folders, feeds=feeds, close_after_seconds=60)
    job.catch_up(
        inbox.add_rows("feed_lines", [line(n, n, "x") for n in (60, 840, 900)])
    )
    assert (job.alerts.read().count(), count_state_rows(job)) == (3, 2)


def test_closed_window_is_evicted_from_state_and_keeps_its_counts(
    spark, inbox, job_folders
):
    posts = [post("a", second, created_at=at(second)) for second in (1000, 9000)]
    job = SlidingCountsJob(spark, *job_folders, close_after_seconds=600)
    job.catch_up(inbox.add_rows("posts", posts))
    assert (job.counts.read().count(), count_state_rows(job)) == (4, 2)


def test_line_in_next_hour_clears_missed_value_alert(
    spark, inbox, second_inbox, job_folders
):
    produced = [dict(value_id=n, feed_id=1, produced_at=at(3595), n=n) for n in (1, 2)]
    values = second_inbox.add_rows("feed_values", produced)
    job = DeliveryMatchJob(spark, *job_folders).catch_up(
        values, inbox.add_rows("feed_lines", [])
    )
    assert rows(job.alerts.read().select("n")) == [(1,), (2,)]
    job.catch_up(
        values, inbox.add_rows("feed_lines", [line(1, 3605, "1 1"), line(2, 3606, "2")])
    )
    assert rows(job.alerts.read().select("n")) == [(2,)]
    assert rows(job.matches.read().select("value_id", "deliveries")) == [(1, 1), (2, 0)]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_late_lines_from_distant_hours_preserve_unrelated_matches(
    spark, inbox, second_inbox, job_folders, broadcast_bytes
):
    year = 365 * 86_400
    times = {1: 55, 2: 1800, 3: year - 5, 4: year + 3595}
    produced = [
        dict(value_id=n, feed_id=1, produced_at=at(t), n=7) for n, t in times.items()
    ]
    values = second_inbox.add_rows("feed_values", produced)
    job = DeliveryMatchJob(spark, *job_folders)
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        job.catch_up(values, inbox.add_rows("feed_lines", [line(1, year + 3601, "7")]))
        job.catch_up(
            values, inbox.add_rows("feed_lines", [line(2, 62, "7"), line(3, year, "7")])
        )
    assert rows(job.matches.read().select("value_id", "deliveries")) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
    ]


def test_track_partition_contains_first_matching_post_version(
    spark, inbox, job_folders
):
    tracks = make_df(
        spark, "track_id bigint, keywords string", [(1, "edited"), (2, None)]
    )
    posts = inbox.add_rows("posts", [post("first")], [post("edited")], [post("edited")])
    deliveries = (
        TrackRoutingJob(spark, *job_folders, tracks=tracks).catch_up(posts).deliveries
    )
    assert rows(deliveries.read_partitions([1]).select("text")) == [("edited",)]
    assert rows(deliveries.read_partitions([2]).select("text")) == [("first",)]


def test_routing_without_tracks_delivers_nothing(spark, inbox, job_folders):
    tracks = materialize(make_df(spark, "track_id bigint, keywords string", []))
    job = TrackRoutingJob(spark, *job_folders, tracks=tracks)
    assert (
        rows(job.catch_up(inbox.add_rows("posts", [post("a")])).deliveries.read()) == []
    )


def test_local_deduplication_reduces_duplicates_and_preserves_distinct_rows(spark):
    skewed_df = spark.range(30_000).select(
        when(col("id") % 3 == 0, col("id")).alias("n")
    )
    deduplicated_df = drop_local_duplicates(skewed_df)
    assert deduplicated_df.distinct().count() == 10_001
    assert deduplicated_df.count() < 10_010


def test_fold_processes_batches_in_order_and_retains_inactive_keys(
    spark, inbox, job_folders
):
    batch_sizes_fold = Fold(
        keys=["lang"],
        schema="lang string, sizes string",
        summarise=lambda posts: posts.groupBy("lang").count(),
        step=lambda state, summary: {
            "sizes": concat_ws(">", state["sizes"], summary["count"])
        },
    )
    polish, untagged = post("", lang="pl"), post("")
    posts = inbox.add_rows("posts", [polish, untagged], [untagged] * 3, [untagged] * 2)
    job = FoldJob(spark, *job_folders, fold=batch_sizes_fold).catch_up(posts)
    assert dict(job.state.read().collect()) == {"pl": "1", None: "1>3>2"}
    assert rows(job.changes.latest()) == [(None, "1>3>2")]


def test_python_fold_starts_without_state_and_receives_sorted_values(
    spark, inbox, job_folders
):
    def update_state(values, state):
        return {
            "trail": (state["trail"] if state else "^")
            + "".join(v["text"] for v in values)
        }

    def deduplicate(posts):
        return posts.select("lang", "text").distinct()

    fold = fold_from_function(
        ["lang"], "lang string, trail string", deduplicate, update_state
    )
    batches = [
        [post(text, lang="pl") for text in "cbc"],
        [post("a", lang="pl"), post("z")],
    ]
    job = FoldJob(spark, *job_folders, fold=fold).catch_up(
        inbox.add_rows("posts", *batches)
    )
    assert dict(job.state.read().collect()) == {"pl": "^bca", None: "^z"}


def test_streaks_continue_when_minute_spans_batches(spark, inbox, job_folders):
    batches = [
        [post("a", 0), post("a", 60)],
        [post("a a", 119), post("a", 180), post("a", 240)],
    ]
    job = FoldJob(spark, *job_folders, fold=word_streaks())
    job.catch_up(inbox.add_rows("posts", *batches))
    assert [row[:6] for row in rows(job.state.read())] == [("a", 6, 3, 2, 2, 0)]


def test_counter_source_fills_buffer_on_processing_time_trigger(spark, job_folders):
    job = FoldJob(spark, *job_folders, fold=newest_values(3))
    query = job.start(
        generate_counter_stream(spark, values_per_batch=5), batch_ms=3_600_000
    )
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    assert rows(job.changes.read_batch(0).select("buffer.n")) == [([2, 3, 4],)]
