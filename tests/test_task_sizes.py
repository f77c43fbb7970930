"""More input makes more tasks, and not larger ones. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql.functions import input_file_name

from tests.awkward_tables import at
from tests.frames import make_df, rows
from tests.work import TINY_TASK_CONF, stage_widths
from tidetally.operators.tracks import top_words_by_track
from tidetally.session import configured, small_task_settings
from tidetally.streaming.feed_health import DeliveryMatchJob
from tidetally.streaming.landing import LineArchiveJob

ROW_COUNT = 8000
LINES = [
    dict(line_id=n, feed_id=1, conn_id=1, received_at=at(n % 600), value=str(n))
    for n in range(ROW_COUNT)
]


def max_rows_per_file(df):
    return max(count for _, count in rows(df.groupBy(input_file_name()).count()))


def test_small_task_settings_keep_smaller_sizes_and_higher_partition_counts(spark):
    split_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = next(iter(TINY_TASK_CONF))
    with configured(
        spark,
        {split_key: "1GB", advisory_key: "2k", "spark.sql.shuffle.partitions": "9000"},
    ):
        assert list(small_task_settings(spark).values()) == [
            str(8 * 2**20),
            "2048",
            "9000",
        ]


def test_backlog_is_archived_in_more_tasks_than_cores(spark, inbox, job_folders):
    stream = inbox.add_rows("feed_lines", LINES + LINES[:99])
    with configured(spark, TINY_TASK_CONF):
        archive = LineArchiveJob(spark, *job_folders).catch_up(stream).archive.read()
    assert rows(archive.select("line_id")) == [(n,) for n in range(ROW_COUNT)]
    assert max_rows_per_file(archive) < ROW_COUNT / 10


def test_backlog_is_matched_in_small_tasks(spark, inbox, second_inbox, job_folders):
    values = [
        dict(value_id=n, feed_id=1, produced_at=at(n % 600), n=n)
        for n in range(ROW_COUNT)
    ]
    streams = inbox.add_rows("feed_values", values), second_inbox.add_rows(
        "feed_lines", LINES[9:]
    )
    with configured(spark, TINY_TASK_CONF):
        matches = (
            DeliveryMatchJob(spark, *job_folders).catch_up(*streams).matches.read()
        )
    assert rows(matches.select("value_id", "missed")) == [
        (n, n < 9) for n in range(ROW_COUNT)
    ]
    assert max_rows_per_file(matches) < ROW_COUNT / 10


def test_top_words_by_track_runs_in_small_tasks(spark):
    posts = make_df(
        spark, "text string", [(f"all all k{n % 2} w{n}",) for n in range(ROW_COUNT)]
    )
    tracks = make_df(
        spark, "track_id bigint, keywords string", [(1, None), (2, "k1,K1")]
    )
    with configured(spark, TINY_TASK_CONF), stage_widths(spark) as task_counts:
        top_words = rows(top_words_by_track(posts, tracks, size=1))
    assert top_words == [(1, 1, "all", 2 * ROW_COUNT), (2, 1, "all", ROW_COUNT)]
    assert max(task_counts) > 20
