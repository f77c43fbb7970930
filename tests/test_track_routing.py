"""What routing posts to tracks shuffles and delivers. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract

from tests.frames import make_df, rows
from tests.work import TINY_TASK_CONF, stage_counts
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.session import configured
from tidetally.sources.tables import SCHEMAS
from tidetally.streaming.landing import TrackRoutingJob

POST_COUNT = 8000


def route_to_all(spark, base_dir, track_count):
    """Route one batch of posts to `track_count` unfiltered tracks and return the deliveries."""
    tracks = make_df(
        spark, SCHEMAS["keyword_tracks"], [(n, None) for n in range(track_count)]
    )
    job = TrackRoutingJob(
        spark, str(base_dir / "output"), str(base_dir / "checkpoint"), tracks=tracks
    )
    posts = spark.range(POST_COUNT).selectExpr(
        "id AS post_id", "md5(string(id)) AS text"
    )
    job.publish(0, **job.plan(posts))
    return job.deliveries.read()


def test_post_is_shuffled_once_for_tracks_with_identical_keywords(spark, tmp_path):
    with stage_counts(spark, "shuffleWriteRecords") as shuffle_record_counts:
        deliveries = route_to_all(spark, tmp_path, track_count=4)
    assert rows(deliveries.groupBy("track_id").count()) == [
        (n, POST_COUNT) for n in range(4)
    ]
    assert max(shuffle_record_counts) == POST_COUNT


def test_write_task_size_stays_bounded_when_tracks_share_keywords(spark, tmp_path):
    task_id = regexp_extract(input_file_name(), "/part-([0-9]+)", 1)
    with configured(spark, TINY_TASK_CONF):
        outputs = [
            route_to_all(spark, tmp_path / str(count), count) for count in (1, 5)
        ]
    single_max, multi_max = (
        max(n for _, n in rows(df.groupBy(task_id).count())) for df in outputs
    )
    assert multi_max < 1.25 * single_max


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_routing_handles_null_empty_and_duplicate_input(
    spark, inbox, job_folders, broadcast_bytes
):
    filtered_ids = [*range(1, 7), 6, None]
    unfiltered_ids = [10, 11]
    track_rows = [(n, "a,b") for n in filtered_ids] + [(10, None), (11, ",,")]
    batches = (
        [(1, "a b"), (1, "a b"), (2, None), (3, "")],
        [],
        [(1, "b"), (2, "A"), (None, "c")],
    )
    posts = ([dict(post_id=n, text=text) for n, text in batch] for batch in batches)
    tracks = make_df(spark, SCHEMAS["keyword_tracks"], track_rows)
    job = TrackRoutingJob(spark, *job_folders, tracks=tracks)
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        job.catch_up(inbox.add_rows("posts", *posts))
    expected = [(n, *post) for n in filtered_ids for post in [(1, "a b"), (2, "A")]]
    first_versions = [(1, "a b"), (2, None), (3, ""), (None, "c")]
    expected += [(n, *post) for n in unfiltered_ids for post in first_versions]
    deliveries = map(tuple, job.deliveries.read().drop("batch_id").collect())
    assert sorted(deliveries, key=repr) == sorted(expected, key=repr)
