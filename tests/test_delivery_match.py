"""What matching values with lines reads and finds. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from tests.awkward_tables import at
from tests.frames import make_df, rows
from tests.work import stage_counts
from tidetally.sources.tables import SCHEMAS
from tidetally.streaming.feed_health import DeliveryMatchJob

ROW_COUNT = 5000
SECONDS_PER_DAY = 86_400


def publish(job, batch_id, values=(), lines=()):
    """Publish one micro-batch of values and lines, given as (id, second, content) tuples."""
    value_rows = [(value_id, 1, at(second), n) for value_id, second, n in values]
    line_rows = [(line_id, 1, 1, at(second), text) for line_id, second, text in lines]
    batch = job.plan(
        make_df(job.spark, SCHEMAS["feed_values"], value_rows),
        make_df(job.spark, SCHEMAS["feed_lines"], line_rows),
    )
    job.publish(batch_id, **batch)


def test_rescans_logged_lines_only_near_earlier_events(spark, job_folders):
    job = DeliveryMatchJob(spark, *job_folders)
    scan_counts = []
    for batch_id, start in enumerate([0, 600, SECONDS_PER_DAY]):
        lines = [
            (batch_id * ROW_COUNT + n, start + n % 600, str(n))
            for n in range(ROW_COUNT)
        ]
        with stage_counts(spark, "inputRecords") as input_row_counts:
            publish(job, batch_id, lines=lines)
        scan_counts.append(sum(input_row_counts) // ROW_COUNT)
    # The second batch also scans its own timestamps and the lines already stored for its hour.
    assert scan_counts == [1, 3, 1]


@pytest.mark.parametrize("deadline", [10, 7210])
def test_batch_in_new_hour_matches_previously_stored_values_and_lines(
    spark, job_folders, deadline
):
    job = DeliveryMatchJob(spark, *job_folders, deadline_seconds=deadline)
    publish(
        job, 0, values=[(1, -1, 7)], lines=[(1, SECONDS_PER_DAY - 1 + deadline, "7")]
    )
    for _ in range(2):
        publish(
            job,
            1,
            values=[(2, SECONDS_PER_DAY - 1, 7), (3, SECONDS_PER_DAY - 2, 7)],
            lines=[(2, deadline - 1, "7")],
        )
        assert rows(job.matches.read().select("value_id", "deliveries")) == [
            (1, 1),
            (2, 1),
            (3, 0),
        ]
        assert rows(job.alerts.read().select("value_id")) == [(3,)]


def test_duplicates_malformed_lines_and_empty_batches_add_no_deliveries(
    spark, job_folders
):
    job = DeliveryMatchJob(spark, *job_folders)
    values = [(1, 0, 7), (2, 0, 8), (3, 0, None)]
    lines = [(1, 1, "7 +7"), (2, 1, None), (3, 1, ""), (4, 1, "8x")]
    publish(job, 0)
    publish(job, 1, values * 2, lines * 2)
    publish(job, 2)
    publish(job, 3, values, [*lines, (5, 10, "007")])
    assert rows(job.matches.read().select("value_id", "deliveries")) == [(1, 2), (2, 0)]
