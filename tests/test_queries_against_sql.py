"""Test that every query with reference SQL returns the same result as that SQL.

Query planning dominates the runtime on tables this small, so checks run concurrently.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, get_reference_sql
from tidetally.operators.ordered import MIN_SLICE_ROWS_SETTING
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.plans.catalog import QUERIES
from tidetally.session import configured
from tidetally.sources.streams import MAX_BATCH_BYTES_KEY
from tidetally.streaming.job import StreamJob

# Force large-table code paths on the edge-case data: sliced groups, no broadcasts, many batches.
SETTINGS = {
    "small_dir": {},
    "awkward_dir": {
        MIN_SLICE_ROWS_SETTING: "1",
        BROADCAST_BYTES_SETTING: "0",
        MAX_BATCH_BYTES_KEY: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def crash_after_second_batch():
    """Fail each job once between publishing a batch and committing it, then restart the job."""
    original_deliver = StreamJob._deliver
    crashed_checkpoints = set()

    def deliver_then_crash(job, batch_df, batch_id, columns):
        original_deliver(job, batch_df, batch_id, columns)
        if batch_id == 1 and job.checkpoint not in crashed_checkpoints:
            crashed_checkpoints.add(job.checkpoint)
            raise OSError("crash made up for the test")

    def with_restart(run):
        def wrapper(job, *args):
            try:
                return run(job, *args)
            except StreamingQueryException as exc:
                if "made up for the test" not in str(exc):
                    raise
                return run(dataclasses.replace(job), *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "_deliver", deliver_then_crash)
        patch.setattr(StreamJob, "catch_up", with_restart(StreamJob.catch_up))
        patch.setattr(StreamJob, "play", with_restart(StreamJob.play))
        yield


@pytest.fixture(scope="module")
def checks(request, spark, crash_after_second_batch):
    """Yield a future for each selected test case, keyed by query name and dataset."""

    def check_query(name, data_dir, settings):
        session = spark.newSession()
        with configured(session, settings):
            assert_matches_sql(
                QUERIES[name](session, data_dir), data_dir, get_reference_sql(name)
            )

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in module_tests
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            check_query, name, request.getfixturevalue(tables), SETTINGS[tables]
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
