"""Helpers for collecting Spark operator and stage metrics in tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tidetally.session import configured
from tidetally.storage import workspace

# With these settings, a few thousand rows exceed the target size of the four test partitions.
TINY_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute `df` and return `metric` for each plan node whose name contains `operator`."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if operator in node.nodeName() and node.metrics().contains(metric):
            metric_values.append(node.metrics().apply(metric).value())
    return metric_values


@contextmanager
def stored_step_metrics(operator: str, metric: str) -> Iterator[list[int]]:
    """Record `collect_operator_metrics` results for every DataFrame materialized in the block."""
    metric_values, original_save = [], workspace.save

    def measure_and_save(df: DataFrame, path: str) -> DataFrame:
        metric_values.extend(collect_operator_metrics(df, operator, metric))
        return original_save(df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "save", measure_and_save)
        yield metric_values


@contextmanager
def stage_counts(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list filled on exit with `metric` (e.g. `inputRecords`) per stage in the block."""
    sc, counts = spark.sparkContext, []
    tracker = sc.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    yield counts
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids)
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    status_store = sc._jsc.sc().statusStore()
    counts += [
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    ]


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list filled on exit with the task count of each stage that ran in the block."""
    tracker = spark.sparkContext.statusTracker()
    task_counts = []
    existing_job_ids = set(tracker.getJobIdsForGroup())
    yield task_counts
    for job_id in set(tracker.getJobIdsForGroup()) - existing_job_ids:
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts += [stage.numTasks for stage in stages if stage]
