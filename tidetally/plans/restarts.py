"""Queries on the reports that the two main streaming jobs print at startup and after restarts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidetally.operators.reports import parse_report
from tidetally.plans.words import ARCHIVE_END
from tidetally.sources.replay import Replay
from tidetally.sources.tables import read_table
from tidetally.streaming.job import StreamJob
from tidetally.streaming.numbers import DistinctCountJob
from tidetally.streaming.top_words import TopWordsJob

_STARTS = (1, 2, 3)
_COLUMNS = {
    "job": "string",
    "start_no": "int64",
    "rank": "int64",
    "word": "string",
    "cnt": "int64",
}


def stream_startup_reports(
    spark: SparkSession, data_dir: str, first_stop: datetime = ARCHIVE_END
) -> DataFrame:
    """Return the startup reports from three consecutive runs of the number and word jobs.

    The first run processes rows received before `first_stop`, and the second processes the rest.
    The number job's count and an empty state each appear as a row with rank 1 and a null word.
    """
    inputs = {
        "numbers": (DistinctCountJob, "feed_lines", "value"),
        "words": (TopWordsJob, "posts", "text"),
    }
    start_no = when(col("received_at") < lit(first_stop), 1).otherwise(2)
    report_rows = []
    for name, (job_type, table, column) in inputs.items():
        replay = Replay(
            read_table(spark, data_dir, table).select("received_at", column), start_no
        )
        for run_no, text in zip(
            _STARTS, _capture_startup_reports(spark, job_type, replay)
        ):
            report_rows += [
                dict(zip(_COLUMNS, (name, run_no, *row))) for row in parse_report(text)
            ]
    return spark.createDataFrame(pa.Table.from_pylist(report_rows, pa.schema(_COLUMNS)))


def _capture_startup_reports(
    spark: SparkSession, job_type: type[StreamJob], replay: Replay
) -> Iterator[str]:
    """Run a job repeatedly on the same output and checkpoint, yielding each run's first report."""
    base_job = job_type.in_workspace(spark)
    for run_no in _STARTS:
        reports: list[str] = []
        job_type(spark, base_job.output, base_job.checkpoint, reports.append).play(
            replay, run_no
        )
        print(*reports, sep="\n")
        yield reports[0]
