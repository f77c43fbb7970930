"""Base classes for streaming jobs: directories, triggers, state store settings and restarts."""

from __future__ import annotations

import logging
import math
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tidetally.functions.clock import BATCH_MS
from tidetally.session import (
    SHUFFLE_PARTITIONS,
    configured,
    get_shuffle_partitions,
    small_task_settings,
)
from tidetally.sources.replay import Replay
from tidetally.storage import folders
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable
from tidetally.storage.workspace import new_scratch_path

_LOG = logging.getLogger(__name__)

# Running totals outgrow the heap, so state is stored in RocksDB. A session may override this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark disables adaptive query execution (AQE) for stateful streams. The foreachBatch sink runs
# ordinary batch queries, which need AQE to size shuffle partitions and split skewed joins.
_SINK_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
_OUTPUT_MARKER = "_output"
_JOB_MARKER = "_job"

Job = TypeVar("Job", bound="StreamJob")


class FolderMismatchError(ValueError):
    """Raised when a job's output and checkpoint directories come from different runs."""


@dataclass
class StreamJob(ABC):
    """A single streaming query with an output directory and a checkpoint directory.

    A job declares named streams in `plan` and receives their micro-batches in `publish`. All streams
    run in one query, so they share batch IDs and fail or commit together. Spark retries a batch
    after a failure, so `publish` must be idempotent.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    report: Callable[[str], None] = print

    output_mode: ClassVar[str] = "update"
    # Spark SQL settings required by the job's query.
    settings: ClassVar[Mapping[str, str]] = {}
    # Set this if `publish` reads a batch more than once, to cache it and avoid recomputation.
    rereads_batch: ClassVar[bool] = False
    # Set this if `publish` shuffles every row of a batch. One partition per core suits stateful
    # operators, but would produce oversized tasks when processing a backlog.
    shuffles_batch: ClassVar[bool] = False

    @classmethod
    def in_workspace(cls: type[Job], spark: SparkSession, **options: object) -> Job:
        """Create the job with new scratch directories on the cluster's shared storage."""
        base_dir = new_scratch_path(spark, cls.__name__)
        output = folders.join_path(base_dir, "output")
        checkpoint = folders.join_path(base_dir, "checkpoint")
        return cls(spark, output, checkpoint, **options)

    @abstractmethod
    def plan(self, *sources: DataFrame) -> dict[str, DataFrame]:
        """Return the streams to publish, keyed by name."""

    @abstractmethod
    def publish(self, batch_id: int, **batches: DataFrame) -> None:
        """Write and report one micro-batch of the streams returned by `plan`."""

    def announce(self) -> None:
        """Report the job's initial state. Called on every start, before any input is processed."""

    def start(self, *sources: DataFrame, batch_ms: int = BATCH_MS) -> StreamingQuery:
        """Start the query in the background, triggering a batch every `batch_ms` milliseconds."""
        return self._start(sources, processingTime=f"{batch_ms} milliseconds")

    def catch_up(self: Job, *sources: DataFrame) -> Job:
        """Process all input that has arrived since the last run, then stop."""
        self._await(lambda: self._start(sources, availableNow=True))
        return self

    def play(self: Job, replay: Replay, last_delivery: float = math.inf) -> Job:
        """Replay pending deliveries through `last_delivery` in a single query, one batch each."""
        query = self._start((replay.stream,), processingTime="0 seconds")
        try:
            query.processAllAvailable()
            while replay.pending and replay.pending[0] <= last_delivery:
                replay.land(replay.pending[0])
                query.processAllAvailable()
        finally:
            query.stop()
        return self

    def follow(
        self,
        *sources: DataFrame,
        batch_ms: int = BATCH_MS,
        restarts: int = 0,
        pause_seconds: float = 2.0,
    ) -> None:
        """Run until stopped. After a failure, resume from the checkpoint up to `restarts` times."""
        for restarts_left in range(restarts, -1, -1):
            try:
                self._await(lambda: self.start(*sources, batch_ms=batch_ms))
                return
            except StreamingQueryException:
                if not restarts_left:
                    raise
                _LOG.exception("%s failed and will be restarted", type(self).__name__)
                time.sleep(pause_seconds)

    def output_path(self, table: str) -> str:
        """Return the path of an output table."""
        return folders.join_path(self.output, table)

    def output_log(self, table: str, schema: str) -> BatchLog:
        """Return an output table that each batch appends to."""
        return BatchLog(self.spark, self.output_path(table), schema)

    def output_table(
        self,
        table: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a keyed output table that each batch updates."""
        return KeyedTable(self.spark, self.output_path(table), schema, keys, bucket_by)

    def state_table(self, table: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed state table that each batch updates."""
        return KeyedTable(self.spark, self.state_path(table), schema, keys)

    def state_path(self, table: str) -> str:
        """Return the path of a state table under the checkpoint directory."""
        return folders.join_path(self.checkpoint, "tables", table)

    def _start(
        self, sources: tuple[DataFrame, ...], **trigger: object
    ) -> StreamingQuery:
        self._pair_folders()
        self.announce()
        streams = self.plan(*sources)
        stream_columns = {name: stream.columns for name, stream in streams.items()}
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (
                stream.withColumn(_OUTPUT_MARKER, lit(name))
                for name, stream in streams.items()
            ),
        )
        writer = (
            combined.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._query_checkpoint)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_id: self._deliver(batch, batch_id, stream_columns)
            )
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        settings[SHUFFLE_PARTITIONS] = str(get_shuffle_partitions(self.spark))
        with configured(
            self.spark, {**settings, **self._task_settings(), **self.settings}
        ):
            return writer.start()

    def _deliver(
        self, batch: DataFrame, batch_id: int, stream_columns: dict[str, list[str]]
    ) -> None:
        if self.rereads_batch or len(stream_columns) > 1:
            batch.persist()
        batches = {
            name: batch.filter(col(_OUTPUT_MARKER) == name).select(cols)
            for name, cols in stream_columns.items()
        }
        try:
            with configured(batch.sparkSession, _SINK_SETTINGS):
                self.publish(batch_id, **batches)
        finally:
            batch.unpersist()

    def _pair_folders(self) -> None:
        """Tag the output and checkpoint directories on the first run, and reject mismatched pairs.

        Results are incremental and versioned by batch ID, so mixing them with results from another
        checkpoint would silently corrupt them.
        """
        tag_dirs = [
            folders.join_path(base_dir, _JOB_MARKER)
            for base_dir in (self.checkpoint, self.output)
        ]
        checkpoint_tag, output_tag = (
            folders.entries(self.spark, path) for path in tag_dirs
        )
        if checkpoint_tag and checkpoint_tag == output_tag:
            return
        if output_tag or folders.has_entries(self.spark, self.output):
            raise FolderMismatchError(
                f"{self.output} is in use, but not by {self.checkpoint}"
            )
        if folders.exists(self.spark, self._query_checkpoint):
            raise FolderMismatchError(
                f"{self.checkpoint} has written its results elsewhere"
            )
        tag = checkpoint_tag[0] if checkpoint_tag else uuid.uuid4().hex
        for path in tag_dirs:
            folders.create_directory(self.spark, folders.join_path(path, tag))

    @property
    def _query_checkpoint(self) -> str:
        return folders.join_path(self.checkpoint, "query")

    def _task_settings(self) -> dict[str, str]:
        return small_task_settings(self.spark) if self.shuffles_batch else {}

    def _await(self, start_query: Callable[[], StreamingQuery]) -> None:
        # A file source partitions each batch using the settings of the session that created it.
        with configured(self.spark, self._task_settings()):
            query = start_query()
            try:
                query.awaitTermination()
            finally:
                query.stop()


@dataclass
class WindowedJob(StreamJob):
    """A job that aggregates over event-time windows.

    By default there is no watermark, so late rows are always counted and state grows without
    bound. With `close_after_seconds`, a window is evicted from state once event time has advanced
    that far past its end, and any later rows for that window are dropped.
    """

    close_after_seconds: int | None = None

    def closing(
        self, stream: DataFrame, start_col: str, length_seconds: int = 0
    ) -> DataFrame:
        """Add a watermark on the window start column if `close_after_seconds` is set."""
        if self.close_after_seconds is None:
            return stream
        return stream.withWatermark(
            start_col, f"{length_seconds + self.close_after_seconds} seconds"
        )
