"""Replay a stored table to a streaming job in its original arrival order."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from tidetally.functions import clock
from tidetally.storage import folders
from tidetally.storage.workspace import new_scratch_path


class Replay:
    """Moves staged rows to a landing directory by `delivery` partition, in ascending order.

    Each iteration lands one delivery and yields the directory's `stream`. A job that processes all
    available data after each iteration receives each delivery as one micro-batch, split across as
    many files as its size requires.
    """

    def __init__(self, rows: DataFrame, delivery_id: Column) -> None:
        self._spark = spark = rows.sparkSession
        base_dir = new_scratch_path(spark, "replay")
        self._waiting, self._landed = (
            folders.join_path(base_dir, name) for name in ("waiting", "landed")
        )
        rows.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            self._waiting
        )
        self.pending = deque(folders.list_partition_values(spark, self._waiting))
        folders.create_directory(spark, folders.join_path(self._landed, "nothing"))
        self.stream = spark.readStream.schema(rows.schema).parquet(
            folders.join_path(self._landed, "*")
        )

    def __iter__(self) -> Iterator[DataFrame]:
        while self.pending:
            self.land(self.pending[0])
            yield self.stream

    def land(self, max_delivery_id: int) -> None:
        """Move pending deliveries up to and including `max_delivery_id` to the landing directory."""
        while self.pending and self.pending[0] <= max_delivery_id:
            delivery_id = self.pending.popleft()
            source = folders.join_path(self._waiting, f"delivery={delivery_id}")
            folders.move(
                self._spark, source, folders.join_path(self._landed, str(delivery_id))
            )


def replay_hourly(rows: DataFrame) -> Replay:
    """Create a replay with one delivery per non-empty hour of `received_at`."""
    return Replay(rows, clock.period_index("received_at", clock.SECONDS_PER_HOUR))


def replay_in_halves(rows: DataFrame) -> Replay:
    """Create a replay split at the midpoint of the `received_at` range, floored to the second."""
    epoch_seconds = unix_seconds("received_at")
    midpoint = rows.agg(
        clock.floor_div(F.min(epoch_seconds) + F.max(epoch_seconds), 2)
    ).first()[0]
    return Replay(rows, (epoch_seconds > lit(midpoint)).cast("int"))


def split_into_loads(rows: DataFrame, loads: int) -> Iterator[DataFrame]:
    """Split a table into at most `loads` incremental loads on `received_at` hour boundaries."""
    hour = clock.period_index("received_at", clock.SECONDS_PER_HOUR)
    min_hour, max_hour = rows.agg(F.min(hour), F.max(hour)).first()
    if min_hour is None:
        return
    hours_per_load = (max_hour - min_hour) // loads + 1
    for start_hour in range(min_hour, max_hour + 1, hours_per_load):
        start_ts = clock.period_start(
            lit(start_hour).cast("bigint"), clock.SECONDS_PER_HOUR
        )
        end_ts = clock.period_start(
            lit(start_hour + hours_per_load).cast("bigint"), clock.SECONDS_PER_HOUR
        )
        yield rows.filter(
            (col("received_at") >= start_ts) & (col("received_at") < end_ts)
        )
