"""Append-only Parquet tables written one micro-batch at a time.

Leaf directories are named `batch_id=<n>`. Writes are idempotent: a retried batch overwrites only
its own partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, shiftright
from pyspark.sql.types import StructType

from tidetally.functions import clock
from tidetally.storage import folders
from tidetally.streaming.dedupe import drop_local_duplicates

# Co-locate IDs that differ only in this many low-order bits, since adjacent IDs compress well.
_LOCALITY_BITS = 7


class _BaseLog:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self._columns = self._schema.names[:-1]

    def read(self) -> DataFrame:
        """Read all rows, each with the `batch_id` that wrote it."""
        return self._read_folders([self.path])

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        df = folders.read_parquet(
            self.spark, self._schema, existing_paths, basePath=self.path
        )
        return df.select(*self._schema.names)


class BatchLog(_BaseLog):
    """A log partitioned by `batch_id`."""

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows, read back from storage."""
        folders.overwrite_directory(df.select(*self._columns), self._folder(batch_id))
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it was never written."""
        return self._read_folders([self._folder(batch_id)]).drop("batch_id")

    def previous(self, batch_id: int) -> DataFrame:
        """Read the previous batch for an incremental update. The result is empty for batch 0."""
        if batch_id > 0 and not folders.is_write_complete(
            self.spark, self._folder(batch_id - 1)
        ):
            raise FileNotFoundError(
                f"batch {batch_id} needs {self._folder(batch_id - 1)}"
            )
        return self.read_batch(batch_id - 1)

    def previous_row(self, batch_id: int) -> Row | None:
        """Return the previous batch's single row, or None if there is none."""
        return next(iter(self.previous(batch_id).collect()), None) if batch_id else None

    def write_row(self, batch_id: int, **values: object) -> None:
        """Write a single-row batch from literal values."""
        fields = [self._schema[name] for name in self._columns]
        cols = (
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in fields
        )
        df = self.spark.range(1, numPartitions=1).select(*cols)
        folders.overwrite_directory(df, self._folder(batch_id))

    def latest(self) -> DataFrame:
        """Read the latest fully written batch."""
        batch_ids_desc = reversed(folders.list_partition_values(self.spark, self.path))
        completed_ids = (
            n
            for n in batch_ids_desc
            if folders.is_write_complete(self.spark, self._folder(n))
        )
        return self.read_batch(next(completed_ids, -1))

    def _folder(self, batch_id: int) -> str:
        return folders.join_path(self.path, f"batch_id={batch_id}")


class PartitionedLog(_BaseLog):
    """A log partitioned by a given column, then by `batch_id`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch using dynamic partition overwrite."""
        (
            df.select(*self._columns, lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self._partition_by, "batch_id")
            .parquet(self.path)
        )

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        names = (f"{self._partition_by}={value}" for value in values)
        return self._read_folders(folders.join_path(self.path, name) for name in names)

    def has_other_batches(self, partition_value: int, batch_id: int) -> bool:
        """Return whether any other batch has written to the partition, without reading rows."""
        partition_path = folders.join_path(
            self.path, f"{self._partition_by}={partition_value}"
        )
        return folders.has_other_entries(
            self.spark, partition_path, f"batch_id={batch_id}"
        )


class HourlyArchive(PartitionedLog):
    """A deduplicated log partitioned by `hour` since the epoch.

    Duplicates match in every column, so they fall in the same hourly partition. Each batch is
    checked against only the partitions it touches, which catches arbitrarily late duplicates
    without keeping every ID in streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_col: str,
    ) -> None:
        super().__init__(spark, path, f"{schema}, hour bigint", "hour")
        self._keys = list(keys)
        self._time = time_col

    def append_new(self, df: DataFrame, batch_id: int) -> list[int]:
        """Append records not written by an earlier batch, and return the hours present in `df`."""
        df = df.withColumn(
            "hour", clock.period_index(self._time, clock.SECONDS_PER_HOUR)
        )
        key = col(self._keys[0])
        # Map-side aggregation with `distinct` would buffer every row that a task reads.
        locally_deduped = drop_local_duplicates(df.select(*self._columns))
        bucketed = locally_deduped.withColumn("_run", shiftright(key, _LOCALITY_BITS))
        deduped = bucketed.repartition("_run").distinct()
        if not folders.has_entries(self.spark, self.path):
            self.write(deduped, batch_id)
            return folders.list_partition_values(self.spark, self.path)

        # IDs increase over time, so a range filter lets Parquet skip most of an hour's files.
        hours, min_key, max_key = df.agg(
            collect_set("hour"), F.min(key), F.max(key)
        ).first()
        lookup_filter = key.between(min_key, max_key) & (col("batch_id") < batch_id)
        existing_keys = (
            self.read_partitions(hours).filter(lookup_filter).select(*self._keys)
        )
        self.write(deduped.join(existing_keys, self._keys, "left_anti"), batch_id)
        return hours
