"""File, socket and counter sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, timestamp_seconds
from pyspark.sql.types import StructType

from tidetally.storage.folders import is_file

ARRIVAL_DIR = "arrived"
MAX_BATCH_BYTES_KEY = "spark.tidetally.maxBatchBytes"
_BATCH_BYTES_PER_CORE = 2**30


def read_file_stream(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream each file in a directory once, in arrival order.

    A backlog is processed in micro-batches sized to the cluster, so a failure requires
    reprocessing one batch rather than the whole backlog.
    """
    if is_file(spark, path):
        # Spark's file source accepts a directory or a glob, but not a single file path.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    default_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(MAX_BATCH_BYTES_KEY, str(default_batch_bytes))
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).load(path)


def read_text_stream(spark: SparkSession, directory: str) -> DataFrame:
    """Stream a directory of UTF-8 files as one `value` per line, delimited by LF, CR or CRLF.

    `received_at` is the file's modification time, unless its parent directory is named
    `arrived=<epoch seconds>`. That timestamp takes precedence and survives copying.
    """
    lines = read_file_stream(spark, directory, "value string", "text")
    path_seconds = regexp_extract(
        "_metadata.file_path", rf"/{ARRIVAL_DIR}=(-?[0-9]+)/[^/]*\z", 1
    )
    path_ts = timestamp_seconds(path_seconds.try_cast("bigint"))
    received_at = coalesce(path_ts, "_metadata.file_modification_time")
    return lines.select("value", received_at.alias("received_at"))


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from Spark's socket source as `value` and `received_at`.

    The source uses a single connection and is not replayable, so jobs cannot resume from it. Use it
    to test a feed; in production, land the feed in files.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().withColumnRenamed("timestamp", "received_at")


def lines_to_records(lines: DataFrame, schema: str, target_col: str) -> DataFrame:
    """Conform lines to `schema`: map `value` to `target_col`, keep `received_at`, null the rest."""
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in StructType.fromDDL(schema)
    }
    mapped_cols = {target_col: col("value"), "received_at": col("received_at")}
    return lines.withColumns(null_cols | mapped_cols).select(*null_cols)


def generate_counter_stream(
    spark: SparkSession, values_per_batch: int, feed_id: int = 0
) -> DataFrame:
    """Generate a stream of consecutive integers from 0, with the `feed_values` schema."""
    reader = spark.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", values_per_batch
    )
    return reader.load().select(
        col("value").alias("value_id"),
        lit(feed_id).cast("bigint").alias("feed_id"),
        col("timestamp").alias("produced_at"),
        col("value").alias("n"),
    )
