"""Table schemas and readers. Each table is a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetally.sources.streams import read_file_stream
from tidetally.storage.folders import join_path

SCHEMAS = {
    "feed_lines": (
        "line_id bigint, feed_id bigint, conn_id bigint, received_at timestamp, value string"
    ),
    "feed_values": "value_id bigint, feed_id bigint, produced_at timestamp, n bigint",
    "feeds": (
        "feed_id bigint, endpoint string, buffer_size bigint, produce_ms bigint, send_ms bigint,"
        " started_at timestamp, stopped_at timestamp"
    ),
    "feed_connections": (
        "conn_id bigint, feed_id bigint, opened_at timestamp, closed_at timestamp,"
        " end_reason string, error_text string"
    ),
    "posts": (
        "post_id bigint, received_at timestamp, created_at timestamp, author_id bigint,"
        " author struct<screen_name: string, followers: bigint>, lang string, text string,"
        " reply_to_id bigint, repost_of_id bigint"
    ),
    "post_payloads": "payload_id bigint, received_at timestamp, payload string",
    "keyword_tracks": "track_id bigint, keywords string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(_get_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    return read_file_stream(spark, _get_table_path(data_dir, name), SCHEMAS[name])


def _get_table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")
