"""An input directory for streaming tests, with one file per micro-batch."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import ARROW_SCHEMAS
from tidetally.session import configured
from tidetally.sources import streams
from tidetally.sources.tables import SCHEMAS


class StreamInputDir:
    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self._files = 0
        folder.mkdir()

    def add_text(self, *contents: str) -> DataFrame:
        """Write text files and return a stream that reads one file per micro-batch."""
        for content in contents:
            self._add(content.encode())
        with configured(self.spark, {streams.MAX_BATCH_BYTES_KEY: "1"}):
            return streams.read_text_stream(self.spark, str(self.folder))

    def add_rows(self, table_name: str, *batches: list[dict]) -> DataFrame:
        """Write Parquet files and return a stream that reads one file per micro-batch.

        The files use the table's schema; omitted columns are null.
        """
        for rows in batches:
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]), buffer
            )
            self._add(buffer.getvalue().to_pybytes())
        with configured(self.spark, {streams.MAX_BATCH_BYTES_KEY: "1"}):
            return streams.read_file_stream(
                self.spark, str(self.folder), SCHEMAS[table_name]
            )

    def _add(self, content: bytes) -> None:
        self._files += 1
        path = self.folder / f"file-{self._files}"
        path.write_bytes(content)
        os.utime(path, (self._files, self._files))
