"""Exact deduplication for streams with heavily duplicated records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_local_duplicates(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, ahead of a global `dropDuplicates`.

    Streaming `dropDuplicates` has no map-side combine, so all duplicates of a record would be
    shuffled to one task. This step leaves at most one copy per Arrow batch of 10,000 input rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct_table = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_table.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
