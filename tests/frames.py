"""Helpers for converting between small DataFrames and Python values."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python treats these characters as whitespace, but Java does not.
_NOT_JAVA_WHITESPACE = set(
    "\x85\N{NO-BREAK SPACE}\N{FIGURE SPACE}\N{NARROW NO-BREAK SPACE}"
)


def make_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def split_words(text: str | None) -> list[str]:
    tokens = (text or "").replace("\n", " ").split(" ")
    return [
        token for token in tokens if token.strip() or _NOT_JAVA_WHITESPACE & set(token)
    ]
