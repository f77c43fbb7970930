"""Rank words by count. Ties are broken by the word's code points."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from tidetally.storage.workspace import materialize

TOP_SIZE = 5
# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_ROW_INDEX_BITS = 33


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], size: int, keys: Sequence[str]
) -> DataFrame:
    """Return the first `size` rows of each group, with their `rank`.

    Spark applies the limit in every task before the shuffle, so no task collects a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_cols = [name for name in df.columns if name not in keys]
    return (
        df.withColumn("rank", row_number)
        .filter(col("rank") <= size)
        .select(*keys, col("rank").cast("bigint"), *non_key_cols)
    )


def top_words(
    counts: DataFrame, size: int = TOP_SIZE, keys: Sequence[str] = (), by: str = "cnt"
) -> DataFrame:
    """Return the top `size` words ranked on the `by` column, per group or overall."""
    order_by = [desc(by), "word"]
    if keys:
        return top_rows(counts, order_by, size, keys)
    entry = struct(-col(by), "word", struct(*counts.columns).alias("row"))
    return (
        counts.orderBy(*order_by)
        .limit(size)
        .select(posexplode(sort_array(collect_list(entry))).alias("place", "entry"))
        .select((col("place").cast("bigint") + 1).alias("rank"), "entry.row.*")
    )


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Assign every word a global `rank` by `cnt`, in parallel.

    The sorted words are materialized once, each with its row index within its partition. Each
    partition's starting rank is then derived from the sizes of the preceding partitions.
    """
    sorted_counts = counts.orderBy(desc("cnt"), "word")
    indexed = materialize(
        sorted_counts.withColumn("number", monotonically_increasing_id())
    )
    partition_id = shiftright("number", _ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        [1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)
    return indexed.select(
        (offset + col("number") % 2**_ROW_INDEX_BITS).alias("rank"), "word", "cnt"
    )
