"""Size-aware helpers for exploding ranges and joining lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from tidetally.session import get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.tidetally.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_CHUNK_LENGTH = 4096
_MAX_SALTS = 256


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, in `output_col`.

    Ranges are split into chunks and repartitioned by `keys` and chunk start before being exploded,
    so a long range neither builds a large array nor runs in a single task.
    """
    chunks = (
        df.withColumns({"_first": start, "_last": end})
        .filter(col("_first") <= col("_last"))
        .withColumn("_first", explode(sequence("_first", "_last", lit(_CHUNK_LENGTH))))
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "_first")
    )
    chunk_end = least(col("_first") + (_CHUNK_LENGTH - 1), col("_last"))
    exploded = chunks.withColumn(output_col, explode(sequence("_first", chunk_end)))
    return exploded.drop("_first", "_last")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the broadcast limit.

    Otherwise hint a sort-merge join, where adaptive query execution (AQE) handles skewed keys.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join a much smaller lookup table, broadcasting it if it fits and salting otherwise.

    This does not rely on AQE, which is unavailable in stateful streaming queries.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key)
    num_salts = min(_MAX_SALTS, get_shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Semi-join with `lookup` to avoid expensive work on rows that a later join would drop.

    This is only worthwhile without a shuffle, so all rows are kept if the keys cannot be broadcast.
    """
    keys = lookup.select(key)
    return df.join(broadcast(keys), key, "left_semi") if fits_broadcast(keys) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's JSON-encoded size is within the session's broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(octet_length(to_json(struct(*df.columns))))).first()[0]
    return (size_bytes or 0) <= limit
