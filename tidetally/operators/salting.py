"""Joins that bring one row per key to many rows, of which any share may have the same key.

The many rows are dealt out by key and salt. A key's row is copied only to the salts that the key
really has, so rare keys cost nothing extra. Adaptive execution can split a salt's share further.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    from_json,
    lit,
    pmod,
    when,
    xxhash64,
)

SALT = "_salt"
# The salts of a key are the bits of one bigint, which keeps its aggregation a hash aggregation.
_NUM_SALTS = 64


def add_salt(rows: DataFrame, *spread: str) -> DataFrame:
    """Add a salt that depends on the `spread` columns, which should vary within a hot key."""
    return rows.withColumn(SALT, _bit_mask(pmod(xxhash64(*spread), lit(_NUM_SALTS))))


def collect_salts() -> Column:
    """Aggregate the salts of rows, or of groups that were already aggregated this way."""
    return bit_or(SALT).alias(SALT)


def explode_salts(groups: DataFrame) -> DataFrame:
    """Copy each row that was aggregated with `salts_used` to every one of its salts."""
    every = from_json(
        lit(str([-(2**63), *(2**n for n in range(_NUM_SALTS - 1))])), "array<bigint>"
    )
    options = when(bit_count(SALT) == 1, array(SALT)).otherwise(every)
    copies = groups.withColumn("_option", explode(options))
    used = copies.filter(col("_option").bitwiseAND(col(SALT)) != 0)
    return used.drop(SALT).withColumnRenamed("_option", SALT)


def replicate_for_salts(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The rows of `table` that some `salted` rows need, to be joined on the key and `SALT`."""
    return explode_salts(table.join(rows.groupBy(key).agg(collect_salts()), key))


def join_salted(
    rows: DataFrame, table: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join a table that has few rows for each key. `rows` is read twice: pass a stored table."""
    rows = add_salt(rows, spread)
    return rows.join(replicate_for_salts(rows, table, key), [key, SALT], how).drop(SALT)


def join_endpoints(
    pairs: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join a table to each end of some different pairs, by the column that `tables` lists it under.

    Either end may be hot. `pairs` is read once more for each end: pass a stored table.
    """
    joined = pairs = add_salt(pairs, *tables)
    for end, table in tables.items():
        joined = joined.join(replicate_for_salts(pairs, table, end), [end, SALT], how)
    return joined.drop(SALT)


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread: str,
    totals: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Give each row the `totals` of its key, and keep the groups that satisfy `having`.

    It does what a window over the key would do, without a task that holds a whole group.
    """
    rows = add_salt(rows, spread)
    groups = rows.groupBy(key).agg(*totals, collect_salts())
    if having is not None:
        groups = groups.filter(having)
    return rows.join(explode_salts(groups), [key, SALT]).drop(SALT)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
