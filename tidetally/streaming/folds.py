"""Keyed state with the caller's own update rule, and some such rules for feeds and words."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    max_by,
    reverse,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidetally.functions import clock
from tidetally.operators.numbers import line_totals, parse_tokens
from tidetally.operators.ranking import top_rows
from tidetally.operators.words import word_counts
from tidetally.session import add_library_to_worker_path
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable, UpdateFunction
from tidetally.storage.workspace import cached
from tidetally.streaming.job import StreamJob

_STREAK_STATE_COLUMNS = "cnt peak_cnt streaks longest_streak longest_start streak_start last_minute last_cnt".split()


@dataclass(frozen=True)
class Fold:
    """How a key's state follows from its new values and its old state.

    `summarise` reduces a batch to one row per key. That is an ordinary aggregation, so a key with
    a third of the batch costs no more than others. `step` gets the old state, null for a new key,
    and that row. It need not be associative. `schema` declares the keys and the state's columns.
    """

    keys: Sequence[str]
    schema: str
    summarise: Callable[[DataFrame], DataFrame]
    step: UpdateFunction


@dataclass
class FoldJob(StreamJob):
    """Applies a `Fold` to every batch. A key keeps its state through batches without input."""

    fold: Fold = field(kw_only=True)
    output_mode = "append"

    @cached_property
    def state(self) -> KeyedTable:
        """Every key's state, kept by batch in the checkpoint folder."""
        return self.state_table("fold", self.fold.schema, self.fold.keys)

    @cached_property
    def changes(self) -> BatchLog:
        """The states that each batch changed."""
        return self.output_log("changes", self.fold.schema)

    def plan(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"rows": rows}

    def publish(self, batch_id: int, rows: DataFrame) -> None:
        with cached(self.fold.summarise(rows)) as arrivals:
            changed = self.state.changes(arrivals, batch_id, self.fold.step)
            self.state.upsert(self.changes.write(changed, batch_id), batch_id)


def fold_from_function(
    keys: Sequence[str],
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
    function: Callable[[list[dict], dict | None], dict],
) -> Fold:
    """A `Fold` from a plain `function(new values, old state)`, for rules that columns cannot state.

    `combine` aggregates a batch to a few rows for each key, so that a busy key brings no more than
    a quiet one. The function gets their other columns as dicts, sorted by those columns, and the
    old state, which is None for a new key. It runs on the executors and returns the new state.
    """
    state = StructType(
        [column for column in StructType.fromDDL(schema) if column.name not in keys]
    )
    arrow_type = to_arrow_type(state)
    add_library_to_worker_path(SparkSession.active())

    def summarise(rows: DataFrame) -> DataFrame:
        combined = combine(rows)
        values = sort_array(collect_list(struct(*combined.drop(*keys).columns)))
        return combined.groupBy(*keys).agg(values.alias("values"))

    @arrow_udf(state)
    def apply(values: pa.Array, states: pa.Array) -> pa.Array:
        return pa.array(
            map(function, values.to_pylist(), states.to_pylist()), arrow_type
        )

    def step(old: Column, new: Column) -> dict[str, Column]:
        folded = apply(new["values"], old.dropFields(*keys))
        return {name: folded[name] for name in state.names}

    return Fold(keys, schema, summarise, step)


def word_streaks() -> Fold:
    """Each word's total, its busiest minute, and its streaks of consecutive minutes.

    Batches must come in order of `received_at`, but may end within a minute.
    """

    def combine(posts: DataFrame) -> DataFrame:
        return word_counts(
            posts,
            [
                clock.period_index("received_at", clock.SECONDS_PER_MINUTE).alias(
                    "minute"
                )
            ],
        )

    schema = "word string, " + ", ".join(
        f"{name} bigint" for name in _STREAK_STATE_COLUMNS
    )
    return fold_from_function(["word"], schema, combine, extend_streaks)


def extend_streaks(minutes: list[dict], old: dict | None) -> dict:
    """Fold a word's `cnt` in each new `minute`, in time order, into its state."""
    state = dict(old or dict.fromkeys(_STREAK_STATE_COLUMNS, 0))
    for counted in minutes:
        minute = counted["minute"]
        if not state["streaks"] or minute > state["last_minute"] + 1:
            state.update(streaks=state["streaks"] + 1, streak_start=minute)
        if minute != state["last_minute"]:
            state.update(last_minute=minute, last_cnt=0)
        state["cnt"] += counted["cnt"]
        state["last_cnt"] += counted["cnt"]
        state["peak_cnt"] = max(state["peak_cnt"], state["last_cnt"])
        length = minute - state["streak_start"] + 1
        if length > state["longest_streak"]:
            state.update(longest_streak=length, longest_start=state["streak_start"])
    return state


def build_feed_profile_fold() -> Fold:
    """Each feed's count of lines and of numbers, their exact sum, and its last number."""

    def summarise(lines: DataFrame) -> DataFrame:
        # One sortable number for line and position keeps the aggregation in a hash table.
        place = col("line_id").cast("decimal(19,0)") * 2**31 + col("pos")
        if_number = when(col("n").isNotNull(), place)
        return (
            parse_tokens(lines)
            .groupBy("feed_id")
            .agg(
                *line_totals(),
                F.sum(col("n").cast("decimal(28,0)")).alias("total"),
                max_by("line_id", if_number).alias("latest_line_id"),
                max_by("n", if_number).alias("latest_n"),
            )
        )

    def step(old: Column, new: Column) -> dict[str, Column]:
        sums = {
            name: zeroifnull(old[name]) + zeroifnull(new[name])
            for name in ("lines", "numbers", "total")
        }
        latest_line_id = greatest(old["latest_line_id"], new["latest_line_id"])
        is_later = new["latest_line_id"] == latest_line_id
        latest_n = when(is_later, new["latest_n"]).otherwise(old["latest_n"])
        return {**sums, "latest_line_id": latest_line_id, "latest_n": latest_n}

    schema = (
        "feed_id bigint, lines bigint, numbers bigint, total decimal(38,0),"
        " latest_line_id bigint, latest_n bigint"
    )
    return Fold(["feed_id"], schema, summarise, step)


def newest_values(size: int) -> Fold:
    """Each feed's `buffer` of its newest `size` values, oldest first, however they came."""

    def summarise(values: DataFrame) -> DataFrame:
        once = values.select("feed_id", "produced_at", "value_id", "n").distinct()
        newest = top_rows(
            once, [desc("produced_at"), desc("value_id")], size, ["feed_id"]
        )
        value = struct("produced_at", "value_id", "n")
        return newest.groupBy("feed_id").agg(collect_list(value).alias("buffer"))

    def step(old: Column, new: Column) -> dict[str, Column]:
        known = array_union(coalesce(old["buffer"], array()), new["buffer"])
        return {"buffer": reverse(F.slice(sort_array(known, asc=False), 1, size))}

    schema = "feed_id bigint, buffer array<struct<produced_at: timestamp, value_id: bigint, n: bigint>>"
    return Fold(["feed_id"], schema, summarise, step)
