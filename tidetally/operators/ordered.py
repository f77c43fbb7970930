"""Skew-resistant running aggregates, lead values and run numbering over ordered groups.

A window function processes a whole group in one task, which fails when one feed holds a third of
the rows or the group is the whole table. This module range-partitions large groups into *slices*.
The window runs within each slice, and a second window over one summary row per slice computes the
carry-over from other slices. Slice boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

import json
import operator
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tidetally.functions.clock import floor_div
from tidetally.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.tidetally.minSliceRows"
_MIN_SLICE_ROWS = 10_000
# Slices are hash-partitioned, so many slices are needed to keep the partitions balanced.
_SLICES_PER_PARTITION = 4
_SLICES_ON_SMALL_CLUSTER = 128
_SAMPLES_PER_SLICE = 20
_SLICE = "_slice"

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class Order:
    """Specification of how each group's rows are sorted and split into slices.

    A row's slice ID starts at 0 and is updated by each of the `slicing_steps` in turn. `is_cut`
    is true for rows whose group spans multiple slices.
    """

    keys: tuple[str, ...]
    by: tuple[str, ...]
    slicing_steps: Sequence[Column]
    is_cut: Column
    slices_of_group: Column | None = None

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE]

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.by)

    @property
    def across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column, unless `join_settings` has already added it."""
        if _SLICE not in df.columns:
            for step in (lit(0), *self.slicing_steps):
                df = df.withColumn(_SLICE, step)
        return df

    def join_settings(self, df: DataFrame, settings: DataFrame) -> DataFrame:
        """Inner-join one row of settings per group before a `scan` with this order.

        The settings are replicated to each slice of their group, so the join has no hot key and
        shares its shuffle with the scan.
        """
        replicated = settings.withColumn(_SLICE, explode(self.slices_of_group))
        return self.sliced(df).join(replicated, self.slice_keys)


def sequential_order(step_col: str, steps_per_slice: int = 1024) -> Order:
    """Build the order for a table that has at most one row per numbered batch or period."""
    return Order(
        (), (step_col,), [floor_div(col(step_col), steps_per_slice)], lit(True)
    )


def sampled_order(df: DataFrame, by: Sequence[str], key: str | None = None) -> Order:
    """Build an ascending order within each `key`, sampling boundaries for evenly sized slices.

    The sort columns are read twice, so `df` should be materialized. The order is also valid for
    any DataFrame derived from `df`. The sample size depends on the cluster, not on the data.
    """
    keys = (key,) if key else ()
    sort_keys = df.select(*keys, *by)
    boundaries = _sample_cuts(sort_keys)
    if key is None:
        is_cut = lit(True)
        return Order(
            keys, tuple(by), _search_steps(boundaries, sort_keys.schema, is_cut), is_cut
        )

    # A group with fewer than two boundaries is smaller than two slices and need not be split.
    boundary_keys = [boundary.get(key) for boundary in boundaries]
    is_cut = col(key).isin(
        [value for value, count in Counter(boundary_keys).items() if count > 1]
    )
    key_array = _array_literal(boundary_keys, sort_keys.schema[key].dataType)
    first_slice = size(
        F.filter(key_array, lambda value: value.isNull() | (value < col(key)))
    )
    last_slice = size(
        F.filter(key_array, lambda value: value.isNull() | (value <= col(key)))
    )
    slice_ids = when(is_cut, sequence(first_slice, last_slice)).otherwise(array(lit(0)))
    return Order(
        keys,
        tuple(by),
        _search_steps(boundaries, sort_keys.schema, is_cut),
        is_cut,
        slice_ids,
    )


@dataclass(frozen=True)
class Measure:
    """A window function decomposed so that it can be evaluated per slice.

    `over_rows` runs within a slice. `summarise` aggregates a slice's values, given their sort keys,
    and `over_slices` computes each slice's carry-over from the summaries. `combine` merges the
    carry-over with the slice-local result when both are non-null.
    """

    value: Column
    over_rows: _WindowFunction
    summarise: Callable[[Column, Column], Column]
    over_slices: _WindowFunction
    combine: Callable[[Column, Column], Column]


def running_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    include_own: bool = True,
) -> Measure:
    """Return a measure for an associative aggregate from the start of the group up to each row."""
    return Measure(
        value,
        over_rows=_cumulative_window(
            aggregate, Window.currentRow if include_own else -1
        ),
        summarise=lambda values, _: aggregate(values),
        over_slices=_cumulative_window(aggregate, -1),
        combine=combine,
    )


def running_sum(value: Column) -> Measure:
    """Return a measure for the group's cumulative sum, including the current row."""
    return running_aggregate(value, F.sum, operator.add)


def row_number() -> Measure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def greatest_before(value: Column) -> Measure:
    """Return a measure for the maximum over the group's preceding rows, null if there is none."""
    return running_aggregate(value, F.max, greatest, include_own=False)


def following(value: Column) -> Measure:
    """Return a measure for the lead of a non-nullable `value`, null on the group's last row."""

    def lead(values: Column, window: WindowSpec) -> Column:
        return F.lead(values).over(window)

    return Measure(value, lead, min_by, lead, combine=lambda _, local: local)


def group_sum(value: Column) -> Measure:
    """Return a measure for the sum over the whole group, repeated on each row."""
    total = _cumulative_window(F.sum, Window.unboundedFollowing)
    return Measure(
        value,
        total,
        lambda values, _: F.sum(values),
        total,
        combine=lambda carry, _: carry,
    )


def scan(df: DataFrame, order: Order, **measures: Measure) -> DataFrame:
    """Add one column for each measure, evaluated over the rows in the given order."""
    sliced = order.sliced(df)
    sort_key = struct(*order.by)
    summary_cols = []
    carry_cols = []
    local_cols = {}
    result_cols = {}
    for name, measure in measures.items():
        carry = col("_carried")[name]
        local = col(name)
        summary_cols.append(measure.summarise(measure.value, sort_key).alias(name))
        carry_cols.append(measure.over_slices(local, order.across_slices).alias(name))
        local_cols[name] = measure.over_rows(measure.value, order.within_slice)
        result_cols[name] = coalesce(measure.combine(carry, local), carry, local)

    carry_df = (
        sliced.filter(order.is_cut)
        .groupBy(*order.slice_keys)
        .agg(*summary_cols)
        .select(*order.slice_keys, struct(*carry_cols).alias("_carried"))
    )
    return (
        sliced.withColumns(local_cols)
        .join(carry_df, order.slice_keys, "left")
        .withColumns(result_cols)
        .drop(_SLICE, "_carried")
    )


def with_run_number(
    df: DataFrame,
    order: Order,
    value: Column,
    breaks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a 1-based `run_no`. A new run starts wherever `breaks(previous value, value)` is true."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    previous = lag(value).over(order.within_slice)
    flagged = (
        order.sliced(df)
        .withColumn("_previous", previous)
        .withColumn("_breaks", breaks(col("_previous"), value))
    )

    sort_key = struct(*order.by)
    boundary_break = when(breaks(col("last_before"), col("first")), 1).otherwise(0)
    cumulative_breaks = F.sum(boundary_break + col("inside"))
    carry_df = (
        flagged.filter(order.is_cut)
        .groupBy(*order.slice_keys)
        .agg(
            min_by(value, sort_key).alias("first"),
            max_by(value, sort_key).alias("last"),
            count_if("_breaks").alias("inside"),
        )
        .withColumn("last_before", lag("last").over(order.across_slices))
        .withColumn(
            "through", cumulative_breaks.over(order.across_slices.rowsBetween(*frame))
        )
        .select(*order.slice_keys, (col("through") - col("inside")).alias("_carried"))
    )
    local_breaks = count_if("_breaks").over(order.within_slice.rowsBetween(*frame))
    return (
        flagged.withColumn("run_no", local_breaks + 1)
        .join(carry_df, order.slice_keys, "left")
        .withColumn("run_no", col("run_no") + coalesce("_carried", lit(0)))
        .drop(_SLICE, "_previous", "_breaks", "_carried")
    )


def _cumulative_window(
    aggregate: Callable[[Column], Column], frame_end: int
) -> _WindowFunction:
    frame = (Window.unboundedPreceding, frame_end)
    return lambda values, window: aggregate(values).over(window.rowsBetween(*frame))


def _sample_cuts(sort_keys: DataFrame) -> list[dict]:
    """Sample evenly spaced slice boundaries and return them in ascending order as JSON values."""
    spark = sort_keys.sparkSession
    row_count = max(sort_keys.count(), 1)
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    max_slices = max(
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark), _SLICES_ON_SMALL_CLUSTER
    )
    num_slices = max(2, min(row_count // min_slice_rows, max_slices))
    stride = max(1, min(_SAMPLES_PER_SLICE, row_count // num_slices))
    sample = sort_keys.sample(min(1.0, stride * num_slices / row_count), seed=0)
    sorted_sample = sort_array(collect_list(struct(*sort_keys.columns)))
    boundaries = F.filter(sorted_sample, lambda _, index: (index + 1) % stride == 0)
    return json.loads(sample.agg(to_json(boundaries)).first()[0])


def _search_steps(
    boundaries: list[dict], schema: StructType, is_cut: Column
) -> list[Column]:
    """Build an unrolled binary search counting the boundaries at or before a row, one bit per step.

    Separate projections benefit from code generation; a loop in a higher-order function would not.
    """
    sort_key, steps = struct(*schema.names), []
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = _array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], schema)
        in_upper_half = is_cut & (get(midpoints, _SLICE) <= sort_key)
        steps.append(2 * col(_SLICE) + when(in_upper_half, 1).otherwise(0))
    return steps


def _array_literal(values: list, element_type: DataType) -> Column:
    """Encode a large array as a single literal, since `lit` builds one expression per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))
