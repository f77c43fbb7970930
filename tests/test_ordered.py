"""Test that sliced scans match a single window over each group and avoid oversized slices."""

from __future__ import annotations

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    spark_partition_id,
    timestamp_micros,
)

from tests.frames import make_df, rows
from tidetally.operators import ordered
from tidetally.operators.spreading import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    explode_range,
)
from tidetally.session import configured

SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture(autouse=True)
def small_slices(spark):
    with configured(spark, {ordered.MIN_SLICE_ROWS_SETTING: "1"}):
        yield


def make_skewed_rows(count):
    rng = Random(count)
    positions = rng.sample(range(-(10**15), 10**15), count)
    keys = ["hot"] * 10 + ["warm"] * 6 + list("abcdefxyz")
    return [
        (rng.choice(keys), position, rng.randrange(-5, 9)) for position in positions
    ]


def groups(records):
    return [
        list(group) for _, group in groupby(sorted(records), key=lambda row: row[0])
    ]


@pytest.mark.parametrize("count", [0, 1, 7, 2000])
def test_scan_measures_match_reference_implementation(spark, count):
    records = make_skewed_rows(count)
    df = make_df(spark, SCHEMA, records)
    value_col = col("value")
    result_df = ordered.scan(
        df,
        ordered.sampled_order(df, ["place"], "key"),
        number=ordered.row_number(),
        so_far=ordered.running_sum(value_col),
        greatest=ordered.greatest_before(value_col),
        following=ordered.following(value_col),
        total=ordered.group_sum(value_col),
    )
    expected = []
    for group in groups(records):
        values = [row[2] for row in group]
        measures = zip(
            accumulate(values), [None, *accumulate(values, max)], [*values[1:], None]
        )
        expected += [
            (*group[i], i + 1, *stats, sum(values)) for i, stats in enumerate(measures)
        ]
    assert rows(result_df) == expected


@pytest.mark.parametrize("fall", [0, 12])
def test_runs_are_numbered_across_slice_boundaries(spark, fall):
    records = make_skewed_rows(2000)
    df = make_df(spark, SCHEMA, records)
    order = ordered.sampled_order(df, ["place"], "key")
    runs_df = ordered.with_run_number(
        df, order, col("value"), lambda prev, curr: prev - curr > fall
    )
    expected = []
    for group in groups(records):
        run_starts = [1] + [
            prev[2] - curr[2] > fall for prev, curr in zip(group, group[1:])
        ]
        expected += [
            (*row, run_number) for row, run_number in zip(group, accumulate(run_starts))
        ]
    assert rows(runs_df) == expected


@pytest.mark.parametrize("key", ["key", None])
def test_skewed_group_is_split_across_slices(spark, key):
    df = make_df(spark, SCHEMA, make_skewed_rows(20_000))
    order = ordered.sampled_order(df, ["place"], key)
    slice_sizes_df = order.sliced(df).groupBy(*order.slice_keys).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 20_000 / 7


def test_settings_are_joined_to_each_slice_once(spark):
    records = make_skewed_rows(2000)
    df = make_df(
        spark, SCHEMA, records + [(None, position, 0) for position in range(500)]
    )
    settings_df = make_df(
        spark, "key string, size bigint", [("hot", 1), ("a", 2), ("absent", 3)]
    )
    joined_df = ordered.sampled_order(df, ["place"], "key").join_settings(
        df, settings_df
    )
    sizes = {"hot": 1, "a": 2}
    expected = sorted(
        (position, sizes[key]) for key, position, _ in records if key in sizes
    )
    assert rows(joined_df.select("place", "size")) == expected


def test_slicing_at_extreme_timestamps_preserves_all_rows(spark):
    timestamp_col = timestamp_micros((col("id") - 500) * 10**15 + 1)
    df = spark.range(1000).select(
        (col("id") % 2).alias("key"), "id", timestamp_col.alias("at")
    )
    order = ordered.sampled_order(df, ["at"], "key")
    joined_df = order.join_settings(df, spark.range(2).toDF("key"))
    numbered_df = ordered.scan(joined_df, order, place=ordered.row_number())
    assert rows(numbered_df.select("id", "place")) == [
        (n, n // 2 + 1) for n in range(1000)
    ]


def test_long_range_is_fully_exploded_across_partitions(spark):
    ranges_df = make_df(
        spark, "id bigint, a bigint, b bigint", [(1, -3, 99_996), (2, 5, 5), (3, 5, 4)]
    )
    exploded_df = explode_range(ranges_df, col("a"), col("b"), "n", ["id"])
    stats_df = exploded_df.groupBy("id").agg(
        F.count("*"), count_distinct("n"), F.min("n"), F.max("n")
    )
    assert rows(stats_df) == [(1, 100_000, 100_000, -3, 99_996), (2, 1, 1, 5, 5)]
    assert exploded_df.select(spark_partition_id()).distinct().count() == 4


@pytest.mark.parametrize(
    "limit, join", [("1000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, capsys, limit, join):
    with configured(spark, {BROADCAST_BYTES_SETTING: limit}):
        spark.range(100).join(broadcast_if_small(spark.range(10)), "id").explain()
    assert join in capsys.readouterr().out
