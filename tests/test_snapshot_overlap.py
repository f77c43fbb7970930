"""What comparing snapshots shuffles and finds. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from tests.frames import make_df, rows
from tests.work import collect_operator_metrics, stage_counts
from tidetally.operators.ordered import MIN_SLICE_ROWS_SETTING
from tidetally.operators.snapshots import compute_overlaps
from tidetally.session import configured
from tidetally.storage.workspace import materialize

LINES_SCHEMA = "line_id bigint, conn_id bigint, value string"
ROW_COUNT = 10_000
SMALL_SLICE_CONF = {MIN_SLICE_ROWS_SETTING: "200"}


def test_single_number_lines_are_shuffled_once_and_not_rescanned_for_other_connections(
    spark,
):
    # Each snapshot has 49 numbers. Connection 0 has 20 snapshots and is sliced; the rest have two.
    records = [
        (n, max(n // 100 - 9, 0), "" if n % 50 == 49 else str(n % 50))
        for n in range(ROW_COUNT)
    ]
    lines_df = materialize(make_df(spark, LINES_SCHEMA, records))
    with configured(spark, SMALL_SLICE_CONF), stage_counts(
        spark, "shuffleWriteRecords"
    ) as shuffle_counts:
        result_df = compute_overlaps(lines_df)
        assert rows(result_df) == [
            (0, 20, 19 * 49, 49, 0),
            *((n, 2, 49, 49, 0) for n in range(1, 91)),
        ]
    assert sum(shuffle_counts) < 1.5 * ROW_COUNT
    assert (
        sum(collect_operator_metrics(result_df, "parquet", "numOutputRows"))
        < 1.5 * ROW_COUNT
    )


def test_long_lines_and_duplicates_are_aggregated_before_shuffle(spark):
    numbers = [str(n) for n in range(ROW_COUNT)]
    records = [(1, 1, " ".join(numbers)), (2, 1, ""), (3, 1, "\n".join(numbers))]
    lines_df = make_df(spark, LINES_SCHEMA, records + [(4, 2, "7")] * ROW_COUNT)
    with configured(spark, SMALL_SLICE_CONF), stage_counts(
        spark, "shuffleWriteRecords"
    ) as shuffle_counts:
        assert rows(compute_overlaps(lines_df)) == [
            (1, 2, ROW_COUNT, ROW_COUNT, 0),
            (2, 1, 0, 1, 0),
        ]
    assert max(shuffle_counts) < ROW_COUNT / 10


@pytest.mark.parametrize("slice_rows", ["1", "10000"])
def test_overlaps_handle_duplicates_nulls_and_page_boundaries(spark, slice_rows):
    min_long, max_long = str(-(2**63)), str(2**63 - 1)
    values = [
        "",
        min_long,
        "",
        "-1",
        None,
        "",
        "",
        "x",
        " ",
        str(2**63),
        "5\t",
        "",
        "+0",
        "063 63",
    ]
    values += ["", "64", "", "66\n67", "", "67", max_long, "", max_long]
    records = [
        (2 * n + bool(conn), conn, text)
        for conn in (None, 1)
        for n, text in enumerate(values)
    ]
    records += [(100, 2, None), (101, 2, "")]
    with configured(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        result = compute_overlaps(
            make_df(spark, LINES_SCHEMA, records + records[::-1])
        ).collect()
    assert sorted(map(tuple, result), key=repr) == [(1, 7, 2, 8, 2), (None, 7, 2, 8, 2)]
