"""Tests that compare queries on small synthetic inputs with hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import unix_seconds

from tests.awkward_tables import at, write_tables
from tests.frames import rows
from tidetally.plans.catalog import QUERIES


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that collects a query on given tables, with timestamps as epoch seconds."""

    def run_query(name, **tables):
        result = QUERIES[name](spark, write_tables(tmp_path, tables, files=1))
        timestamp_cols = {
            column for column, dtype in result.dtypes if dtype == "timestamp"
        }
        return rows(
            result.withColumns(
                {column: unix_seconds(column) for column in timestamp_cols}
            )
        )

    return run_query


def lines(*values):
    """Build one connection's lines, a second apart, in reverse order with line 0 duplicated."""
    records = [
        dict(line_id=index, feed_id=1, conn_id=1, received_at=at(index), value=value)
        for index, value in enumerate(values)
    ]
    return records[::-1] + records[:1]


def post(text, second=0, post_id=1, author_id=None):
    return dict(post_id=post_id, received_at=at(second), author_id=author_id, text=text)


def test_only_empty_line_terminates_snapshot(result_of):
    received = lines("5", " ", None, "x +4", "", "", "9")
    assert result_of("snapshot_reassembly", feed_lines=received) == [
        (1, 1, 0, 2, 5, 4, True),
        (1, 2, 5, 0, None, None, True),
        (1, 3, 6, 1, 9, 9, False),
    ]


def test_snapshot_overlap_uses_previous_snapshot_with_numbers(result_of):
    received = lines("1 2 2", "", "x", "", "2 3", "", "4", "", "6 7")
    assert result_of("snapshot_overlap", feed_lines=received) == [(1, 4, 1, 6, 1)]


def test_latency_is_measured_from_first_production_to_first_arrival(result_of):
    produced = [(10, 0.5), (10, 0.9), (11, 0), (12, 0), (13, 0), (99, 0)]
    values = [
        dict(value_id=value_id, feed_id=1, produced_at=at(second), n=n)
        for value_id, (n, second) in enumerate(produced)
    ]
    received = lines("10", "11", "12 10", "13 77")
    latencies = result_of("delivery_latency", feed_values=values, feed_lines=received)
    assert latencies == [(1, 4, 1_000_000, 3_000_000, 3_000_000)]


def test_gap_size_can_exceed_bigint_range(result_of):
    received = lines(str(-(2**63)), "63 64 066", "2.5")
    assert result_of("number_gaps", feed_lines=received) == [
        (1, 1 - 2**63, 62, 2**63 + 62),
        (1, 65, 65, 1),
    ]


def test_distinct_numbers_are_split_into_parts_by_range(result_of):
    assert result_of(
        "distinct_numbers_parts", feed_lines=lines("65536 -1", "65535 0 x")
    ) == [
        (1, -1, 1, "-1"),
        (1, 0, 2, "0, 65535"),
        (1, 1, 1, "65536"),
    ]


def test_trend_baseline_is_immediately_preceding_period(result_of):
    posts = [post("a b", 599), post("a a a b c", 600), post("a", 1800)]
    assert result_of("trending_words", posts=posts) == [
        (0, 1, "a", 1, 0, 2.0),
        (0, 2, "b", 1, 0, 2.0),
        (600, 1, "a", 3, 1, 2.0),
        (600, 2, "c", 1, 0, 2.0),
        (1800, 1, "a", 1, 0, 2.0),
    ]


def test_rare_phrases_contribute_to_lift_of_frequent_phrases(result_of):
    posts = [post("a b")] * 5 + [post("a c b"), post("d e"), post("a"), post("b")]
    assert result_of("frequent_phrases", posts=posts) == [
        ("a", "b", 5, pytest.approx(5 * 8 / 36))
    ]


def test_flooded_words_require_majority_of_occurrences_from_one_author(result_of):
    posts = [
        post("a " * 11 + "b " * 10 + "c " * 19, author_id=7),
        post("a b d d " * 10),
    ]
    assert result_of("flooded_words", posts=posts) == [("a", 21, 7, 11)]


def test_timeline_counts_post_once_per_matching_keyword(result_of):
    posts = [
        post("GO, on", 59, post_id=1, author_id=7),
        post("GO, on", 60, post_id=1, author_id=7),
        post("go", 1, post_id=2),
        post("go_on STRASSE straßen", 2, post_id=3),
    ]
    tracks = [
        dict(track_id=1, keywords="go,Go,,straße"),
        dict(track_id=2, keywords="go"),
    ]
    timeline = result_of("keyword_timeline", posts=posts, keyword_tracks=tracks)
    assert timeline == [("Go", 0, 2, 1), ("go", 0, 2, 1)]
