"""Buffers, outages, deadlines and payloads. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, least, lit, timestamp_millis, unix_seconds

from tests.awkward_tables import at
from tests.frames import make_df, rows
from tidetally.operators import buffers, deadlines, delivery, payloads
from tidetally.sources.tables import SCHEMAS

FEED_SETTINGS_SCHEMA = "feed_id bigint, buffer_size bigint, send_ms bigint"


@pytest.mark.parametrize("size", [1, 2, 256, 300])
def test_buffers_span_block_boundaries(spark, size):
    values_df = make_df(
        spark, SCHEMAS["feed_values"], [(n, 1, at(n // 3), n) for n in range(700)]
    )
    result_df = buffers.last_values(
        values_df, make_df(spark, FEED_SETTINGS_SCHEMA, [(1, size, 1)])
    )
    expected_buffers = (
        ",".join(map(str, range(max(n - size + 1, 0), n + 1))) for n in range(700)
    )
    assert rows(result_df) == [
        (n, 1, buffer) for n, buffer in enumerate(expected_buffers)
    ]


def test_snapshots_repeat_unchanged_buffer_and_skip_evicted_values(spark):
    events = [(0.5, 10), (2.1, 11), (2.2, 12), (2.3, 13), (4, 14)]
    values_df = make_df(
        spark, SCHEMAS["feed_values"], [(n, 1, at(second), n) for second, n in events]
    )
    snapshots_df = buffers.compute_periodic_snapshots(
        values_df, make_df(spark, FEED_SETTINGS_SCHEMA, [(1, 2, 1000)])
    )
    actual = rows(snapshots_df.select(unix_seconds("tick"), "pos", "n"))
    assert actual == [
        (1, 1, 10),
        (2, 1, 10),
        (3, 1, 12),
        (3, 2, 13),
        (4, 1, 13),
        (4, 2, 14),
    ]


def test_outage_interval_includes_start_and_excludes_end(spark):
    attempts = [(0, 5, "eof"), (5, 10, None), (2, 3, "eof"), (10, 30, "refused")]
    attempts += [
        (20, 20, "refused"),
        (15, 15, "eof"),
        (20, 25, "eof"),
        (40, 40, "refused"),
    ]
    schema = (
        "feed_id bigint, opened_at timestamp, closed_at timestamp, end_reason string"
    )
    connections_df = make_df(
        spark,
        schema,
        [(1, at(start), at(end), reason) for start, end, reason in attempts],
    )
    values = [(second, 1, at(second), 0) for second in (9, 10, 19, 19, 20, 30)]
    outages_df = delivery.find_outages(
        connections_df, make_df(spark, SCHEMAS["feed_values"], values)
    )
    assert rows(
        outages_df.select([col(name).cast("bigint") for name in outages_df.columns])
    ) == [(1, 10, 20, 1, 2)]


def test_matches_repeated_value_without_join_fan_out(spark):
    timestamps_df = spark.range(100_000).withColumn("at", timestamp_millis("id"))
    values_df = timestamps_df.selectExpr(
        "id AS value_id", "1 AS feed_id", "0 AS n", "at AS produced_at"
    )
    lines_df = timestamps_df.selectExpr(
        "id AS line_id", "1 AS feed_id", "'0' AS value", "at AS received_at"
    )
    matched_df = deadlines.match(
        deadlines.events(values_df, lines_df), deadline_seconds=10
    )
    is_correct = col("deliveries") == least(lit(10_001), 100_000 - col("value_id"))
    assert rows(matched_df.groupBy(is_correct).count()) == [(True, 100_000)]


def test_decode_classifies_messages_and_flags_malformed_payloads(spark):
    valid_payload_kinds = {
        ' {"id":1,"text":""}\r\n': "post",
        '{"id":-0,"text":"a","x":{"k":1,"k":2}}': "post",
        '{"id":1,"text":"a","delete":{"id":2}}': "post",
        '{"id":1.0,"text":"a","delete":{"id":2}}': "delete",
        '{"delete":{"id":"2"},"limit":{"missed":0}}': "limit",
        '{"id":1,"text":"a","user":{"id":5,"x":1,"x":2}}': "post",
        '{"user":[{"id":5}],"id":1,"text":"a"}': "post",
        '{"delete":{"id":3,"u":1,"u":1}}': "delete",
        "": "keep_alive",
    }
    malformed_payloads = [
        None,
        " ",
        '{"id":1,"text":"a"} x',
        '{"delete":{"id":3}} x',
        '[{"delete":{"id":3}}]',
        '{"delete":[{"id":3}]}',
        '{"delete":"{\\"id\\":3}"}',
        '{"id":1,"text":"a"},{"id":2,"text":"b"}',
        '{"id":1,"text":"a"}],"seal":"0"}',
        '{"id":1,"text":"a"}],"other":[1',
        '{}],"listed":[{},{"id":1,"text":"a"}',
        '{"id":1,"text":"a","lang":"\\q"}',
        '{"id":1,"lang":"\\q,"text":"a"}',
        '{"id":1,"text":"a","user":{"id":01}}',
        '{"id":1,"text":"a","user":{"id":tru}}',
        '{"id":1,"text":"a",}',
        '{"id":1,"text":"a","x":NaN}',
        '{"id":1,"text":"a","x":"\\q"}',
        '{"id":1,"text":"raw\ttab"}',
        '{"id":01,"text":"a"}',
        '{"id":1e3,"text":"a"}',
        '{"id":1,"text":5}',
        '{"ID":1,"text":"a"}',
        '{"quoted":{"id":1,"text":"a"}}',
    ]
    expected = valid_payload_kinds | dict.fromkeys(malformed_payloads, "bad")
    decoded_df = payloads.decode(
        make_df(spark, "payload string", [(line,) for line in expected])
    )
    assert dict(decoded_df.select("payload", "kind").collect()) == expected
