"""Test table storage under retries, interrupted writes and compaction."""

from __future__ import annotations

import json
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, unix_seconds

from tests.awkward_tables import at
from tests.frames import make_df, rows
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.registries import NumberRegistry, PostStore
from tidetally.session import configured
from tidetally.sources.tables import SCHEMAS
from tidetally.storage import folders, workspace
from tidetally.storage.batch_log import BatchLog, HourlyArchive
from tidetally.storage.keyed_table import KeyedTable

PAIRS_SCHEMA = "key bigint, value bigint"


def test_keyed_table_matches_dict_across_retries_and_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["key"], compact_after=2, keep_merges=2
    )
    rng, expected = Random(3), {}
    assert rows(table.read()) == []
    for version in range(8):
        changes = {key: rng.choice([None, version]) for key in rng.sample(range(8), 4)}
        for _ in range(1 + version % 2):
            table.upsert(
                make_df(spark, PAIRS_SCHEMA, changes.items()),
                version,
                col("value").isNull(),
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert rows(table.read()) == sorted(expected.items())
    assert min(path.name for path in tmp_path.iterdir()) == "000000000003-whole"


def test_compaction_skips_much_larger_commit_and_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["key"], compact_after=2, keep_merges=2
    )
    table.upsert(spark.range(50_000).selectExpr("id AS key", "id AS value"), 0)
    for version in (1, 2, 3, 3, 4, 5):
        changes_df = make_df(spark, PAIRS_SCHEMA, [(version, None), (0, version)])
        table.upsert(changes_df, version, col("value").isNull())
    retained_commits = sorted(path.name[11:] for path in tmp_path.iterdir())
    assert retained_commits == ["0-whole", "3-since-1", "4-since-4", "5-since-1"]
    assert rows(table.read().filter("key < 7")) == [(0, 5), (6, 6)]


def test_incomplete_commit_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"])
    table.upsert(make_df(spark, PAIRS_SCHEMA, [(1, 1)]), 0)
    failing_df = spark.range(1).select(
        col("id").alias("key"), expr("1 div id").alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, 1)
    assert (rows(table.read()), table.next_version()) == ([(1, 1)], 1)


def test_cleanup_preserves_commits_from_previous_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"]).replace(
        make_df(spark, PAIRS_SCHEMA, []), 0
    )
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["key"], keep_merges=2)
    for version in (1, 2, 3):
        table.replace(make_df(spark, PAIRS_SCHEMA, [(1, version)]), version)
    assert sorted(int(path.name[:12]) for path in tmp_path.iterdir()) == [0, 2, 3]


def test_retried_batch_overwrites_only_its_own_output(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "n bigint")
    assert rows(log.read()) == rows(log.latest()) == []
    for batch_id, n in [(9, 1), (10, 2), (10, 3)]:
        log.write(make_df(spark, "n bigint", [(n,)]), batch_id)
    assert (rows(log.read()), rows(log.latest())) == ([(1, 9), (3, 10)], [(3,)])
    assert (rows(log.previous(0)), rows(log.previous(10))) == ([], [(1,)])
    with pytest.raises(FileNotFoundError):
        log.previous(9)


def test_archive_keeps_first_occurrence_in_hourly_partition(spark, tmp_path):
    schema = "id bigint, at timestamp"
    archive = HourlyArchive(spark, str(tmp_path / "archive"), schema, ["id"], "at")
    batches = [
        (0, []),
        (1, [1, 1, -1]),
        (2, [2, 1]),
        (2, [2, 1]),
        (3, []),
        (4, [-1, 0]),
    ]
    for batch_id, ids in batches:
        archive.append_new(
            make_df(spark, schema, [(n, at(n * 3000)) for n in ids]), batch_id
        )
    stored_df = archive.read().select("id", "hour", "batch_id")
    assert rows(stored_df) == [(-1, -1, 1), (0, 0, 4), (1, 0, 1), (2, 1, 2)]


def make_feed_lines(spark, *hours):
    records = [(hour, 1, 1, at(hour * 3600), f"7 7 {hour}") for hour in hours]
    return make_df(spark, SCHEMAS["feed_lines"], records * 2)


def collect_registry_rows(registry):
    time_cols = (unix_seconds(name) for name in ("first_seen", "last_seen"))
    return rows(registry.read().select("n", *time_cols, "occurrences"))


def test_merge_handles_duplicate_overlapping_and_out_of_order_loads(spark, tmp_path):
    for hours in [(2,), (0,), (2,), (0, 1), ()]:
        registry = NumberRegistry(spark, str(tmp_path))
        registry.merge(make_feed_lines(spark, *hours))
    expected = [(0, 0, 0, 1), (1, 3600, 3600, 1), (2, 7200, 7200, 1), (7, 0, 7200, 6)]
    assert collect_registry_rows(registry) == expected


def test_merge_skips_already_merged_hours_without_broadcast(spark, tmp_path):
    registry = NumberRegistry(spark, str(tmp_path))
    with configured(spark, {BROADCAST_BYTES_SETTING: "0"}):
        registry.merge(make_feed_lines(spark, 1))
        registry.merge(make_feed_lines(spark, 0, 1))
    assert collect_registry_rows(registry) == [
        (0, 0, 0, 1),
        (1, 3600, 3600, 1),
        (7, 0, 3600, 4),
    ]


def test_merge_can_be_retried_after_failure_before_commit(spark, tmp_path, monkeypatch):
    registry = NumberRegistry(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=OSError))
        registry.merge(make_feed_lines(spark, 0))
    registry.merge(make_feed_lines(spark, 1))
    registry.merge(make_feed_lines(spark, 0))
    assert collect_registry_rows(registry) == [
        (0, 0, 0, 1),
        (1, 3600, 3600, 1),
        (7, 0, 3600, 4),
    ]


def test_post_store_preserves_deletions_and_keeps_latest_version(spark, tmp_path):
    # These messages are synthetic.
    early = [
        (1, {"id": 1, "text": "old"}),
        (2, {"id": 2, "text": "x"}),
        (3, {"delete": {"id": 3}}),
    ]
    late = [
        (4, {"id": 1, "text": "new"}),
        (5, {"delete": {"id": 2}}),
        (6, {"id": 3, "text": "x"}),
    ]
    store = PostStore(spark, str(tmp_path))
    for batch in (early, late, early):
        payloads = [(seq, at(seq), json.dumps(message)) for seq, message in batch]
        store.merge(make_df(spark, SCHEMAS["post_payloads"], payloads))
    assert rows(store.read().select("post_id", "text")) == [(1, "new")]


def test_intermediate_tables_are_written_to_shared_directory(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    before = workspace.materialize(spark.range(1)).inputFiles()
    with workspace.scratch_tables():
        within = workspace.materialize(spark.range(1)).inputFiles()
    after = workspace.materialize(spark.range(1)).inputFiles()
    still_exists = [
        folders.exists(spark, files[0]) for files in (before, within, after)
    ]
    assert still_exists == [True, False, True]


def test_scratch_path_falls_back_to_temp_directory_only_in_local_mode():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "local[2]"
    assert workspace.new_scratch_path(session, "table").startswith("file:")
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(session, "table")
