"""Test the physical plan properties that scalability depends on."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tidetally.operators.ranking import top_words
from tidetally.operators.words import word_counts
from tidetally.plans.catalog import QUERIES
from tidetally.session import configured
from tidetally.sources import tables
from tidetally.storage import workspace
from tidetally.storage.folders import get_size_bytes
from tidetally.storage.keyed_table import add_count
from tidetally.streaming.folds import Fold, FoldJob
from tidetally.streaming.recent_words import SlidingCountsJob


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("parsed_numbers", 0),
        ("post_words", 0),
        ("keyword_filter", 0),
        ("batch_word_counts", 1),
        ("approx_feed_distinct", 1),
        ("running_word_counts", 2),
        ("feed_distinct_counts", 2),
        ("strict_distinct_count", 2),
        ("feed_delivery_audit", 2),
        ("flooded_words", 2),
        ("sliding_distinct_numbers", 3),
        ("trending_words", 3),
    ],
)
def test_plan_has_expected_shuffles_and_partial_aggregation(
    spark, small_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange") == shuffles
    assert not shuffles or "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


def test_word_count_reads_only_text_column(spark, small_dir, plan_of):
    plan = plan_of(top_words(word_counts(tables.read_table(spark, small_dir, "posts"))))
    assert "ReadSchema: struct<text:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_grouped_ranking_applies_limit_before_shuffle(spark, small_dir, plan_of):
    counts_df = word_counts(tables.read_table(spark, small_dir, "posts"), ["lang"])
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(top_words(counts_df, keys=["lang"]))
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("batch_input_counts", "feed_lines"),
        ("running_top_words", "posts"),
        ("document_word_ranking", "documents"),
        ("keyword_expansion", "posts"),
    ],
)
def test_large_table_is_scanned_once(
    spark, small_dir, plan_of, monkeypatch, name, table
):
    steps, save = [], workspace.save
    monkeypatch.setattr(
        workspace, "save", lambda df, path: steps.append(df) or save(df, path)
    )
    steps.append(QUERIES[name](spark, small_dir))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert sum(plan_of(step).count(f"/{table}.parquet") for step in steps) == 1


def test_text_is_tokenized_once_before_window_expansion(
    spark, small_dir, plan_of, job_folders
):
    posts_df = tables.read_table(spark, small_dir, "posts")
    counts = SlidingCountsJob(spark, *job_folders).plan(posts_df)
    downstream_plan, _, upstream_plan = plan_of(counts["changed"]).partition(
        "explode(sequence("
    )
    assert (downstream_plan.count("split("), upstream_plan.count("split(")) == (0, 1)


def count_scanned_rows(df):
    """Execute the query and return the number of rows read by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_single_key_batch_reads_and_writes_small_fraction_of_state(spark, job_folders):
    fold = Fold(["id"], "id bigint, cnt bigint", lambda counts_df: counts_df, add_count)
    job = FoldJob(spark, *job_folders, fold=fold)
    all_keys_df = spark.range(400_000).selectExpr("id", "1L AS cnt")
    single_key_df = all_keys_df.filter("id = 7")
    job.publish(0, all_keys_df)
    job.publish(1, single_key_df)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            0
            < count_scanned_rows(job.state.changes(single_key_df, 1, add_count))
            < 20_000
        )
    assert job.state.read(matching=single_key_df).collect() == [(7, 2)]
    base_dir, delta_dir = sorted(Path(job.state.path).iterdir())
    assert (
        get_size_bytes(spark, str(delta_dir))
        < get_size_bytes(spark, str(base_dir)) / 100
    )
