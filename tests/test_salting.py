"""Test that salted joins match unsalted joins and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tidetally.models import relevance
from tidetally.operators.salting import join_endpoints, join_salted, with_group_totals
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.session import configured

PAIR_COUNT = 3000


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def pairs(spark):
    """Return skewed pairs: a third have `low` = 0, a third have `high` = 0, one has null `low`."""
    low_expr = "nullif(if(id % 3 = 0, 0, id), 5) AS low"
    return spark.range(PAIR_COUNT).selectExpr(low_expr, "if(id % 3 = 1, 0, id) AS high")


def names(spark, key):
    return spark.range(0, PAIR_COUNT, 2).selectExpr(
        f"id AS {key}", f"hex(id) AS {key}_name"
    )


def collect_row_counts(df):
    return Counter(df.select(sorted(df.columns)).collect())


def max_partition_rows(df):
    return max(Counter(df.select(spark_partition_id()).collect()).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_spreads_hot_key_across_partitions(spark, pairs, how):
    unsalted_df = pairs.join(names(spark, "low"), "low", how)
    salted_df = join_salted(pairs, names(spark, "low"), "low", "high", how)
    assert collect_row_counts(salted_df) == collect_row_counts(unsalted_df)
    assert (
        max_partition_rows(salted_df) < PAIR_COUNT / 6 < max_partition_rows(unsalted_df)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_endpoints_handles_skew_on_both_keys(spark, pairs, how):
    lookups = {key: names(spark, key) for key in ("low", "high")}
    unsalted_df = pairs.join(lookups["low"], "low", how).join(
        lookups["high"], "high", how
    )
    salted_df = join_endpoints(pairs, lookups, how)
    assert collect_row_counts(salted_df) == collect_row_counts(unsalted_df)
    assert (
        max_partition_rows(salted_df) < PAIR_COUNT / 6 < max_partition_rows(unsalted_df)
    )


def test_group_total_is_added_to_every_row_of_skewed_group(pairs):
    totals_df = with_group_totals(pairs, "low", "high", [count("*").alias("size")])
    assert collect_row_counts(totals_df.filter("low = 0").select("size")) == {
        (PAIR_COUNT // 3,): PAIR_COUNT // 3
    }
    assert max_partition_rows(totals_df) < PAIR_COUNT / 6


def test_scores_match_with_and_without_broadcast(spark):
    examples_df = spark.range(300).selectExpr(
        "id DIV 3 AS post_id",
        "true AS is_match",
        "if(id % 3 = 0, '', string(id)) AS word",
    )
    vocabulary_df = examples_df.filter("post_id < 50").select("word").distinct()
    model_df = vocabulary_df.withColumn("weight", F.hash("word").cast("bigint") % 1000)
    broadcast_scores = collect_row_counts(relevance.score(examples_df, model_df))
    with configured(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert (
            collect_row_counts(relevance.score(examples_df, model_df))
            == broadcast_scores
        )
