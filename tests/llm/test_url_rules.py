"""Test Bloom filter cascades and the URL rules built on them. All URLs are synthetic."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import col, concat, lit

from tests.frames import make_df, rows
from tests.llm.samples import collect_sorted
from tidetally.llm import queries, queries_sql
from tidetally.llm.bloom_cascade import build_cascade
from tidetally.llm.url_rules import apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def test_cascade_is_exact_despite_high_first_level_false_positive_rate(spark):
    universe_df = spark.range(30_000).select(
        "id", concat(lit("host"), "id").alias("key")
    )
    is_member = col("id") % 30 == 0
    cascade = build_cascade(universe_df.filter(is_member), universe_df, error_rate=0.4)
    assert len(cascade.levels) > 2
    assert universe_df.filter(cascade.contains("key") != is_member).isEmpty()


@pytest.mark.parametrize("max_filter_bytes", [2**20, 16])
def test_longest_matching_rule_takes_precedence(spark, max_filter_bytes):
    edge_case_rules = [
        ("A.Test", None, "allow"),
        ("a.test", "", "block"),
        ("test", "/x", "allow"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    long_host = "a." * 50_000 + "net"
    expected = [
        (
            "http://M.Example.NET/en/x?q=/#f",
            "m.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?u=http://b.net/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("x://a.test/x", "a.test", "/x", "a.test", "block"),
        (f"://{long_host}/", long_host, "/", "net/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    pages_df = make_df(spark, "link string", [row[:1] for row in expected])
    pages_df = pages_df.selectExpr("link", "'mine' AS best", "1 AS host")
    rules_df = make_df(spark, RULES_SCHEMA, [*queries.URL_RULES, *edge_case_rules])
    result_df = apply_url_rules(
        pages_df, rules_df, url="link", max_filter_bytes=max_filter_bytes
    )
    assert collect_sorted(result_df) == collect_sorted(
        [(url, "mine", *rest) for url, *rest in expected]
    )


def test_empty_tables(spark):
    pages_df = make_df(spark, "url string", [("x://a/",)])
    rules_df = make_df(spark, RULES_SCHEMA, queries.URL_RULES)
    unmatched_df = apply_url_rules(pages_df, rules_df.limit(0), default="block")
    assert rows(unmatched_df) == [("x://a/", "a", "/", None, "block")]
    assert rows(apply_url_rules(pages_df.limit(0), rules_df)) == []


def test_url_verdicts_match_sql_without_joins_shuffles_or_python_udfs(
    spark, medium_dir, capsys
):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{medium_dir}/pages.parquet'")
        expected = conn.sql(queries_sql.URL_VERDICTS).fetchall()
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert rows(verdicts_df) == sorted(expected)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Join", "Exchange", "Python"))
