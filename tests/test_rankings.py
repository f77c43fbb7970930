"""Test that rankings computed with pruning match brute-force counts."""

from __future__ import annotations

from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.awkward_tables import at
from tests.frames import make_df, rows, read_table_rows, split_words
from tidetally.operators import history, ranking, reports, trends
from tidetally.operators.numbers import build_number_sets
from tidetally.operators.words import word_counts
from tidetally.plans import words

TEXTS = st.lists(st.sampled_from("aabbcdeż～🔥"), max_size=6).map(" ".join)
FEW_EXAMPLES = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def rank_word_counts(counts, top_n):
    top_words = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:top_n]
    return [(rank, word, cnt) for rank, (word, cnt) in enumerate(top_words, 1)]


def compute_expected_rankings(posts, top_n):
    totals, rankings = Counter(), {}
    for batch_id, text in sorted(posts, key=lambda post: post[0]):
        totals.update(split_words(text))
        rankings[batch_id] = rank_word_counts(totals, top_n)
    return [
        (batch_id, *row)
        for batch_id, ranked_rows in rankings.items()
        for row in ranked_rows
    ]


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.integers(-300, 300) | st.integers(0, 10**7), TEXTS), min_size=60
    )
)
@example([])
@example([(0, ""), (1, "a a a b b c"), (500, None), (900, "c c"), (901, "b")])
def test_running_top_words_match_brute_force(spark, posts):
    result_df = history.running_top_words(
        make_df(spark, "batch_id bigint, text string", posts), size=2
    )
    assert rows(result_df) == compute_expected_rankings(posts, 2)


def test_running_top_words_match_brute_force_on_sample_posts(spark, small_dir):
    posts = [
        (int(p["received_at"].timestamp()), p["text"])
        for p in read_table_rows(small_dir, "posts")
    ]
    assert rows(words.running_top_words(spark, small_dir)) == compute_expected_rankings(
        posts, 5
    )


@FEW_EXAMPLES
@given(st.lists(st.tuples(st.integers(-60, 90), TEXTS), min_size=25))
@example([(0, "a a a b b b s s"), (10, "c c c d d d s s"), (20, "e e e f f f s s")])
def test_sliding_top_words_include_words_outside_per_pane_top_n(spark, posts):
    df = make_df(
        spark,
        "received_at timestamp, text string",
        [(at(s), text) for s, text in posts],
    )
    result_df = trends.sliding_top_words(
        df, length_seconds=30, slide_seconds=10, size=2
    )
    expected = []
    for start in range(-90, 100, 10):
        counts = Counter(
            w for s, text in posts if start <= s < start + 30 for w in split_words(text)
        )
        expected += [(start, *row) for row in rank_word_counts(counts, 2)]
    assert (
        rows(
            result_df.withColumn("window_start", result_df.window_start.cast("bigint"))
        )
        == expected
    )


def test_word_report_is_printed_in_order(spark, small_dir, capsys):
    report_df = words.top_words_report(spark, small_dir)
    assert capsys.readouterr().out == "".join(
        f"{line}\n" for _, line in rows(report_df)
    )


def test_short_and_empty_word_reports(spark):
    def render_report(text):
        top_words_df = ranking.top_words(
            word_counts(make_df(spark, "text string", [(text,)]))
        )
        return reports.format_report(reports.build_word_report(top_words_df, 5))

    assert (
        render_report("b a b")
        == "############## Top 5 words\nb\t2\na\t1\n############## "
    )
    assert render_report(" \t") == "##############  Empty RDD"


def test_number_report_without_grouping_keys(spark):
    lines_df = make_df(spark, "value string", [("10 -1 x",), ("+0 010",)])
    assert rows(reports.build_number_reports(build_number_sets(lines_df))) == [
        (
            "############## Distinct numbers up to date: 3",
            "############## Numbers up to date: [-1, 0, 10]",
        )
    ]
