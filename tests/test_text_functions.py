"""Tokens, words, integers, tags and keywords. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tests.awkward_tables import GREATEST, LEAST, at
from tests.frames import make_df, rows
from tidetally.functions import bitsets, clock, keywords, text
from tidetally.operators.tracks import match_keywords
from tidetally.operators.words import filter_by_keywords, word_counts


def assert_maps(spark, column_fn, expected, input_type="string"):
    input_df = make_df(spark, f"x {input_type}", [(value,) for value in expected])
    assert dict(input_df.select("x", column_fn(col("x"))).collect()) == expected


def test_only_spaces_and_line_feeds_separate_tokens(spark):
    cases = {
        None: None,
        "": [],
        " \n": [],
        " a": ["a"],
        "a  b\nc ": ["a", "b", "c"],
        "a\tb a\xa0b": ["a\tb", "a\xa0b"],
        "a\r\nb \t": ["a\r", "b", "\t"],
    }
    assert_maps(spark, text.tokens, cases)


def test_words_exclude_blank_tokens(spark):
    blank = [
        "\t",
        "\r",
        "\x1f",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}\t",
        "\t" * 100_000,
    ]
    non_blank = [
        "\N{NO-BREAK SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "\N{FIGURE SPACE}",
        "\x85",
    ]
    non_blank += ["Red", "red,", "\t\tred\t", "\N{EM SPACE}x", "🔥"]
    cases = {
        None: None,
        " ".join(blank): [],
        "\n".join(blank + non_blank + blank): non_blank,
    }
    assert_maps(spark, text.words, cases)
    assert_maps(
        spark, lambda column: F.filter(text.pieces(column), text.is_word), cases
    )


def test_word_counts_support_nested_fields(spark):
    posts = make_df(
        spark, "post struct<body: string>", [({"body": "a b a"},), ({"body": "c"},)]
    )
    counts = word_counts(
        filter_by_keywords(posts, ["b"], text="post.body"), text="post.body"
    )
    assert rows(counts) == [("a", 2), ("b", 1)]


def test_to_integer_accepts_only_ascii_integers_in_bigint_range(spark):
    valid = {"7": 7, "+7": 7, "0" * 40 + "7": 7, "-0": 0, "-3": -3}
    limits = {str(LEAST): LEAST, str(GREATEST): GREATEST}
    invalid = [
        str(GREATEST + 1),
        str(LEAST - 1),
        "+",
        "+-1",
        "1.0",
        "1e3",
        "0x10",
        "1_000",
        "5L",
    ]
    invalid += ["5\t", "5\r", "5\n", "٣", ""]
    assert_maps(spark, text.to_integer, valid | limits | dict.fromkeys(invalid))


def test_tags_start_at_boundary_and_are_lowercased(spark):
    cases = {
        "#A #a,#ŻĄ_1!": ["#a", "#żą_1"],
        "x#no #one#two ##three # 𠮷#no 🔥#yes": ["#one", "#three", "#yes"],
        "@Ann a@b @#tag": ["@ann", "#tag"],
    }
    assert_maps(spark, lambda column: text.tags(column, "#@"), cases)


def test_terms_exclude_non_prose_tokens(spark):
    repost = "RT @ann: Poland's #Win2, &amp; 42 http://s.invalid/a WIN!"
    assert_maps(spark, text.terms, {repost: ["poland", "#win2", "win"]})


KEYWORD_CASES = {
    "poland": (
        ["Go POLAND!", "#Poland", "🔥poland"],
        ["poland24", "my_poland", "𠮷poland"],
    ),
    "c++": (["I like C++ a lot", "c+++"], ["ccc", "c++x"]),
    "v2.0": (["(V2.0)"], ["v2x0"]),
    "a a": (["aa a a"], ["aa a", "a\na"]),
    " b": (["a, b", " b"], ["a b", "b"]),
    "  ": (["a,  , b"], ["a  b"]),
    "strasse": (["STRASSE"], ["straße"]),
    "🔥": (["🔥🔥"], ["a🔥"]),
    "NĄGY": (["nągy"], ["nagy"]),
    "οδος": (["ΟΔΟΣ", "οδοσ"], []),
    "5k": (["5\N{KELVIN SIGN}"], []),
    "izmir": (["İzmir"], []),
    "\\E.\\Q": (["\\E.\\Q"], ["\\Ex\\Q", "x"]),
}


@pytest.mark.parametrize("keyword", KEYWORD_CASES)
def test_keyword_filter_and_join_return_same_matches(spark, keyword):
    matching, non_matching = KEYWORD_CASES[keyword]
    posts = make_df(
        spark, "text string", [(value,) for value in [*matching, *non_matching, None]]
    )
    filtered = posts.filter(
        keywords.matches_any_keyword(col("text"), [keyword, "absent"])
    )
    joined = match_keywords(
        posts, make_df(spark, "keyword string", [(keyword,)])
    ).select("text")
    assert rows(filtered) == rows(joined) == sorted((value,) for value in matching)


def test_empty_keyword_list_matches_all_rows(spark):
    assert keywords.parse_keywords(",,") == keywords.parse_keywords(None) == []
    assert keywords.parse_keywords("a,, b") == ["a", " b"]
    assert_maps(
        spark,
        lambda column: keywords.matches_any_keyword(column, []),
        {"a": True, None: True},
    )


def test_batch_index_rounds_down_before_and_after_epoch(spark):
    times = make_df(
        spark,
        "t timestamp",
        [(at(second),) for second in (-1.5, -1e-6, 0, 0.999999, 1)],
    )
    assert rows(times.select(clock.batch_index("t"))) == [
        (-2,),
        (-1,),
        (0,),
        (0,),
        (1,),
    ]


def test_window_duration_must_be_multiple_of_slide():
    with pytest.raises(ValueError):
        clock.count_panes(60, 7)


def test_integers_round_trip_through_bitset_pages(spark):
    numbers = [(n,) for n in (LEAST, -65, -64, -1, 0, 63, 64, GREATEST)]
    pages = (
        make_df(spark, "n bigint", numbers * 2)
        .groupBy(bitsets.page_index("n").alias("page"))
        .agg(bitsets.page_bits(col("n")).alias("bits"))
    )
    assert (
        rows(pages.select(explode(bitsets.members(col("page"), col("bits")))))
        == numbers
    )
