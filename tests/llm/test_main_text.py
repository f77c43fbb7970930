"""Tests for main text extraction on synthetic HTML pages, many deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.frames import rows, read_table_rows
from tests.llm.samples import apply_to_texts, make_prose
from tidetally.llm import queries
from tidetally.llm.main_text import extract_main_text, main_text

FIRST = make_prose(1, 60)
SECOND = make_prose(2, 40)
OTHER = make_prose(3, 300)
MARKUP = "<p> </p> <li> <h1> <svg> </svg> <a> <td> <!-- <b x=' > & w".split()


def test_extracts_text_by_density_without_semantic_names():
    page = f"""
        <div class=a><div><a href=/>Home</a></div><div><a href=/n>News</a></div></div>
        <div class=b><h1>Title</h1><div class=c><p>{FIRST}<h2>Part</h2><ul><li>One<li>Two</ul>
        <p>{SECOND}</p><p>Short</p></div></div>
        <div class=d><p>Buy now, and save!</p><p>Weather: fine</p></div><div class=e>(c) Us</div>"""
    assert main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Part",
        "One",
        "Two",
        SECOND,
        "Short",
    ]


@pytest.mark.parametrize("box", ["div", "td"])
def test_distinguishes_layout_regions_without_class_or_id(box):
    regions = [
        "We use cookies.",
        f"<p>{FIRST}<p>Short",
        "<p>Buy now, and save!",
        "(c) Us",
    ]
    page = "".join(f"<{box}>{region}</{box}>" for region in regions)
    assert main_text(f"<table><tr>{page}") == f"{FIRST}\n\nShort"


def test_treats_same_class_siblings_as_paragraphs():
    content_html = f"<div class=p>{FIRST}</div><h2>Part</h2><div class=p>Short</div>"
    page = f"<div class=c1>{content_html}</div><div class=c2>Buy now, and save!</div>"
    assert main_text(page) == f"{FIRST}\n\nPart\n\nShort"


def test_removes_named_boilerplate_regardless_of_length():
    page = f"""
        <title>Site</title><header><h1>Site</h1><p>{OTHER}</header><nav>{OTHER}</nav>
        <div id=cookieNotice>{OTHER}</div>
        <main><article><header><h1><a href=#>Title</a></h1></header>
        <p>Brief<span class=ad>Buy</span><span hidden>no</span>.</p>
        <div class="ad-slot">{OTHER}</div>
        <table><tr><td>1<td>2</table><ul><li><a href=x>More</a><li><a href=y>Yet more</a></ul>
        <form><p>Sign up</p><textarea><p>x</textarea></form></article>
        <section class=comments><article><p>{OTHER}</article></section></main>
        <aside><p>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert main_text(page) == "Title\n\nBrief.\n\n1\n\n2"


def test_keeps_content_wrapper_with_boilerplate_like_name():
    page = f"<form><div class=has-sidebar><h1>T</h1><p>{FIRST}<div class=sidebar>Side, bar.</div>"
    assert main_text(page) == f"T\n\n{FIRST}"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F642; <i>in</i>line<br>\n c",
            "a &lt; b é🙂 inline c",
        ),
        ('<script>"</p><p>no"</script><P title="a>b">yes<!-- <p>no --></P>', "yes"),
        ("<p><b>open<p>next</i></div> 1 < 2<a href='cut", "open\n\nnext 1 < 2"),
        ("<p>See <a href=x>this page</a> for more.", "See this page for more."),
        ("plain<br>text<br/> <br>and more", "plain text\n\nand more"),
        ("<nav>menu</nav><p><a href=x>only a link</a><script>cut", ""),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
    ],
    ids=range(7),
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_markup_does_not_raise(fragments):
    assert not main_text("".join(fragments)).startswith("\n")


def test_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + "deep"
    long_page = "<p>A sentence.</p>" * 30_000
    texts = apply_to_texts(
        spark,
        extract_main_text,
        [None, "", nested_page, nested_page, "<a " * 50_000, long_page],
    )
    assert texts == ["", "", "deep", "deep", "", "\n\n".join(["A sentence."] * 30_000)]
    assert apply_to_texts(spark, extract_main_text, []) == []


def test_extracts_article_from_each_sample_page(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.page_texts(spark, medium_dir)) == sorted(expected)
