"""Benchmark passages in documents. The questions are made up for the tests."""

from __future__ import annotations

import re

import pytest

from tests.frames import make_df, rows, read_table_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    collect_sorted,
    words,
)
from tidetally.llm import queries
from tidetally.llm.decontamination import (
    drop_contaminated,
    find_passages,
    flag_contaminated,
)
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.session import configured

BENCHMARK_SCHEMA = "item_id bigint, text string"
TEMPLATE = "{} walks {} {} to school and {} walks {} {}. How much farther does {} walk than {}?"
QUESTION = TEMPLATE.format("Tom", 3, "miles", "Sue", 2, "miles", "Tom", "Sue")
SHORT_QUESTION = "what is the smallest even prime"


@pytest.fixture
def benchmark_items(spark):
    items = [
        QUESTION,
        QUESTION,
        SHORT_QUESTION,
        "of the",
        "1, 2, 3, 4, 5, 6, 7, 8, 9, 10",
        None,
        "",
    ]
    return make_df(spark, BENCHMARK_SCHEMA, [*enumerate(items, 1), (None, QUESTION)])


def test_substituted_values_match_only_when_consistent(spark, benchmark_items):
    values = "Ann Lee", "1,200.5", "km", "Raj", "twenty-one", "km", "Ann Lee", "Raj"
    variant = TEMPLATE.format(*values)
    texts = [
        f"🙂 before. {QUESTION.upper()} After",
        f"before: {variant}",
        TEMPLATE.format("Ann", 7, "km", "Raj", 7, "days", "Bob", "Ann"),
        TEMPLATE.format("Ann", "no", "km", "nobody", 7, "steps", "it", "Raj"),
        f"So: {SHORT_QUESTION}?",
        "some of the numbers 11, 12, 13, 14, 15, 16, 17, 18, 19, 20",
    ]
    matches = find_passages(documents(spark, texts), benchmark_items).drop("digest")
    assert rows(matches) == [
        (0, 1, 10, 10 + len(QUESTION) - 1, True, 1.0),
        (1, 1, 8, 8 + len(variant) - 1, False, 1.0),
        (4, 3, 4, 4 + len(SHORT_QUESTION), True, 1.0),
    ]


@pytest.mark.parametrize(
    "gap", [2, 7], ids=["repeats in one window", "repeats further apart"]
)
def test_consistency_is_checked_per_item_for_shared_template(spark, gap):
    clauses = [
        "{} buys {} ripe pears",
        "{} sells {} sour plums",
        "{} eats {} dried figs",
    ]
    template = " ".join(" ".join([clause, *words(clause, gap)]) for clause in clauses)
    repeated_values_item = template.format(*["Tom", 3] * 3)
    distinct_values_item = template.format("Tom", 3, "Sue", 4, "Bob", 5)
    items = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, repeated_values_item),
            (2, distinct_values_item),
            (3, distinct_values_item.replace("Bob", "Eve")),
        ],
    )
    texts = [
        template.format(*["Ann", 7] * 3),
        template.format("Ann", 7, "Raj", 8, "Kim", 9),
    ]
    # The items share a prefix, so only a match that reaches the end of the text distinguishes them.
    matches = find_passages(documents(spark, texts), items).filter(
        f"end = {len(texts[0])}"
    )
    assert rows(matches.select("doc_id", "item_id", "consistency")) == [
        (0, 1, 1.0),
        (1, 2, 1.0),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_edge_case_rows(spark, benchmark_items, broadcast_bytes):
    clean = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "what is the"),
        (3, "smallest even prime"),
    ]
    contaminated = [
        (None, SHORT_QUESTION),
        (3, QUESTION),
        (3, QUESTION),
        (4, f"{make_prose(1, 90_000)} {SHORT_QUESTION}"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, clean + contaminated).coalesce(1)
    docs = docs.selectExpr("*", "1 AS key", "2 AS digest")
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        decontaminated = collect_sorted(drop_contaminated(docs, benchmark_items))
        flags = collect_sorted(
            flag_contaminated(docs, benchmark_items).drop("passages")
        )
    assert decontaminated == collect_sorted([(*row, 1, 2) for row in clean])
    assert flags == collect_sorted(
        [(row[0], row in contaminated) for row in clean + contaminated]
    )


def test_empty_tables(spark, benchmark_items):
    docs = documents(spark, [QUESTION])
    assert rows(flag_contaminated(docs, benchmark_items.limit(0))) == [(0, False, [])]
    assert rows(flag_contaminated(docs.limit(0), benchmark_items)) == []


def test_flags_sample_documents_with_10gram_overlap(spark, medium_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[i:] for i in range(10))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_table_rows(medium_dir, "benchmark")
        )
    )
    doc_rows = read_table_rows(medium_dir, "documents")
    expected = sorted(
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in doc_rows
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert rows(queries.benchmark_leaks(spark, medium_dir).drop("passages")) == expected
