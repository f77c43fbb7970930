"""Identifiers and disclosing terms. Every address, number and name is made up for the tests."""

from __future__ import annotations

import math
import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.frames import make_df, rows, read_table_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    apply_to_texts,
    documents,
    collect_sorted,
)
from tests.work import stored_step_metrics
from tidetally.llm import queries
from tidetally.llm.identifiers import KINDS, find_identifiers
from tidetally.llm.sanitising import sanitise, compute_term_disclosure
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.session import configured

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCLOSURE_SCHEMA = "term string, disclosure double"


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_identifiers_reference(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_regex_reference(spark):
    fragments = "a@b.c _x @ . - 1 0 00255 256 1.2.3. 4111111111111111 +1 (555) 0100 🙂 é".split()
    rng = Random(5)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "+3056 9309 0259 04",
        "1.2.3.4.5.6.7.8",
        "0.00.199.0249",
    ]
    texts += [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=25)) for _ in range(1500)
    ]
    actual = apply_to_texts(
        spark, lambda col_name: find_identifiers(col(col_name)), texts
    )
    assert {span.kind for spans in actual for span in spans} == set(KINDS)
    for text, spans in zip(texts, actual):
        assert [
            (span.kind, span.start, span.end) for span in spans
        ] == find_identifiers_reference(text), text


def test_term_disclosure_is_pmi_divided_by_self_information(spark):
    sensitive_texts = [f"the Quokka vet{n} clinic ann@x.test" for n in range(4)]
    duplicate_texts = ["the rare words by bob@x.test"] * 5
    background_texts = ["the clinic", *["the rest"] * 90]
    actual = dict(
        compute_term_disclosure(
            documents(spark, sensitive_texts + duplicate_texts + background_texts)
        ).collect()
    )
    clinic_disclosure = math.log((4 / 5) / (4 / 100)) / -math.log(4 / 100)
    assert actual == pytest.approx(
        {"quokka": 1.0, "clinic": clinic_disclosure, "the": 0.0}
    )


def test_common_terms_do_not_cause_join_fan_out(spark):
    sensitive_texts = [f"the Quokka vet{n} ann@x.test" for n in range(4)]
    with stored_step_metrics("Join", "numOutputRows") as join_row_counts:
        actual = dict(
            compute_term_disclosure(
                documents(spark, sensitive_texts + ["the rest"] * 996)
            ).collect()
        )
    assert actual == pytest.approx({"quokka": 1.0, "the": 0.0})
    assert max(join_row_counts) == len(actual)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_sensitive_terms_are_redacted_or_generalised_in_all_documents(
    spark, broadcast_bytes
):
    texts = [f"the Quokka vet{n} clinic in Elm ann@x.test" for n in range(4)]
    texts += ["the CLINIC in Elm", *["the rest in peace"] * 95]
    broader_terms_df = make_df(
        spark, "term string, broader string", [("Clinic", "place"), ("elm", "quokka")]
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result = sorted(
            sanitise(documents(spark, texts), broader_terms=broader_terms_df).collect()
        )
    assert result[0].sanitised_text == "the [REMOVED] vet0 place in [NAME] [EMAIL]"
    assert result[0].spans[:2] == [("removed", 4, 10), ("generalised", 16, 22)]
    assert result[4].sanitised_text == "the place in [NAME]"
    assert all(row.sanitised_text == row.text and not row.spans for row in result[5:])


def test_sanitise_handles_edge_case_rows(spark):
    long_text = "a" * 200_000 + " " + "1" * 100_000 + "🙂 x@y.test" * 20_000
    cases = [
        (None, None, None),
        (1, "", ""),
        *[(2, "\ufeff🙂 +3056 9309 0259 04\ufeff.", "\ufeff🙂 [PHONE]\ufeff.")] * 2,
        (2, "1.2.3.4@x.test 99", "[EMAIL] [NUMBER]"),
        (None, long_text, long_text.replace("x@y.test", "[EMAIL]")),
    ]
    df = make_df(spark, DOCUMENTS_SCHEMA, [case[:2] for case in cases])
    df = df.selectExpr("*", "7 AS key", "8 AS treatments", "9 AS spans")
    result_df = sanitise(df, make_df(spark, DISCLOSURE_SCHEMA, [("99", 0.95)])).drop(
        "spans"
    )
    assert collect_sorted(result_df) == collect_sorted(
        [(*case[:2], 7, 8, case[2]) for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_personal_data_query_matches_reference_without_python_udfs(
    spark, medium_dir, capsys
):
    expected = []
    for document in read_table_rows(medium_dir, "documents"):
        spans = find_identifiers_reference(document["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (document["doc_id"], *counts, sha256(serialised_spans.encode()).hexdigest())
        )
    result_df = queries.personal_data(spark, medium_dir)
    assert [row[:6] for row in rows(result_df)] == sorted(expected)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
