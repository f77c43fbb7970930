"""Tests for license detection on deliberately corrupted notices, against a full edit-distance search."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.frames import rows, read_table_rows
from tests.llm.samples import apply_to_texts, make_prose
from tidetally.llm import queries
from tidetally.llm.licenses import Notice, scan_licenses


def min_edit_distance(phrase, text):
    costs = [0] * (len(text) + 1)
    for i, phrase_char in enumerate(phrase, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (phrase_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_seeded_search_finds_all_matches_within_max_edits(spark):
    phrase = "permission is hereby granted"
    rng = Random(1)
    texts = []
    for _ in range(400):
        chars = list(f"some {phrase} more")
        for _ in range(rng.randrange(6)):
            i = rng.randrange(len(chars))
            chars[i : i + rng.randrange(2)] = rng.choice(["", "x", "e", " "])
        texts.append(" ".join("".join(chars).split()))
    scans = apply_to_texts(
        spark, lambda text: scan_licenses(text, [Notice("x", phrase, 3)]), texts
    )
    for text, scan in zip(texts, scans):
        edits = min_edit_distance(f" {phrase} ", f" {text} ")
        assert [match.edits for match in scan.matches] == [edits] * (edits <= 3), text


def test_match_offsets_refer_to_original_text(spark):
    text = "🙂 é\n# Licenced under the\n#   Apoche License. End"
    (scan,) = apply_to_texts(spark, scan_licenses, [text])
    (match,) = scan.matches
    assert (scan.n_words, match.label, match.word, match.edits) == (8, "apache", 2, 2)
    assert text[match.start : match.end] == "Licenced under the\n#   Apoche License"


def test_license_identifiers_require_exact_match(spark):
    texts = [
        "Licensed under the ISC License",
        "a permit license",
        "CC BY-NC 4.0",
        "MIT licenses",
    ]
    scans = apply_to_texts(spark, scan_licenses, texts)
    labels = [[match.label for match in scan.matches] for scan in scans]
    assert labels == [["isc"], [], ["cc-by-nc"], []]


def test_edge_case_texts(spark):
    long_text = make_prose(0, 100_000) + " mit license MIT_LICENSE"
    null_scan, empty_scan, long_scan, duplicate_scan = apply_to_texts(
        spark, scan_licenses, [None, "", long_text, long_text]
    )
    assert tuple(null_scan) == tuple(empty_scan) == (0, [])
    assert [match.word for match in long_scan.matches] == [
        100_000,
        100_002,
    ] and duplicate_scan == long_scan
    assert apply_to_texts(spark, scan_licenses, []) == []


@pytest.mark.parametrize("notices", [[], [Notice("x", "ab", 1)], [Notice("x", "--")]])
def test_rejects_invalid_notices(notices):
    with pytest.raises(ValueError):
        scan_licenses("text", notices)


def test_exact_matches_agree_with_naive_search(spark, medium_dir):
    label_by_phrase = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for document in read_table_rows(medium_dir, "documents"):
        lowercased = document["text"].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        phrases = (
            (i, " ".join(words[i : i + n])) for n in (2, 3) for i in range(len(words))
        )
        matches = {
            i: label_by_phrase[phrase]
            for i, phrase in phrases
            if phrase in label_by_phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (document["doc_id"], len(words), len(matches), *position_bounds, labels)
        )
    result = rows(queries.license_notices(spark, medium_dir))
    assert [row[:6] for row in result] == sorted(expected) and any(
        row[2] for row in result
    )
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in result)
