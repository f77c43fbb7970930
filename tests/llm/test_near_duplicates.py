"""Test BagMinHash against exact weighted Jaccard similarity, and clusters against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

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
from tidetally.llm.bag_minhash import (
    occurrences,
    compute_pair_similarities,
    build_shingle_bags,
    compute_signatures,
)
from tidetally.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.session import configured


def bag(text, size=5):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))
    )


def brute_force_clusters(texts):
    bags = {doc_id: bag(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        left, right = bags[left_id], bags[right_id]
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if 9 * overlap >= 4 * (left.total() + right.total()):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(c), len(c), doc_id == min(c)) for doc_id, c in clusters.items()
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ("a", "a a a"),
        ("a " * 5 + "b", "a " * 7 + "c"),
        ("a " * 1000 + "b " * 300, "a " * 700 + "b " * 450),
        (" ".join(words(1, 900)), " ".join(words(1, 600) + words(2, 200))),
    ],
    ids=range(4),
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    counts = bag(first, 1), bag(second, 1)
    similarity = (counts[0] & counts[1]).total() / (counts[0] | counts[1]).total()
    bags = build_shingle_bags([first, second], 1)
    left, right = compute_signatures(bags, 8192)
    assert (left == right).mean() == pytest.approx(similarity, abs=0.02)
    left, right = map(set, occurrences(bags).to_pylist())
    assert (
        len(left & right) / len(left | right)
        == similarity
        == compute_pair_similarities(bags)[0]
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [make_prose(1, 30), "", make_prose(2, 40_000), "x " * 50]
    batch_signatures = compute_signatures(build_shingle_bags(texts, 5), 125)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags([text], 5), 125) == signature
        ).all()


def test_clusters_match_brute_force_for_chains_borderline_groups_and_shared_passages(
    spark,
):
    rng, texts = Random(2), []
    for group, max_edits in enumerate([1, 2, 3]):
        for copy_idx in range(40):
            tokens = words(group, 120)
            for _ in range(rng.randint(max(1, max_edits - 1), max_edits)):
                tokens[rng.randrange(120)] = f"edit{copy_idx % 25}"
            texts.append(" ".join(tokens))
    texts += [" ".join(words("chain", 500)[i : i + 100]) for i in range(0, 400, 10)]
    texts += [
        " ".join(words("passage", 80) + words(("own", n), 6 + n % 20))
        for n in range(80)
    ]
    texts += [" ".join(words("edge", count)) for count in (84, 104, 131)]
    texts += ["spam " * count for count in (20, 24, 200)] + texts[:5]
    clusters_df = near_duplicate_classes(documents(spark, texts)).drop("digest", "rows")
    assert rows(clusters_df) == brute_force_clusters(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    long_text = make_prose(1, 60_000)
    expected = [
        (1, None),
        (3, " "),
        (4, "Two words"),
        (4, "other"),
        (None, "alone"),
        (6, long_text),
    ]
    duplicates = [
        (2, ""),
        (5, "two\nWORDS"),
        (None, "other"),
        (7, long_text + " end"),
        expected[2],
        expected[4],
    ]
    df = make_df(spark, DOCUMENTS_SCHEMA, duplicates + expected).selectExpr(
        "*", "1 AS digest", "2 AS row"
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert collect_sorted(drop_near_duplicates(df)) == collect_sorted(
            [(*row, 1, 2) for row in expected]
        )


def test_duplicate_classes_query_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    assert rows(queries.duplicate_classes(spark, small_dir)) == brute_force_clusters(
        texts
    )
