"""Test the quality classifier against the reference formula and held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from tests.frames import make_df, read_table_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    apply_to_texts,
    documents,
    make_prose,
    words,
)
from tidetally.llm import queries
from tidetally.llm.quality import STATISTICS, fit_quality_model, compute_text_statistics
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.session import configured

LABELS_SCHEMA = "doc_id bigint, quality int"
GOOD_TEXTS = [make_prose(seed, 30 + 7 * seed) for seed in range(30)]
# Synthetic low-quality texts.
BAD_TEXTS = [
    (" $$$ ", "!! ")[seed % 2].join(words(seed, 20 + seed)).upper()
    for seed in range(12)
]


def test_short_text_statistics():
    stats = dict(
        zip(STATISTICS, compute_text_statistics(["x", "Go go go go 42$", ""])[1])
    )
    assert stats["words"] == pytest.approx(np.log(6))
    assert [
        stats[name] ** 2 * 35 for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([1, 2, 1])
    repetition_features = ("echoed_words", "repeated_words", "repeated_phrases")
    assert [stats[name] ** 2 * 9 for name in repetition_features] == pytest.approx(
        [3, 3, 1]
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_log_densities_match_gaussians_with_covariance_shrinkage(
    spark, broadcast_bytes
):
    labels = [
        *enumerate([1] * len(GOOD_TEXTS) + [0] * len(BAD_TEXTS)),
        (None, 0),
        (42, None),
        (999, 0),
    ]
    df = documents(spark, [*GOOD_TEXTS, *BAD_TEXTS, "unlabelled"]).selectExpr(
        "*", "0 AS quality"
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        model = fit_quality_model(
            df, make_df(spark, LABELS_SCHEMA, labels), pooling=0.3, ridge=0.2
        )

    class_features = [
        compute_text_statistics(BAD_TEXTS),
        compute_text_statistics(GOOD_TEXTS),
    ]
    class_covs = [np.cov(features.T, bias=True) for features in class_features]
    pooled_cov = (len(BAD_TEXTS) * class_covs[0] + len(GOOD_TEXTS) * class_covs[1]) / (
        len(BAD_TEXTS) + len(GOOD_TEXTS)
    )
    features = compute_text_statistics([make_prose("new", 50), "A!! B!!", ""])
    for density, train_features, class_cov in zip(
        model.densities, class_features, class_covs
    ):
        shrunk_cov = 0.8 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.2 * np.diag(
            np.diag(pooled_cov) + 1e-4
        )
        centred = features - train_features.mean(axis=0)
        squared_distances = np.diag(centred @ np.linalg.solve(shrunk_cov, centred.T))
        expected = -0.5 * (squared_distances + np.linalg.slogdet(shrunk_cov)[1])
        assert density.log_density(features) == pytest.approx(expected, rel=1e-6)
    assert model.probabilities(features)[:2].round().tolist() == [1, 0]


def test_edge_case_texts_get_valid_probabilities(spark):
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        enumerate([1] * len(GOOD_TEXTS) + [0] * len(BAD_TEXTS) + [0]),
    )
    model = fit_quality_model(
        documents(spark, [*GOOD_TEXTS, *BAD_TEXTS, None]), labels_df
    )
    scores = apply_to_texts(
        spark,
        model.score,
        [None, "", GOOD_TEXTS[0], GOOD_TEXTS[0], make_prose(1, 120_000), "🙂"],
    )
    assert scores[0] == scores[1] and scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (0, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    model = fit_quality_model(
        documents(spark, ["a"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert apply_to_texts(spark, model.score, ["b"]) == [pytest.approx(score)]
    assert (
        make_df(spark, DOCUMENTS_SCHEMA, []).select(model.score("text")).collect() == []
    )


def test_predicts_held_out_labels(spark, medium_dir):
    true_labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(medium_dir, "labels")
    }
    predictions = queries.quality_scores(spark, medium_dir).collect()
    assert len(predictions) == len(read_table_rows(medium_dir, "documents"))
    for quality in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out]) > 0.9
