"""Tests for language identification on synthetic languages, and for its Viterbi decoder."""

from __future__ import annotations

import numpy as np
import pytest

from tests.frames import make_df, read_table_rows
from tests.llm.samples import apply_to_texts, make_prose
from tidetally.llm import queries
from tidetally.llm.languages import viterbi_path, fit_language_model

EXAMPLES_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ba de fi go ka le".split(),
    "bb": "sch ung ter ach de in".split(),
    "cc": "ра то ми ку же".split(),
}


def make_text_in_language(lang, n_words):
    return make_prose((lang, n_words), n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    examples = [(lang, make_text_in_language(lang, 2000)) for lang in SYLLABLES]
    invalid_examples = [(None, "unlabelled"), ("null", None), ("digits", "123")]
    train_df = make_df(spark, EXAMPLES_SCHEMA, examples * 2 + invalid_examples)
    return fit_language_model(train_df.selectExpr("*", "1 AS cell", "2 AS cnt"))


@pytest.mark.parametrize(
    "steps, penalty", [(1, 5), (40, 0), (300, 7), (3000, 15), (3000, 400)]
)
def test_viterbi_path_score_matches_naive_recurrence(steps, penalty):
    scores = np.random.default_rng(steps).integers(-9, 9, (3, steps))
    best_scores = np.zeros(3, int)
    for step_scores in scores.T:
        best_scores = step_scores + np.maximum(best_scores, best_scores.max() - penalty)
    starts, ends, states = viterbi_path(scores, penalty)
    assert [*starts, steps] == [0, *ends]
    emission_score = scores[np.repeat(states, ends - starts), np.arange(steps)].sum()
    assert emission_score - penalty * (len(states) - 1) == best_scores.max()


def test_training_ignores_examples_without_label_or_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_segments_mixed_text_at_language_boundaries(spark, model):
    first = "bafi gokale " * 10
    second = "schung terach " * 30
    third = "рато"
    texts = [first + second + third, f"{first}in {first}"]
    mixed, single_foreign_word = apply_to_texts(spark, model.identify, texts)
    assert mixed.spans == [(0, 119, "aa"), (120, 539, "bb"), (540, 544, "cc")]
    assert (mixed.lang, mixed.score) == ("bb", pytest.approx(360 / 464))
    assert [span.lang for span in single_foreign_word.spans] == ["aa"]


def test_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ?! \u0301",
        "щ",
        "ελληνικά",
        make_text_in_language("bb", 80_000),
    ]
    *no_letters, known_script, unknown_script, long_result = apply_to_texts(
        spark, model.identify, texts
    )
    assert [tuple(result) for result in no_letters] == [("und", 0.0, [])] * 3
    assert (known_script.lang, known_script.score) == ("cc", 1.0)
    assert (unknown_script.lang, unknown_script.score) == ("aa", pytest.approx(1 / 3))
    assert [tuple(span) for span in long_result.spans] == [
        (0, len(texts[-1]) - 1, "bb")
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, EXAMPLES_SCHEMA, []))
    assert apply_to_texts(spark, empty_model.identify, ["words"])[0].lang == "und"
    assert apply_to_texts(spark, empty_model.identify, []) == []


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
