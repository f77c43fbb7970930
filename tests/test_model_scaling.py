"""Test the results and shuffle volume of the word model steps. All posts are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from tests.awkward_tables import write_tables
from tests.frames import make_df, rows
from tests.test_models import TOPICS, make_topic_posts
from tests.work import collect_operator_metrics, stored_step_metrics
from tidetally.models import similarity, topics
from tidetally.operators import meetings
from tidetally.operators.spreading import BROADCAST_BYTES_SETTING
from tidetally.session import SHUFFLE_PARTITIONS, configured
from tidetally.sources.tables import read_table
from tidetally.streaming.stories import StoriesJob

SHUFFLE_RECORDS_METRIC = ("Exchange", "shuffleRecordsWritten")
POSTS_SCHEMA = "post_id bigint, lang string, terms array<string>"
BACKGROUND_SCHEMA = "lang string, term string, share double"


@pytest.mark.parametrize("at_least", [1, 3])
def test_cooccurrence_counts_match_brute_force(spark, monkeypatch, at_least):
    monkeypatch.setattr(meetings, "_MEETINGS_PER_BUCKET", 500)
    rng, vocabulary = Random(3), [
        "#a",
        "ż",
        "\uff41",
        "\U00010428",
        *"abcdefghijklmnop",
    ]
    texts = [("lone", ["a", "a"]), ("short", ["b", "a"])]
    texts += [(["en", ""][n % 2], rng.choices(vocabulary, k=n % 9)) for n in range(200)]
    counts = Counter(
        (lang, *sorted([term, context_term]))
        for lang, terms in texts
        for pos, term in enumerate(terms)
        for context_term in terms[pos + 1 : pos + 5]
        if context_term != term
    )
    df = make_df(spark, "lang string, terms array<string>", texts)
    expected = sorted((*pair, cnt) for pair, cnt in counts.items() if cnt >= at_least)
    assert rows(meetings.count_cooccurrences(df, 4, at_least)) == expected


def test_topic_assignment_avoids_shuffling_exploded_terms_or_many_model_copies(spark):
    vocabulary = [f"t{i}" for i in range(500)]
    posts = [(post_id, "en", vocabulary[:20]) for post_id in range(1000)]
    unmatched_posts = [(-2, "en", []), (-1, "pl", ["t1"])]
    post_blocks = topics.store_in_blocks(
        make_df(spark, POSTS_SCHEMA, unmatched_posts + posts)
    )
    background_df = make_df(
        spark, BACKGROUND_SCHEMA, [("en", term, 0.0001) for term in vocabulary]
    )
    weights_df = make_df(
        spark,
        topics.WEIGHTS_SCHEMA,
        [(n, term, 2.0) for n in (1, 2) for term in vocabulary],
    )
    no_broadcast_conf = {BROADCAST_BYTES_SETTING: "0", SHUFFLE_PARTITIONS: "32"}
    with configured(spark, no_broadcast_conf):
        assignments_df = topics.assign(post_blocks, background_df, weights_df)
        assert sum(
            collect_operator_metrics(assignments_df, *SHUFFLE_RECORDS_METRIC)
        ) < 6 * len(posts)
    likelihood_ratio = math.pow(0.7 + 0.3 * (1 / 500) / 0.0001, 20)
    tied_assignment = (
        2,
        pytest.approx(likelihood_ratio / (2 * likelihood_ratio + 1)),
        vocabulary[:20],
    )
    assert [row[3:] for row in rows(assignments_df)] == [
        (None, None, []),
        (0, 1, []),
        *[tied_assignment] * 1000,
    ]


def test_story_batch_shuffles_fewer_rows_than_term_occurrences(
    spark, tmp_path, job_folders
):
    posts = make_topic_posts(TOPICS, 4800)
    job = StoriesJob(spark, *job_folders)
    with stored_step_metrics(*SHUFFLE_RECORDS_METRIC) as shuffle_row_counts:
        job.publish(
            0, read_table(spark, write_tables(tmp_path, {"posts": posts}), "posts")
        )
    assert job.members.read().select("story_id").distinct().count() == len(TOPICS)
    assert max(shuffle_row_counts) < 2 * len(posts)


def test_suggest_keywords_sums_overlaps_without_shuffling_track_word_pairs(spark):
    weights = [
        (f"w{word_idx}", f"c{context_idx}", 0.4 - word_idx / 1000)
        for context_idx in range(4)
        for word_idx in range(300)
    ]
    vectors_df = make_df(spark, "word string, context string, weight double", weights)
    tracks_df = make_df(
        spark, "track_id bigint, keywords string", [(n, f"w{n}") for n in range(40)]
    )
    with stored_step_metrics(*SHUFFLE_RECORDS_METRIC) as shuffle_row_counts:
        suggestions_df = similarity.suggest_keywords(
            vectors_df, tracks_df, make_df(spark, "text string", []), 1
        )
    assert max(
        shuffle_row_counts
        + collect_operator_metrics(suggestions_df, *SHUFFLE_RECORDS_METRIC)
    ) <= len(weights)
    assert rows(suggestions_df) == [
        (0, 1, "w1", pytest.approx(0.798)),
        *((track_id, 1, "w0", pytest.approx(0.8)) for track_id in range(1, 40)),
    ]
