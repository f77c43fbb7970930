"""Test models against reference implementations and on synthetic data with known structure."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, left, lit, unix_seconds

from tests.awkward_tables import at, write_tables
from tests.comparing import fetch_sql_rows
from tests.frames import make_df, rows, read_table_rows, split_words
from tidetally.models import feed_loss
from tidetally.plans import feeds_sql, learning
from tidetally.streaming.stories import StoriesJob


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_relevance_scores_match_naive_bayes_on_held_out_posts(spark, data_dir):
    latest_first = sorted(
        read_table_rows(data_dir, "posts"), key=lambda p: p["received_at"]
    )[::-1]
    texts = {post["post_id"]: post["text"] or "" for post in latest_first}
    keyword_pattern = r"(?i)(?<![\p{L}\p{N}_])(polska|poland)(?![\p{L}\p{N}_])"
    class_counts = Counter()
    word_counts = [Counter(), Counter()]
    held_out = []
    for post_id, text in sorted(texts.items()):
        is_match = bool(regex.search(keyword_pattern, text))
        features = [
            word
            for word in split_words(text)
            if not regex.search("(?i)polska|poland", word)
        ]
        if post_id % 5:
            class_counts[is_match] += 1
            word_counts[is_match].update(features)
        else:
            held_out.append((post_id, is_match, features))

    vocabulary = word_counts[0].keys() | word_counts[1].keys()
    neg_total, pos_total = (counts.total() + len(vocabulary) for counts in word_counts)
    expected = []
    for post_id, is_match, features in held_out:
        log_odds = math.log((class_counts[True] + 1) / (class_counts[False] + 1)) + sum(
            math.log(
                (word_counts[1][word] + 1)
                / pos_total
                * neg_total
                / (word_counts[0][word] + 1)
            )
            for word in features
            if word in vocabulary
        )
        probability = (1 + math.tanh(log_odds / 2)) / 2
        expected.append((post_id, is_match, pytest.approx(probability, abs=1e-6)))
    assert rows(learning.keyword_relevance_model(spark, data_dir)) == expected


def test_forecast_matches_ridge_regression_on_dense_grid(spark, data_dir):
    posts = read_table_rows(data_dir, "posts")
    periods = [int(post["received_at"].timestamp() // 600) for post in posts]
    first_period = min(periods)
    num_periods = max(periods) - min(periods) + 1
    series = defaultdict(lambda: np.zeros(num_periods))
    for post, period in zip(posts, periods):
        for word in split_words(post["text"]):
            series[word][period - first_period] += 1
    grid = np.array(list(series.values()))
    examples = np.lib.stride_tricks.sliding_window_view(grid, 4, axis=1).reshape(-1, 4)
    x, y = examples[:, :3], examples[:, 3]
    coefficients = np.linalg.solve(x.T @ x + np.eye(3), x.T @ y)
    assert rows(learning.word_volume_forecast(spark, data_dir)) == [
        (word, series[word][-1], pytest.approx(series[word][-3:] @ coefficients))
        for word in sorted(series)
        if series[word][-3:].any()
    ]


def test_feed_loss_model_minimizes_objective(spark, data_dir):
    audit = {
        row[0]: (row[1], row[3])
        for row in fetch_sql_rows(data_dir, feeds_sql.FEED_DELIVERY_AUDIT)
    }
    feeds = read_table_rows(data_dir, "feeds")
    features = {
        feed["feed_id"]: [feed[name] for name in feed_loss.FEATURE_COLUMNS]
        for feed in feeds
    }
    valid_ids = sorted(
        feed_id for feed_id, values in features.items() if min(values) > 0
    )
    result = rows(learning.feed_loss_model(spark, data_dir))
    assert [row[:3] for row in result] == [
        (feed, *audit.get(feed, (0, 0))) for feed in valid_ids
    ]

    x = np.array([[1, *np.log(np.array(features[feed], float))] for feed in valid_ids])
    _, examples, lost, probability = np.array(result).T
    weights = np.linalg.lstsq(x, np.log(probability / (1 - probability)))[0]
    gradient = x.T @ (examples * probability - lost) + weights * [0, 1, 1, 1]
    assert gradient == pytest.approx(np.zeros(4), abs=1e-6)


@pytest.mark.parametrize("lost", [0, 5])
def test_feed_loss_fit_returns_none_for_single_class(spark, lost):
    assert (
        feed_loss.fit(make_df(spark, "examples bigint, lost bigint", [(5, lost)]))
        is None
    )


def make_topic_posts(topics, count, first_id=0, second=0):
    """Generate posts in two languages, each with topic `topics[post_id % len(topics)]`."""
    rng, posts = Random(first_id), []
    for post_id in range(first_id, first_id + count):
        lang, topic = rng.choice(["en", "pl"]), topics[post_id % len(topics)]
        words = [f"{lang}{int(rng.paretovariate(0.7)) % 40}" for _ in range(7)]
        words += [f"{topic}{number}" for number in rng.sample(range(10), 3)]
        text = " ".join(rng.sample(words, len(words)))
        posts.append(
            dict(post_id=post_id, received_at=at(second), lang=lang, text=text)
        )
    return posts


TOPICS = ["ball", "rain", "vote", "film", "bank", "ship", "song", "cake"]


def test_topic_model_recovers_known_topics_across_languages(spark, tmp_path):
    wordless = [
        dict(post_id=-1, received_at=at(0)),
        dict(post_id=-2, received_at=at(0), text="42"),
    ]
    posts = make_topic_posts(TOPICS, 2400)
    data_dir = write_tables(tmp_path, {"posts": posts + posts[:50] + wordless})
    result = rows(learning.post_topics(spark, data_dir))
    assert result[:2] == [(-2, None, None, None), (-1, None, None, None)]
    assert [row[0] for row in result[2:]] == list(range(2400))
    assert len({row[1] for row in result[2:]}) == len(TOPICS)
    for post_id, _, probability, words in result[2:]:
        assert {word[:-1] for word in words.split()} == {TOPICS[post_id % len(TOPICS)]}
        assert 0.9 < probability <= 1


def test_topic_model_finds_rare_topic_in_large_multilingual_vocabulary(spark, tmp_path):
    rng, posts = Random(1), []
    for post_id in range(12_000):
        words = [f"common{number}" for number in rng.sample(range(600), 4)] + [
            f"once{post_id}"
        ]
        if post_id < 60:
            words[:2] = [f"rare{number}" for number in rng.sample(range(6), 4)]
        lang = f"lang{post_id % 40}" if post_id > 11_000 else "en"
        posts.append(
            dict(post_id=post_id, received_at=at(0), lang=lang, text=" ".join(words))
        )
    counts = Counter(word for post in posts for word in post["text"].split())
    assert len(counts) > 10_000 and not any(
        "rare" in word for word, _ in counts.most_common(512)
    )

    result = rows(learning.post_topics(spark, write_tables(tmp_path, {"posts": posts})))
    assert len(result) == len(posts) and all(
        topic_id is not None for _, topic_id, *_ in result
    )
    assert [post_id for post_id, topic_id, *_ in result if topic_id == 1] == list(
        range(60)
    )
    assert sorted(result[0][3].split()[:6]) == [f"rare{number}" for number in range(6)]


def test_story_ids_are_stable_as_stories_start_and_end(spark, inbox, job_folders):
    later_topics = ["moon", *TOPICS[1:]]
    isolated_post = dict(post_id=-1, received_at=at(0), text="alone")
    batches = [[], [isolated_post], make_topic_posts(TOPICS, 1600)]
    batches += [
        make_topic_posts(later_topics, 1600, 1600 * day, 86_400 * day) for day in (1, 2)
    ]
    batches[-1] += [
        post | {"received_at": at(2 * 86_400)} for post in batches[2][:99]
    ] * 2
    job = StoriesJob(spark, *job_folders).catch_up(inbox.add_rows("posts", *batches))

    def read_stories(batch_id):
        report_df = job.reports.read_batch(batch_id)
        return rows(
            report_df.select(left("word", lit(4)), "story_id", "post_count").distinct()
        )

    first, last = read_stories(2), read_stories(4)
    assert read_stories(0) == read_stories(1) == []
    assert [(topic, size) for topic, _, size in first] == [
        (t, 200) for t in sorted(TOPICS)
    ]
    continued = [
        (topic, story_id, 600) for topic, story_id, _ in first if topic != "ball"
    ]
    assert last == sorted([*continued, ("moon", 9, 400)])
    members = rows(job.members.read().select("post_id", "story_id"))
    assert len(members) == 1 + 3 * 1600 and members[0] == (-1, None)


def test_suggested_keywords_match_track_topic(spark, tmp_path):
    keyword_lists = ["BALL0,ball1", "rain3 rain4", None, "unheard", "🔥"]
    tracks = [
        dict(track_id=track_id, keywords=keywords)
        for track_id, keywords in enumerate(keyword_lists)
    ]
    posts = make_topic_posts(TOPICS, 2400)
    for post in posts[TOPICS.index("vote") :: 5 * len(TOPICS)]:
        post["text"] += " 🔥"
    tables = {"posts": posts, "keyword_tracks": tracks}
    result_df = learning.similar_keywords(spark, write_tables(tmp_path, tables))
    emoji_suggestions = rows(result_df.filter("track_id = 4").select("suggestion"))
    assert emoji_suggestions == [(f"vote{number}",) for number in range(10)]
    assert rows(
        result_df.filter("rank <= 8 AND track_id < 4").select("track_id", "suggestion")
    ) == [
        *((0, f"ball{number}") for number in range(2, 10)),
        *((1, f"rain{number}") for number in (0, 1, 2, 5, 6, 7, 8, 9)),
    ]
    assert result_df.filter(~col("similarity").between(0, 1)).isEmpty()


def test_injected_faults_get_highest_anomaly_scores(spark, tmp_path):
    def make_snapshot(feed_id, second):
        healthy = f"{second} {second + 1} {second + 2}"
        faults = {0: None, 1: "7 7 7", 2: f"{second} {second + 1} oops"}
        return faults.get(feed_id, healthy) if second // 60 == 5 else healthy

    settings = dict(
        endpoint="feed.invalid:1", buffer_size=3, produce_ms=1000, send_ms=2000
    )
    refused_conn = dict(
        feed_id=3, opened_at=at(310), closed_at=at(310), end_reason="refused"
    )
    tables = {
        "feeds": [
            dict(feed_id=feed_id, started_at=at(0), **settings) for feed_id in range(8)
        ],
        "feed_connections": [
            dict(conn_id=n, feed_id=n, opened_at=at(0)) for n in range(8)
        ]
        + [dict(conn_id=conn_id, **refused_conn) for conn_id in range(10, 40)],
        "feed_lines": [
            dict(feed_id=feed_id, received_at=at(second), value=value)
            for feed_id in range(8)
            for second in range(0, 600, 2)
            if (value := make_snapshot(feed_id, second))
        ],
    }
    scores_df = learning.feed_anomaly_scores(spark, write_tables(tmp_path, tables))
    second = unix_seconds("minute_start")
    anomalies_df = scores_df.filter("score > 3").select(
        "feed_id", second, "main_signal"
    )
    assert scores_df.count() == 8 * 10
    signals = ["rate", "repeats", "rejects", "reconnects"]
    assert rows(anomalies_df) == [
        (feed_id, 300, signal) for feed_id, signal in enumerate(signals)
    ]


def test_stalled_feed_is_scored_until_it_stops_or_data_ends(spark, tmp_path):
    settings = dict(
        endpoint="feed.invalid:1", buffer_size=1, produce_ms=1000, send_ms=1000
    )
    tables = {
        "feeds": [
            dict(feed_id=1, **settings),
            dict(feed_id=2, stopped_at=at(1800), **settings),
        ],
        "feed_connections": [
            dict(conn_id=n, feed_id=n, opened_at=at(0)) for n in (1, 2)
        ],
        "feed_lines": [
            dict(feed_id=1, received_at=at(second), value=str(second))
            for second in [*range(600), 3 * 3600]
        ],
    }
    scores_df = learning.feed_anomaly_scores(spark, write_tables(tmp_path, tables))
    assert rows(scores_df.groupBy("feed_id").count()) == [(1, 181), (2, 31)]


@pytest.mark.parametrize(
    "query, keys",
    [
        (learning.post_topics, ["post_id"]),
        (learning.similar_keywords, ["track_id", "rank"]),
        (learning.stream_post_clusters, ["story_id", "rank"]),
        (learning.feed_anomaly_scores, ["feed_id", "minute_start"]),
    ],
)
def test_models_return_unique_keys_and_finite_values_on_edge_cases(
    spark, awkward_dir, query, keys
):
    result = query(spark, awkward_dir).collect()
    assert len({tuple(row[key] for key in keys) for row in result}) == len(result)
    assert all(
        math.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )
