"""Small edge-case tables that satisfy only the data model's minimal constraints.

All lines, posts and payloads are synthetic, including the malformed ones. Timestamps fall around
the epoch and on window boundaries, keys are skewed (one holds about a third of the rows), rows are
duplicated, and the files are unsorted.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

LEAST, GREATEST = -(2**63), 2**63 - 1

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
ARROW_SCHEMAS = {
    "feed_lines": pa.schema(
        dict(line_id=_ID, feed_id=_ID, conn_id=_ID, received_at=_TIME, value=_TEXT)
    ),
    "feed_values": pa.schema(dict(value_id=_ID, feed_id=_ID, produced_at=_TIME, n=_ID)),
    "feeds": pa.schema(
        dict(feed_id=_ID, endpoint=_TEXT, buffer_size=_ID, produce_ms=_ID, send_ms=_ID)
        | dict(started_at=_TIME, stopped_at=_TIME)
    ),
    "feed_connections": pa.schema(
        dict(conn_id=_ID, feed_id=_ID, opened_at=_TIME, closed_at=_TIME)
        | dict(end_reason=_TEXT, error_text=_TEXT)
    ),
    "posts": pa.schema(
        dict(post_id=_ID, received_at=_TIME, created_at=_TIME, author_id=_ID)
        | dict(
            author=pa.struct(dict(screen_name=_TEXT, followers=_ID)),
            lang=_TEXT,
            text=_TEXT,
        )
        | dict(reply_to_id=_ID, repost_of_id=_ID)
    ),
    "post_payloads": pa.schema(dict(payload_id=_ID, received_at=_TIME, payload=_TEXT)),
    "keyword_tracks": pa.schema(dict(track_id=_ID, keywords=_TEXT)),
    "documents": pa.schema(dict(doc_id=_ID, text=_TEXT)),
}

_BOUNDARY_NUMBERS = [
    LEAST,
    LEAST + 1,
    -65,
    -64,
    -1,
    62,
    63,
    64,
    2**53 + 1,
    GREATEST - 1,
    GREATEST,
]
_EDGE_CASE_TOKENS = (
    f"+7 007 -0 {'0' * 30}5 1.5 1e3 0x10 + 5\t 5\r ٣ {GREATEST + 1}".split(" ")
)
_WORDS = (
    "red red red red blue blue Red red, ż z\N{COMBINING DOT ABOVE} \N{FULLWIDTH TILDE} 🔥 "
    "\t \N{EM SPACE} \N{NO-BREAK SPACE} a\tb x\r polska POLAND! #Polska #poland my_poland poland24 "
    "𠮷polska c++ C++x (beta) NĄGY nągy @ann @Bob x@y #a #b #C#d"
).split(" ")
_TRACKS = [
    None,
    "",
    ",,",
    "polska,poland",
    "poland,polska",
    "POLSKA,polska",
    "c++,(beta)",
    "🔥",
]
_TRACKS += ["red blue, red", "#polska", "nągy,,", "never", "\\E,\\Q", " "]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"id":1,"text":"cut',
    "<html>",
    '"text"',
]
_MALFORMED_PAYLOADS += [
    '{"limit":{"missed":3}}',
    '{"limit":{"missed":"3"}}',
    '{"delete":{"id":2.0}}',
]
_MALFORMED_PAYLOADS += [
    '{"id":1,"text":"a"} junk',
    '[{"id":1,"text":"a"}]',
    "{'id':1,'text':'a'}",
]


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after the epoch."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def rows(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    return {
        "feed_lines": _shuffle_with_duplicates(
            rng, [_random_line(rng, line_id) for line_id in range(-20, 700)]
        ),
        "feed_values": _shuffle_with_duplicates(
            rng, [_random_value(rng, value_id) for value_id in range(900)]
        ),
        "feeds": _random_feeds(rng),
        "feed_connections": [_random_connection(rng, conn_id) for conn_id in range(60)],
        "posts": _shuffle_with_duplicates(rng, _posts(rng)),
        "post_payloads": _shuffle_with_duplicates(
            rng, [_random_payload(rng, payload_id) for payload_id in range(200)]
        ),
        "keyword_tracks": [
            dict(track_id=i, keywords=keywords) for i, keywords in enumerate(_TRACKS)
        ],
        "documents": [
            dict(doc_id=doc_id, text=_random_text(rng)) for doc_id in range(60)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 3) -> str:
    """Write each table as a directory of Parquet files, and return the data directory."""
    for name, table_rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            table = pa.Table.from_pylist(table_rows[part::files], ARROW_SCHEMAS[name])
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _shuffle_with_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    with_duplicates = (
        records + rng.sample(records, len(records) // 8) + records[:1] * 20
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_feed_id(rng: Random) -> int:
    return rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99])


def _random_feed_time(rng: Random) -> datetime:
    start = rng.choice([-120, -120, -120, 3540])
    return at(
        start + rng.randrange(0, 200, 5) + rng.choice([0, 0, 0, 1e-6, -1e-6, 0.5])
    )


def _random_number(rng: Random) -> int:
    small_value = rng.randrange(8)
    cross_page_value = rng.randrange(-70, 140)
    return rng.choice([0, small_value, cross_page_value, rng.choice(_BOUNDARY_NUMBERS)])


def _random_line(rng: Random, line_id: int) -> dict:
    feed_id = _random_feed_id(rng)
    tokens = [str(_random_number(rng)) for _ in range(rng.choice([1, 1, 1, 2, 5]))]
    if feed_id != 2 and rng.random() < 0.15:
        tokens.insert(rng.randrange(len(tokens) + 1), rng.choice(_EDGE_CASE_TOKENS))
    content = (
        "words only" if feed_id == 3 else rng.choice([" ", "  ", "\n"]).join(tokens)
    )
    return dict(
        line_id=line_id * 2**40,
        feed_id=feed_id,
        conn_id=feed_id * 10 + (feed_id > 1) * rng.randrange(2),
        received_at=_random_feed_time(rng),
        value=rng.choices([content, "", " ", None], [15, 4, 1, 1])[0],
    )


def _random_value(rng: Random, value_id: int) -> dict:
    # Feed 99 has lines but no values; feed 8 has values but no lines.
    feed_id = min(_random_feed_id(rng), 8)
    produced_at = _random_feed_time(rng)
    return dict(
        value_id=value_id,
        feed_id=feed_id,
        produced_at=produced_at,
        n=_random_number(rng),
    )


def _random_feeds(rng: Random) -> list[dict]:
    settings = [
        (3, 7, 5000),
        (1, 1000, 700),
        (GREATEST, 999, 60_000),
        (0, 0, 1000),
        (2, -5, 0),
    ]
    settings += [
        (4, GREATEST, GREATEST),
        (20, 60_000, 10_000),
        (5, 500, 15_000),
        (5, 500, 500),
    ]
    return [
        dict(feed_id=feed_id, endpoint=f"feed{feed_id}.invalid:1", started_at=at(-30))
        | dict(buffer_size=size, produce_ms=produce_ms, send_ms=send_ms)
        | dict(stopped_at=rng.choice([None, at(-31), at(-30), at(30), at(45.000001)]))
        for feed_id, (size, produce_ms, send_ms) in enumerate(settings, 1)
    ]


def _random_connection(rng: Random, conn_id: int) -> dict:
    opened_at = _random_feed_time(rng)
    closed_at = opened_at + timedelta(seconds=rng.choice([-5, 0, 5, 5, 10, 40]))
    return dict(
        conn_id=conn_id,
        feed_id=_random_feed_id(rng),
        opened_at=opened_at,
        closed_at=None if conn_id % 29 == 28 else closed_at,
        end_reason=rng.choice([None, "eof", "error", "refused", "REFUSED"]),
    )


def _random_text(rng: Random) -> str | None:
    words = rng.choices(_WORDS, k=rng.choice([0, 1, 3, 6, 12]))
    words += [f"rare{rng.randrange(60)}"] * rng.randrange(3)
    return None if rng.random() < 0.08 else rng.choice([" ", " \n"]).join(words)


def _posts(rng: Random) -> list[dict]:
    deliveries = {}
    for post_id in [*range(260), *rng.sample(range(260), 40)]:
        received_seconds = rng.randrange(-4200, 3000, 60) + rng.choice(
            [0, 0, 0, 1e-6, -0.5]
        )
        delay = rng.choice([None, -20, 0, 3, 600, 600.000001, 90_000])
        in_reply_chain = post_id >= 220
        parent_id = rng.choice([None, 0, rng.randrange(-9, 270)])
        deliveries[post_id, received_seconds] = dict(
            post_id=post_id,
            received_at=at(received_seconds),
            created_at=None if delay is None else at(received_seconds - delay),
            author_id=7 if in_reply_chain else rng.choice([None, 1, 1, 1, 2, 3]),
            lang=rng.choice([None, "und", "pl", "PL", "en"]),
            text=(
                _make_hashtag_chain_text(post_id)
                if in_reply_chain
                else _random_text(rng)
            ),
            reply_to_id=post_id - 1 if in_reply_chain else parent_id,
        )
    blank_post = dict(post_id=999, received_at=at(3601), text=" ")
    last_nonblank_post = dict(post_id=998, received_at=at(3001), text="#a #t0 red")
    return [*deliveries.values(), blank_post, last_nonblank_post]


def _make_hashtag_chain_text(post_id: int) -> str:
    """Build post text that links hashtags into long chains, with names unsorted along each chain."""
    edge_index = post_id - 220
    return (
        "flood"
        if edge_index == 5
        else f"flood #t{edge_index * 7 % 41} #T{(edge_index + 1) * 7 % 41}"
    )


def _random_payload(rng: Random, payload_id: int) -> dict:
    post = {
        "quoted": {"id": 5, "text": "polska nested"},
        "id": rng.choice(
            [rng.randrange(40)] * 12 + [None, "7", 7.0, LEAST, GREATEST + 1]
        ),
        "text": rng.choice([_random_text(rng)] * 12 + [5, {"text": "polska"}]),
        "created_ms": rng.choice([-1, 1_709_251_200_123, None, "soon", 1.5, GREATEST]),
        "lang": rng.choice(["pl", None, 3]),
        "user": rng.choice([{"id": 4}, {"id": "4"}, None, [4]]),
        "reposts": rng.choice([0, 9, True, "9"]),
        "delete": rng.choice([None] * 9 + [{"id": 39}]),
    }
    choices = [
        json.dumps(post, ensure_ascii=rng.random() < 0.5),
        json.dumps({"delete": {"id": rng.randrange(45)}}),
        rng.choice(_MALFORMED_PAYLOADS),
    ]
    received_at = at(rng.randrange(-3600, 7200, 1800))
    payload = rng.choices(choices, [14, 1, 5])[0]
    return dict(payload_id=payload_id, received_at=received_at, payload=payload)
