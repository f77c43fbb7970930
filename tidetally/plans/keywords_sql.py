"""DuckDB reference SQL for the queries in `plans.keywords`."""

from tidetally.plans.shared_sql import (
    BATCH_ID,
    FIRST_DELIVERIES,
    HAS_KEYWORD,
    NON_WORD_CHAR,
    WORD_LIST,
    WORDS,
    floor_time,
)


def _mark_boundaries(column: str) -> str:
    """Build SQL that lowercases `column` and marks where a keyword match may start or end."""
    marked = rf"regexp_replace(lower({column}), '{NON_WORD_CHAR}', chr(3) || '\0' || chr(2), 'g')"
    return f"chr(2) || {marked} || chr(3)"


_MATCHED_KEYWORDS = f"""
listed AS (
    SELECT *
    FROM (SELECT track_id, unnest(string_split(keywords, ',')) AS keyword FROM keyword_tracks)
    WHERE keyword <> ''
),
held AS (
    SELECT keyword, text
    FROM (SELECT DISTINCT keyword, {_mark_boundaries("keyword")} AS bounded_keyword FROM listed)
    JOIN (SELECT DISTINCT text, {_mark_boundaries("text")} AS bounded_text FROM posts)
        ON contains(bounded_text, bounded_keyword)
)"""

_MATCHED_POSTS = f"""
{_MATCHED_KEYWORDS},
taken AS (
    SELECT track_id, post_id, received_at, text
    FROM posts
    JOIN (SELECT DISTINCT track_id, text FROM held JOIN listed USING (keyword)) USING (text)
    UNION ALL
    SELECT unnest((SELECT list(track_id) FROM keyword_tracks ANTI JOIN listed USING (track_id))),
           post_id, received_at, text
    FROM posts
)"""

KEYWORD_FILTER = f"SELECT post_id, received_at, text FROM posts WHERE {HAS_KEYWORD}"

STATE_SIZE = f"""
WITH {WORDS},
earliest AS (SELECT word, min({BATCH_ID}) AS batch_id FROM words WHERE has_keyword GROUP BY word)
SELECT batch_id, (sum(count(word)) OVER (ORDER BY batch_id))::BIGINT AS known_words,
       known_words = 0 AS is_empty
FROM (SELECT DISTINCT {BATCH_ID} AS batch_id FROM posts) LEFT JOIN earliest USING (batch_id)
GROUP BY batch_id
"""

KEYWORD_ASSOCIATED_WORDS = f"""
WITH {FIRST_DELIVERIES},
labelled AS (SELECT {HAS_KEYWORD} AS has_keyword, list_distinct({WORD_LIST}) AS list FROM firsts)
SELECT word, count(*) FILTER (has_keyword) AS matching_posts, count(*) AS all_posts,
       matching_posts / all_posts / (SELECT avg(has_keyword::INT) FROM labelled) AS lift
FROM (SELECT has_keyword, unnest(list) AS word FROM labelled)
GROUP BY word HAVING matching_posts >= 5
"""

TRACK_TOP_WORDS = f"""
WITH {_MATCHED_POSTS}
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, word) AS rank,
       word, count(*) AS cnt
FROM (SELECT track_id, unnest({WORD_LIST}) AS word FROM taken)
GROUP BY track_id, word QUALIFY rank <= 5
"""

KEYWORD_TIMELINE = f"""
WITH {FIRST_DELIVERIES}, {_MATCHED_KEYWORDS}
SELECT keyword, {floor_time("received_at", 60)} AS minute_start, count(*) AS post_count,
       count(DISTINCT author_id) AS author_count
FROM firsts JOIN held USING (text) GROUP BY ALL
"""

STREAM_KEYWORD_TOP_WORDS = f"""
WITH {WORDS}
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS cnt
FROM words WHERE has_keyword GROUP BY word QUALIFY rank <= 5
"""

STREAM_TRACK_ROUTING = (
    f"WITH {_MATCHED_POSTS} SELECT DISTINCT track_id, post_id FROM taken"
)

STREAM_TRACK_BURSTS = f"""
WITH {_MATCHED_POSTS},
volumes AS (
    SELECT track_id, {floor_time("received_at", 60)} AS minute, count(DISTINCT post_id) AS volume
    FROM taken GROUP BY ALL
),
hot AS (
    SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY track_id ORDER BY minute)) AS run
    FROM volumes AS own
    WHERE volume >= 5
      AND minute >= (SELECT min({floor_time("received_at", 60)}) FROM posts) + to_minutes(10)
      AND 10 * volume > 3 * (
          SELECT coalesce(sum(volume), 0) FROM volumes
          WHERE track_id = own.track_id
            AND minute >= own.minute - to_minutes(10) AND minute < own.minute)
)
SELECT track_id, min(minute) AS first_minute, max(minute) AS last_minute,
       sum(volume)::BIGINT AS volume, max(volume) AS peak_volume
FROM hot GROUP BY track_id, run
"""
