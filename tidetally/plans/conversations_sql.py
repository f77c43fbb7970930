"""DuckDB reference queries for `plans.conversations`."""

from tidetally.plans.shared_sql import (
    FIRST_DELIVERIES,
    NAME,
    NON_WORD_CHAR,
    WORD_LIST,
    WORDS,
)

_TAGS = f"""
tags AS (
    SELECT post_id, author_id, text,
           lower(unnest(regexp_extract_all(text, '(?:^|{NON_WORD_CHAR})([#@]{NAME}+)', 1))) AS tag
    FROM posts
)"""

_HASHTAG_LINKS = f"""
{_TAGS},
hashtags AS (SELECT DISTINCT text, tag FROM tags WHERE starts_with(tag, '#')),
links AS (SELECT DISTINCT a.tag, b.tag AS other FROM hashtags a JOIN hashtags b USING (text))"""

TOP_TAGS_BY_REACH = f"""
WITH {_TAGS},
reach AS (
    SELECT if(starts_with(tag, '#'), 'hashtag', 'mention') AS kind, tag,
           count(DISTINCT author_id) AS author_count, count(DISTINCT post_id) AS post_count
    FROM tags WHERE author_id IS NOT NULL GROUP BY ALL
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY author_count DESC, tag) AS rank,
       tag, author_count, post_count
FROM reach QUALIFY rank <= 5
"""

HASHTAG_COMPONENTS = f"""
WITH RECURSIVE {_HASHTAG_LINKS},
reached(origin, tag) AS (
    SELECT tag, tag FROM links GROUP BY tag HAVING tag = min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (tag)
)
SELECT tag AS hashtag, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
FROM reached GROUP BY tag
"""

KEYWORD_EXPANSION = f"""
WITH RECURSIVE {_HASHTAG_LINKS},
reached(hashtag, hops) USING KEY (hashtag) AS (
    SELECT DISTINCT tag, 0::BIGINT FROM links WHERE tag IN ('#polska', '#poland')
    UNION ALL
    SELECT DISTINCT other, hops + 1 FROM reached JOIN links ON tag = hashtag
    WHERE other NOT IN (SELECT hashtag FROM recurring.reached)
)
SELECT * FROM reached
"""

WORD_CENTRALITY = f"""
WITH RECURSIVE {WORDS},
arcs AS (
    SELECT word, neighbour, count(*) AS weight,
           (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS strength
    FROM (SELECT unnest([word, next_word]) AS word, unnest([next_word, word]) AS neighbour
          FROM words WHERE has_keyword AND word <> next_word)
    GROUP BY word, neighbour
),
scores(iteration, word, score) AS (
    SELECT DISTINCT 0, word, 1::DOUBLE FROM arcs
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 + 0.85 * sum(score * weight / strength)
    FROM scores JOIN arcs USING (word) WHERE iteration < 20 GROUP BY iteration, neighbour
)
SELECT word, strength, score
FROM scores JOIN (SELECT DISTINCT word, strength FROM arcs) USING (word) WHERE iteration = 20
"""

THREAD_TOP_WORDS = f"""
WITH RECURSIVE {FIRST_DELIVERIES},
replies AS (
    SELECT post_id, reply_to_id FROM firsts
    WHERE reply_to_id < post_id AND reply_to_id IN (SELECT post_id FROM firsts)
),
members(root_id, post_id, depth) AS (
    SELECT post_id, post_id, 0::BIGINT FROM firsts ANTI JOIN replies USING (post_id)
    UNION ALL
    SELECT root_id, replies.post_id, depth + 1
    FROM members JOIN replies ON reply_to_id = members.post_id
),
leaders AS (
    SELECT root_id, word, count(*) AS cnt
    FROM (SELECT root_id, unnest({WORD_LIST}) AS word FROM members JOIN firsts USING (post_id))
    GROUP BY root_id, word
    QUALIFY row_number() OVER (PARTITION BY root_id ORDER BY cnt DESC, word) = 1
)
SELECT root_id, count(*) AS post_count, max(depth) AS depth, word AS top_word,
       coalesce(cnt, 0) AS top_cnt
FROM members LEFT JOIN leaders USING (root_id) GROUP BY root_id, word, cnt HAVING post_count >= 2
"""
