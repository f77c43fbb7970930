"""DuckDB SQL equivalents of the queries in `plans.words`."""

from tidetally.plans.shared_sql import BATCH_ID, WORD_LIST, WORDS, floor_time

_LATEST_US = "(SELECT epoch_us(max(received_at)) FROM posts)"

POST_WORDS = f"WITH {WORDS} SELECT post_id, pos, word FROM words"

DOCUMENT_WORD_RANKING = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS cnt
FROM (SELECT unnest({WORD_LIST}) AS word FROM documents) GROUP BY word
"""

TOP_WORDS_REPORT = f"""
WITH leaders AS (SELECT * FROM ({DOCUMENT_WORD_RANKING}) WHERE rank <= 5)
SELECT 1::BIGINT AS line_no,
       '############## ' || if(count(*) = 0, ' Empty RDD', 'Top 5 words') AS line FROM leaders
UNION ALL SELECT rank + 1, word || chr(9) || cnt FROM leaders
UNION ALL SELECT count(*) + 2, '############## ' FROM leaders HAVING count(*) > 0
"""

BATCH_WORD_COUNTS = f"""
WITH {WORDS} SELECT {BATCH_ID} AS batch_id, word, count(*) AS cnt FROM words GROUP BY ALL
"""

RUNNING_WORD_COUNTS = f"""
SELECT batch_id, word, (sum(cnt) OVER (PARTITION BY word ORDER BY batch_id))::BIGINT AS cnt
FROM ({BATCH_WORD_COUNTS})
"""

# A word can only enter the top five in a batch where it has one of the five highest updated totals.
RUNNING_TOP_WORDS = f"""
WITH totals AS ({RUNNING_WORD_COUNTS}),
standing AS (
    SELECT word, cnt, batch_id AS since,
           lead(batch_id, 1, 9223372036854775807)
               OVER (PARTITION BY word ORDER BY batch_id) AS until
    FROM totals QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY cnt DESC, word) <= 5
)
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY cnt DESC, word) AS rank,
       word, cnt
FROM (SELECT DISTINCT {BATCH_ID} AS batch_id FROM posts)
JOIN standing ON batch_id >= since AND batch_id < until
QUALIFY rank <= 5
"""

SLIDING_TOP_WORDS = f"""
WITH {WORDS},
counts AS (
    SELECT pane - to_minutes(back) AS window_start, word, count(*) AS cnt
    FROM (SELECT word, {floor_time("received_at", 60)} AS pane, unnest(range(10)) AS back
          FROM words)
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS rank,
       word, cnt
FROM counts QUALIFY rank <= 5
"""

TRENDING_WORDS = f"""
WITH {WORDS},
counts AS (
    SELECT {floor_time("received_at", 600)} AS period_start, word, count(*) AS cnt
    FROM words GROUP BY ALL
),
changes AS (
    SELECT own.*, coalesce(previous.cnt, 0) AS prev_cnt, (own.cnt + 1) / (prev_cnt + 1) AS growth
    FROM counts own LEFT JOIN counts previous
        ON own.word = previous.word AND own.period_start = previous.period_start + to_minutes(10)
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY growth DESC, cnt DESC, word) AS rank,
       word, cnt, prev_cnt, growth
FROM changes WHERE cnt > prev_cnt QUALIFY rank <= 5
"""

LANGUAGE_TOP_WORDS = f"""
WITH {WORDS},
counts AS (SELECT coalesce(lang, 'und') AS lang, word, count(*) AS cnt FROM words GROUP BY 1, 2)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS rank, word, cnt,
       cnt / sum(cnt) OVER (PARTITION BY lang) AS share
FROM counts QUALIFY rank <= 5
"""

FREQUENT_PHRASES = f"""
WITH {WORDS},
phrases AS (
    SELECT word AS first_word, next_word AS second_word, count(*) AS cnt
    FROM words WHERE next_word IS NOT NULL GROUP BY ALL
)
SELECT *, cnt * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY first_word)
                                    * sum(cnt) OVER (PARTITION BY second_word)) AS lift
FROM phrases QUALIFY cnt >= 5
"""

FLOODED_WORDS = f"""
WITH {WORDS}
SELECT word, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS cnt, author_id,
       count(*) AS author_cnt
FROM words GROUP BY word, author_id
QUALIFY cnt >= 20 AND author_id IS NOT NULL AND author_cnt * 2 > cnt
"""

STREAM_TOP_WORDS = f"""
WITH {WORDS}
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS cnt
FROM words GROUP BY word QUALIFY rank <= 5
"""

STREAM_WORD_TOTALS_RESUME = (
    f"WITH {WORDS} SELECT word, count(*) AS cnt FROM words GROUP BY word"
)

STREAM_DEDUP_WORD_COUNTS = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({WORD_LIST}) AS word FROM (SELECT DISTINCT post_id, text FROM posts))
GROUP BY word
"""

BACKFILL_THEN_STREAM_WORDS = f"""
WITH {WORDS}
SELECT word, count(*) FILTER (received_at < TIMESTAMPTZ '2024-03-01 00:00:00+00') AS archive_cnt,
       count(*) - archive_cnt AS live_cnt, count(*) AS cnt
FROM words GROUP BY word
"""

WORD_STATE_SNAPSHOTS = f"""
WITH {WORDS},
hours AS (SELECT DISTINCT floor({BATCH_ID} / 3600)::BIGINT AS batch_id FROM posts)
SELECT batch_id, word, count(*) AS cnt
FROM hours JOIN words ON {BATCH_ID} < (batch_id + 1) * 3600 GROUP BY ALL
"""

STREAM_SLIDING_WORD_COUNTS = f"""
WITH {WORDS}
SELECT pane - to_minutes(back) AS window_start, word, count(*) AS cnt
FROM (SELECT word, {floor_time("created_at", 300)} AS pane, unnest([0, 5]) AS back
      FROM words WHERE epoch_us(received_at) - epoch_us(created_at) <= 600000000)
GROUP BY ALL
"""

STREAM_EXPIRING_WORD_COUNTS = f"""
WITH {WORDS},
pauses AS (
    SELECT word, received_at, epoch_us(received_at) - epoch_us(
               lag(received_at) OVER (PARTITION BY word ORDER BY received_at)) AS pause_us
    FROM words
),
restarts AS (
    SELECT word, max(received_at) AS first_seen FROM pauses
    WHERE pause_us IS NULL OR pause_us > 600000000 GROUP BY word
)
SELECT word, count(*) AS cnt, first_seen, max(received_at) AS last_seen
FROM words JOIN restarts USING (word) WHERE received_at >= first_seen
GROUP BY ALL HAVING {_LATEST_US} - epoch_us(max(received_at)) <= 600000000
"""

STREAM_DECAYED_WORD_SCORES = f"""
WITH {WORDS}
SELECT word, sum(pow(0.5, ({_LATEST_US} - epoch_us(received_at)) / 600000000)) AS score,
       count(*) AS cnt
FROM words GROUP BY word
"""

STREAM_WORD_STREAK_FOLD = f"""
WITH {WORDS},
minutes AS (
    SELECT word, {floor_time("received_at", 60)} AS minute, count(*) AS cnt FROM words GROUP BY ALL
),
streaks AS (
    SELECT word, min(minute) AS start, count(*) AS length, sum(cnt) AS total, max(cnt) AS peak
    FROM (SELECT *,
                 minute - to_minutes(row_number() OVER (PARTITION BY word ORDER BY minute)) AS run
          FROM minutes)
    GROUP BY word, run
)
SELECT word, sum(total)::BIGINT AS cnt, max(peak) AS peak_cnt, count(*) AS streaks,
       max(length) AS longest_streak, first(start ORDER BY length DESC, start) AS longest_start
FROM streaks GROUP BY word
"""
