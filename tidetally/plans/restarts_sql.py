"""DuckDB reference SQL for the queries in `plans.restarts`."""

from tidetally.plans.shared_sql import TOKENS, WORDS

_RECEIVED_BEFORE_START = (
    "start_no > if(received_at < TIMESTAMPTZ '2024-03-01 00:00:00+00', 1, 2)"
)

STREAM_STARTUP_REPORTS = f"""
WITH {TOKENS}, {WORDS},
starts AS (SELECT unnest([1, 2, 3])::BIGINT AS start_no),
leaders AS (
    SELECT start_no, word, count(*) AS cnt,
           row_number() OVER (PARTITION BY start_no ORDER BY count(*) DESC, word) AS rank
    FROM starts JOIN words ON {_RECEIVED_BEFORE_START} GROUP BY start_no, word QUALIFY rank <= 5
)
SELECT 'words' AS job, start_no, coalesce(rank, 1) AS rank, word, coalesce(cnt, 0) AS cnt
FROM starts LEFT JOIN leaders USING (start_no)
UNION ALL
SELECT 'numbers', start_no, 1, NULL, count(DISTINCT n)
FROM starts LEFT JOIN numbers ON {_RECEIVED_BEFORE_START} GROUP BY start_no
"""
