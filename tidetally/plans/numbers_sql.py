"""DuckDB reference SQL for the queries in `plans.numbers`."""

from tidetally.plans.shared_sql import BATCH_ID, TOKENS, floor_time

PARSED_NUMBERS = f"WITH {TOKENS} SELECT line_id, pos, n FROM numbers"

REJECTED_TOKENS = f"""
WITH {TOKENS}
SELECT line_id, {BATCH_ID} AS batch_id, pos, token,
       if(regexp_full_match(token, '[+-]?[0-9]+'), 'out_of_range', 'not_integer') AS reason
FROM tokens WHERE n IS NULL
"""

STRICT_DISTINCT_COUNT = f"""
WITH {TOKENS},
bad AS (
    SELECT conn_id, line_id, token FROM tokens WHERE n IS NULL
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY line_id, pos) = 1
),
counts AS (SELECT conn_id, count(DISTINCT n) AS size FROM numbers GROUP BY conn_id)
SELECT conn_id, token IS NOT NULL AS failed, line_id AS bad_line_id, token AS bad_token,
       CASE WHEN token IS NULL THEN coalesce(size, 0) END AS distinct_count
FROM (SELECT DISTINCT conn_id FROM feed_lines)
LEFT JOIN bad USING (conn_id) LEFT JOIN counts USING (conn_id)
"""

FEED_DISTINCT_COUNTS = f"""
WITH {TOKENS}
SELECT feed_id, count(n) AS numbers, count(DISTINCT n) AS distinct_count,
       min(n) AS min_n, max(n) AS max_n,
       (count(n) - count(DISTINCT n)) / nullif(count(n), 0) AS repeat_share
FROM (SELECT DISTINCT feed_id FROM feed_lines) LEFT JOIN numbers USING (feed_id)
GROUP BY feed_id
"""

DISTINCT_NUMBERS_REPORT = f"""
WITH {TOKENS}
SELECT feed_id,
       '############## '
           || if(count(n) = 0, 'Empty RDD', 'Distinct numbers up to date: ' || count(n))
           AS count_line,
       '############## Numbers up to date: [' || string_agg(n::VARCHAR, ', ' ORDER BY n) || ']'
           AS set_line
FROM (SELECT DISTINCT feed_id FROM feed_lines)
LEFT JOIN (SELECT DISTINCT feed_id, n FROM numbers) USING (feed_id)
GROUP BY feed_id
"""

DISTINCT_NUMBERS_PARTS = f"""
WITH {TOKENS}
SELECT feed_id, n >> 16 AS part_no, count(*) AS size,
       string_agg(n::VARCHAR, ', ' ORDER BY n) AS listed
FROM (SELECT DISTINCT feed_id, n FROM numbers) GROUP BY feed_id, part_no
"""

RUNNING_DISTINCT_COUNT = f"""
WITH {TOKENS},
earliest AS (SELECT n, min({BATCH_ID}) AS batch_id FROM numbers GROUP BY n)
SELECT batch_id, count(n) AS new_count,
       (sum(count(n)) OVER (ORDER BY batch_id))::BIGINT AS distinct_count
FROM (SELECT DISTINCT {BATCH_ID} AS batch_id FROM feed_lines) LEFT JOIN earliest USING (batch_id)
GROUP BY batch_id
"""

BATCH_INPUT_COUNTS = f"""
WITH {TOKENS},
loads AS (
    SELECT {BATCH_ID} AS batch_id, count(*) AS lines, count(DISTINCT feed_id) AS feeds
    FROM feed_lines GROUP BY ALL
),
parsed AS (
    SELECT {BATCH_ID} AS batch_id, count(n) AS good, count(*) - count(n) AS bad
    FROM tokens GROUP BY ALL
)
SELECT batch_id, lines, feeds, coalesce(good, 0) AS numbers, coalesce(bad, 0) AS rejects,
       coalesce(batch_id - lag(batch_id) OVER (ORDER BY batch_id) - 1, 0) AS idle_before
FROM loads LEFT JOIN parsed USING (batch_id)
"""

SLIDING_DISTINCT_NUMBERS = f"""
WITH {TOKENS}
SELECT pane - to_seconds(back) AS window_start, count(DISTINCT n) AS distinct_count
FROM (SELECT n, {floor_time("received_at", 10)} AS pane, unnest(range(0, 60, 10)) AS back
      FROM numbers)
GROUP BY ALL
"""

SORTED_DISTINCT_NUMBERS = f"""
WITH {TOKENS}
SELECT row_number() OVER (ORDER BY n) AS rank, n FROM (SELECT DISTINCT n FROM numbers)
"""

NUMBER_GAPS = f"""
WITH {TOKENS},
neighbours AS (
    SELECT feed_id, n::HUGEINT AS high, lag(n) OVER (PARTITION BY feed_id ORDER BY n) AS low
    FROM (SELECT DISTINCT feed_id, n FROM numbers)
)
SELECT feed_id, low + 1 AS gap_start, (high - 1)::BIGINT AS gap_end,
       (high - low - 1)::DECIMAL(20, 0) AS missing
FROM neighbours WHERE high - low > 1
"""

NUMBER_RANGES = f"""
WITH {TOKENS},
islands AS (
    SELECT n, n::HUGEINT - row_number() OVER (ORDER BY n) AS island
    FROM (SELECT DISTINCT n FROM numbers)
)
SELECT row_number() OVER (ORDER BY min(n)) AS rank, min(n) AS range_start, max(n) AS range_end,
       count(*) AS size
FROM islands GROUP BY island
"""

NUMBER_REGISTRY_MERGE = f"""
WITH {TOKENS}
SELECT n, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS occurrences
FROM (SELECT DISTINCT * FROM numbers) GROUP BY n
"""

STREAM_DISTINCT_COUNT = (
    f"WITH {TOKENS} SELECT count(DISTINCT n) AS distinct_count FROM numbers"
)

STREAM_SORTED_NUMBERS = SORTED_DISTINCT_NUMBERS

STREAM_STRICT_DISTINCT_COUNT = f"""
WITH {TOKENS},
bad AS (
    SELECT conn_id, {BATCH_ID} AS bad_interval, line_id AS bad_line_id, token AS bad_token
    FROM tokens WHERE n IS NULL
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY received_at, line_id, pos) = 1
),
counts AS (
    SELECT conn_id, count(DISTINCT n) AS size FROM numbers LEFT JOIN bad USING (conn_id)
    WHERE bad_interval IS NULL OR {BATCH_ID} < bad_interval GROUP BY conn_id
)
SELECT conn_id, bad_token IS NOT NULL AS failed, bad_interval, bad_line_id, bad_token,
       coalesce(size, 0) AS published_count
FROM (SELECT DISTINCT conn_id FROM feed_lines)
LEFT JOIN bad USING (conn_id) LEFT JOIN counts USING (conn_id)
"""
