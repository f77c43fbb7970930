"""DuckDB reference SQL for the queries in `plans.feeds`."""

from tidetally.plans.shared_sql import TOKENS, floor_time

_RANKED_VALUES = """
placed AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY produced_at, value_id) AS place
    FROM (SELECT DISTINCT * FROM feed_values)
)"""

_SNAPSHOT_LINES = f"""
{TOKENS},
framed AS (
    SELECT conn_id, line_id, coalesce(value = '', false) AS ends,
           1 + count(*) FILTER (value = '') OVER (
               PARTITION BY conn_id ORDER BY line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS snapshot_no
    FROM (SELECT DISTINCT * FROM feed_lines)
),
contents AS (
    SELECT * FROM framed LEFT JOIN (SELECT DISTINCT line_id, pos, n FROM numbers) USING (line_id)
)"""

SEQUENCE_SOURCE = """
WITH lives AS (
    SELECT *, coalesce(stopped_at, max(greatest(started_at, stopped_at)) OVER ()) AS ended_at
    FROM feeds
),
steps AS (
    SELECT *, unnest(range((epoch_ms(ended_at) - epoch_ms(started_at)) // produce_ms + 2)) AS n
    FROM lives WHERE produce_ms > 0
),
due AS (SELECT *, epoch_us(started_at) + n::HUGEINT * produce_ms * 1000 AS due_us FROM steps)
SELECT feed_id, n, make_timestamptz(due_us::BIGINT) AS due_at
FROM due WHERE due_us < epoch_us(ended_at)
"""

COUNTER_RUNS = f"""
WITH {_RANKED_VALUES},
falls AS (SELECT *, n < lag(n) OVER (PARTITION BY feed_id ORDER BY place) AS fell FROM placed),
runs AS (
    SELECT *, 1 + count(*) FILTER (fell) OVER (PARTITION BY feed_id ORDER BY place) AS run_no
    FROM falls
)
SELECT feed_id, run_no, arg_min(produced_at, place) AS started_at,
       arg_max(produced_at, place) AS ended_at, arg_min(n, place) AS first_n,
       arg_max(n, place) AS last_n, count(*) AS value_count
FROM runs GROUP BY ALL
"""

LAST_N_VALUES = f"""
WITH {_RANKED_VALUES},
wanted AS (
    SELECT value_id, feed_id, unnest(range(greatest(place - buffer_size, 0), place)) + 1 AS place
    FROM placed JOIN feeds USING (feed_id) WHERE buffer_size >= 1
)
SELECT wanted.value_id, feed_id, string_agg(n::VARCHAR, ',' ORDER BY place) AS last_values
FROM wanted JOIN placed USING (feed_id, place) GROUP BY ALL
"""

LAST_N_SNAPSHOTS = f"""
WITH {_RANKED_VALUES},
spans AS (
    SELECT feed_id, buffer_size, send_ms, min(produced_at) AS since, max(produced_at) AS until
    FROM placed JOIN feeds USING (feed_id) WHERE buffer_size >= 1 AND send_ms >= 1 GROUP BY ALL
),
ticks AS (
    SELECT feed_id, buffer_size, until, 1000::HUGEINT * send_ms * unnest(
               range(epoch_ms(since) // send_ms - 1, epoch_ms(until) // send_ms + 1)) AS tick_us
    FROM spans
),
newest AS (
    SELECT ticks.feed_id, tick_us, place, least(place, buffer_size) AS held
    FROM ticks
    ASOF JOIN (SELECT feed_id, produced_at, max(place) AS place FROM placed GROUP BY ALL) moments
        ON ticks.feed_id = moments.feed_id AND tick_us >= epoch_us(produced_at)::HUGEINT
    WHERE tick_us <= epoch_us(until)
),
slots AS (SELECT *, unnest(range(held)) + 1 AS pos FROM newest)
SELECT slots.feed_id, make_timestamptz(tick_us::BIGINT) AS tick, pos, value_id, n
FROM slots JOIN placed ON slots.feed_id = placed.feed_id AND placed.place = slots.place - held + pos
"""

SNAPSHOT_REASSEMBLY = f"""
WITH {_SNAPSHOT_LINES}
SELECT conn_id, snapshot_no, min(line_id) AS first_line_id, count(n) AS numbers,
       first(n ORDER BY line_id, pos) FILTER (n IS NOT NULL) AS first_n,
       last(n ORDER BY line_id, pos) FILTER (n IS NOT NULL) AS last_n,
       bool_or(ends) AS complete
FROM contents GROUP BY ALL
"""

SNAPSHOT_OVERLAP = f"""
WITH {_SNAPSHOT_LINES},
sets AS (
    SELECT conn_id, snapshot_no, list(DISTINCT n) AS own FROM contents WHERE n IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT *, lag(own, 1, []) OVER (PARTITION BY conn_id ORDER BY snapshot_no) AS previous FROM sets
)
SELECT conn_id, count(*) AS snapshots,
       sum(len(list_intersect(own, previous)))::BIGINT AS repeated,
       sum(len(own) - len(list_intersect(own, previous)))::BIGINT AS fresh,
       count(*) FILTER (list_min(own)::HUGEINT - list_max(previous) > 1) AS skips
FROM pairs GROUP BY conn_id
"""

FEED_DELIVERY_AUDIT = f"""
WITH {TOKENS},
compared AS (
    SELECT * FROM (SELECT DISTINCT feed_id, n, true AS sent FROM feed_values)
    FULL JOIN (SELECT DISTINCT feed_id, n, true AS got FROM numbers) USING (feed_id, n)
)
SELECT feed_id, count(sent) AS produced, count(*) FILTER (sent AND got) AS delivered,
       count(*) FILTER (sent AND got IS NULL) AS lost,
       count(*) FILTER (got AND sent IS NULL) AS unexplained
FROM (SELECT feed_id FROM feed_values UNION SELECT feed_id FROM feed_lines)
LEFT JOIN compared USING (feed_id) GROUP BY feed_id
"""

DELIVERY_LATENCY = f"""
WITH {TOKENS},
latencies AS (
    SELECT feed_id, epoch_us(got) - epoch_us(sent) AS latency
    FROM (SELECT feed_id, n, min(produced_at) AS sent FROM feed_values GROUP BY ALL)
    JOIN (SELECT feed_id, n, min(received_at) AS got FROM numbers GROUP BY ALL) USING (feed_id, n)
)
SELECT feed_id, matched, sorted[(matched * 50 + 99) // 100] AS p50_us,
       sorted[(matched * 99 + 99) // 100] AS p99_us, sorted[matched] AS max_us
FROM (SELECT feed_id, count(*) AS matched, list(latency ORDER BY latency) AS sorted
      FROM latencies GROUP BY feed_id)
"""

RECONNECT_OUTAGES = """
WITH covers AS (
    SELECT feed_id, opened_at, coalesce(closed_at, 'infinity') AS closed_at FROM feed_connections
    WHERE end_reason IS DISTINCT FROM 'refused' AND coalesce(closed_at > opened_at, true)
),
outages AS (
    SELECT feed_id, opened_at AS outage_end, max(closed_at) OVER (
               PARTITION BY feed_id ORDER BY opened_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS outage_start
    FROM covers QUALIFY outage_start < outage_end
)
SELECT feed_id, outage_start, outage_end,
       (SELECT count(*) FROM feed_connections c
        WHERE c.feed_id = o.feed_id AND end_reason = 'refused'
          AND opened_at >= outage_start AND opened_at < outage_end) AS refusals,
       (SELECT count(DISTINCT value_id) FROM feed_values v
        WHERE v.feed_id = o.feed_id
          AND produced_at >= outage_start AND produced_at < outage_end) AS values_produced
FROM outages o
"""

STREAM_LINE_ARCHIVE = f"""
SELECT {floor_time("received_at", 3600)} AS hour_start, feed_id, count(*) AS lines,
       count(*) - count(value) AS null_lines, coalesce(sum(strlen(value)), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM feed_lines) GROUP BY ALL
"""

STREAM_STATE_FOLD = f"""
WITH {TOKENS}
SELECT feed_id, lines, count(n) AS numbers, coalesce(sum(n), 0)::DECIMAL(38, 0) AS total,
       last(n ORDER BY line_id, pos) AS latest_n
FROM (SELECT feed_id, count(*) AS lines FROM feed_lines GROUP BY feed_id)
LEFT JOIN numbers USING (feed_id) GROUP BY feed_id, lines
"""

STREAM_LAST_N_VALUES = f"""
WITH {_RANKED_VALUES}
SELECT feed_id, place - greatest(max(place) OVER (PARTITION BY feed_id) - 3, 0) AS pos, value_id, n
FROM placed QUALIFY pos >= 1
"""

STREAM_FEED_SESSIONS = """
WITH pauses AS (
    SELECT feed_id, received_at, epoch_us(received_at) - epoch_us(
               lag(received_at) OVER (PARTITION BY feed_id ORDER BY received_at)) AS pause_us
    FROM feed_lines
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 10000000)
                  OVER (PARTITION BY feed_id ORDER BY received_at) AS session_no
    FROM pauses
)
SELECT feed_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS lines
FROM numbered GROUP BY feed_id, session_no
"""

STREAM_REJECT_ALERTS = f"""
WITH {TOKENS}
SELECT feed_id, {floor_time("received_at", 60)} AS minute_start, endpoint,
       count(*) AS tokens, count(*) - count(n) AS rejects
FROM tokens LEFT JOIN feeds USING (feed_id)
GROUP BY ALL HAVING rejects * 20 > count(*)
"""

STREAM_DELIVERY_MATCH = f"""
WITH {TOKENS}
SELECT value_id, count(DISTINCT line_id) AS deliveries, min(received_at) AS first_received_at,
       count(line_id) = 0 AS missed
FROM feed_values v LEFT JOIN numbers l
    ON v.feed_id = l.feed_id AND v.n = l.n
   AND epoch_us(received_at) BETWEEN epoch_us(produced_at) AND epoch_us(produced_at) + 10000000
GROUP BY value_id
"""
