"""DuckDB reference SQL for the queries in `plans.payloads`."""

from tidetally.plans.shared_sql import HAS_KEYWORD, WORD_LIST


def _integer(path: str) -> str:
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{path}' AS BIGINT) END"


def _string(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


_MESSAGES = f"""
fields AS (
    SELECT payload_id, received_at, payload,
           {_integer("id")} AS id, {_string("text")} AS text, {_string("lang")} AS lang,
           {_integer("created_ms")} AS created_ms, {_integer("user.id")} AS author_id,
           {_integer("reposts")} AS reposts, {_integer("delete.id")} AS deleted_id,
           {_integer("limit.missed")} AS missed
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM post_payloads)
),
messages AS (
    SELECT *, CASE WHEN payload = '' THEN 'keep_alive'
                   WHEN id IS NOT NULL AND text IS NOT NULL THEN 'post'
                   WHEN deleted_id IS NOT NULL THEN 'delete'
                   WHEN missed IS NOT NULL THEN 'limit'
                   ELSE 'bad' END AS kind
    FROM fields
)"""

POST_STORE_MERGE = f"""
WITH {_MESSAGES}
SELECT id AS post_id, text, reposts, received_at FROM messages
WHERE kind = 'post' AND id NOT IN (SELECT deleted_id FROM messages WHERE kind = 'delete')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, payload_id DESC) = 1
"""

STREAM_PAYLOAD_DECODE = f"""
WITH {_MESSAGES}
SELECT payload_id, kind, id AS post_id,
       CASE WHEN created_ms BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(created_ms * 1000) END AS created_at,
       author_id, lang, text
FROM messages WHERE kind = 'post'
UNION
SELECT payload_id, kind, if(kind = 'delete', deleted_id, NULL), NULL, NULL, NULL, NULL
FROM messages WHERE kind <> 'post'
"""

STREAM_PAYLOAD_TOP_WORDS = f"""
WITH {_MESSAGES}
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS cnt
FROM (SELECT unnest({WORD_LIST}) AS word FROM messages WHERE kind = 'post' AND {HAS_KEYWORD})
GROUP BY word QUALIFY rank <= 10
"""

STREAM_RETRACTING_WORD_TOTALS = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({WORD_LIST}) AS word FROM ({POST_STORE_MERGE})) GROUP BY word
"""
