"""DuckDB SQL fragments shared by the reference queries.

Most are common table expressions (CTEs) for use in a `WITH` clause.
"""

NAME = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
# Matches any character that Java does not treat as whitespace.
NON_WHITESPACE_CHAR = (
    r"[^\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)

BATCH_ID = "floor(epoch_us(received_at) / 1000000)::BIGINT"
HAS_KEYWORD = f"coalesce(regexp_matches(text, '(?i)(^|{NON_WORD_CHAR})(polska|poland)($|{NON_WORD_CHAR})'), false)"
WORD_LIST = (
    r"list_filter(regexp_split_to_array(text, '[\n ]+'),"
    f" lambda piece: regexp_matches(piece, '{NON_WHITESPACE_CHAR}'))"
)
TOKEN_LIST = r"regexp_extract_all(value, '[^\n ]+')"
AS_NUMBER = "CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN try_cast(token AS BIGINT) END"

TOKENS = f"""
tokens AS (
    SELECT *, {AS_NUMBER} AS n
    FROM (SELECT line_id, feed_id, conn_id, received_at,
                 unnest(list) AS token, generate_subscripts(list, 1)::BIGINT AS pos
          FROM (SELECT *, {TOKEN_LIST} AS list FROM feed_lines))
),
numbers AS (SELECT * FROM tokens WHERE n IS NOT NULL)"""

WORDS = f"""
words AS (
    SELECT post_id, received_at, created_at, author_id, lang, has_keyword,
           unnest(list) AS word, unnest(list[2:]) AS next_word,
           generate_subscripts(list, 1)::BIGINT AS pos
    FROM (SELECT *, {WORD_LIST} AS list, {HAS_KEYWORD} AS has_keyword FROM posts)
)"""

FIRST_DELIVERIES = """
firsts AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
)"""


def floor_time(column: str, seconds: int) -> str:
    """Build SQL that rounds a timestamp column down to a multiple of `seconds`."""
    return f"to_timestamp(floor(epoch_us({column}) / {seconds}000000) * {seconds})"
