"""Decode the raw post stream, where each line is a JSON message or an empty keep-alive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    from_json,
    get,
    md5,
    schema_of_variant,
    timestamp_millis,
    transform,
    when,
)

POST = "post"
DELETE = "delete"
LIMIT = "limit"
KEEP_ALIVE = "keep_alive"
BAD = "bad"

# Optional message fields. They are read as variants and type-checked afterwards, because Spark's
# JSON reader would silently coerce a number or an object to a string.
MESSAGE_FIELDS = (
    "id: variant, created_ms: variant, text: variant, lang: variant, reposts: variant"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The first and last millisecond of the years 1 to 9999.
_EARLIEST_MS = -62_135_596_800_000
_LATEST_MS = 253_402_300_799_999


def decode(payloads: DataFrame) -> DataFrame:
    """Add each `payload`'s `kind` and its typed fields, which are null where they don't apply.

    Malformed payloads never raise an error. Supports streaming DataFrames.
    """
    message = col("message")
    post_id = _integer(message["id"])
    text = _string(message["text"])
    deleted_id = _nested_integer("delete", "id")
    missed = _nested_integer("limit", "missed")
    kind = (
        when(col("payload") == "", KEEP_ALIVE)
        .when(message.isNull(), BAD)
        .when(post_id.isNotNull() & text.isNotNull(), POST)
        .when(deleted_id.isNotNull(), DELETE)
        .when(missed.isNotNull(), LIMIT)
        .otherwise(BAD)
    )
    is_post = col("kind") == POST
    created_ms = _integer(message["created_ms"])
    has_valid_timestamp = is_post & created_ms.between(_EARLIEST_MS, _LATEST_MS)
    # Use a generator so the message is parsed once, not again in each pushed-down filter.
    parsed = payloads.withColumn("message", explode(array(_parse(col("payload")))))
    return parsed.withColumn("kind", kind).select(
        *payloads.columns,
        "kind",
        when(is_post, post_id).when(col("kind") == DELETE, deleted_id).alias("post_id"),
        when(has_valid_timestamp, timestamp_millis(created_ms)).alias("created_at"),
        when(is_post, _nested_integer("user", "id")).alias("author_id"),
        when(is_post, _string(message["lang"])).alias("lang"),
        when(is_post, text).alias("text"),
        when(is_post, _integer(message["reposts"])).alias("reposts"),
        when(col("kind") == LIMIT, missed).alias("missed"),
    )


def _parse(payload: Column) -> Column:
    """Return the message's fields, or null unless the whole payload is one well-formed JSON object.

    The JSON reader ignores anything after the first value. To detect trailing content, the payload
    is wrapped in an array between two sentinels holding its digest. Both sentinels are at their
    expected indices only if the payload is exactly one value.
    """
    digest = md5(payload)
    wrapped = format_string(
        '{"listed":[{"seal":"%1$s"},%2$s,{"seal":"%1$s"}]}', digest, payload
    )
    schema = (
        f"listed array<struct<{MESSAGE_FIELDS}, seal: string>>, _corrupt_record string"
    )

    def unwrap(envelope: Column) -> Column:
        leading, message, trailing = (
            get(envelope["listed"], index) for index in range(3)
        )
        sentinels_match = (leading["seal"] == digest) & (
            trailing["seal"] == leading["seal"]
        )
        return when(sentinels_match & envelope["_corrupt_record"].isNull(), message)

    return transform(array(from_json(wrapped, schema, _STRICT_JSON)), unwrap)[0]


def _nested_integer(parent_field: str, child_field: str) -> Column:
    """Extract an integer from a nested object of a well-formed payload.

    The field is parsed separately, so neither sibling fields nor a type mismatch in the object can
    invalidate the message.
    """
    parsed = from_json("payload", f"`{parent_field}` struct<{child_field}: variant>")
    return _integer(parsed[parent_field][child_field])


def _integer(value: Column) -> Column:
    return _typed(value, "BIGINT")


def _string(value: Column) -> Column:
    return _typed(value, "STRING")


def _typed(value: Column, sql_type: str) -> Column:
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))
