"""URL allowlists and blocklists, applied without a join using only built-in functions.

A URL has one lookup key per rule shape: a number of trailing host labels and a path prefix length.
Bloom filter cascades, built over the keys of all input URLs, determine exactly which keys match a
rule. The URLs are scanned twice and never shuffled, so a hot host causes no skew.
"""

from __future__ import annotations

import json
import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from tidetally.llm.bloom_cascade import (
    LATER_ERROR_RATE,
    build_cascade,
    optimal_num_bits,
)
from tidetally.llm.passengers import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tidetally.storage.workspace import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# The later levels and the verdict cascade add at most about twice the first level's size.
_CASCADE_SIZE_FACTOR = 3


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    max_filter_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add each row's `host` and `path`, the longest matching `rule`, and its `verdict`.

    Rules have a `host`, a `path` and a `verdict` (allow or block). A rule matches its host and all
    subdomains by path prefix. Ties on length go to a blocking rule, then to the last in code point
    order. If no rule matches, `rule` is null and `default` applies.

    A URL that is null or has no `://` gets an empty host and path. A null rule path is treated as
    empty. Rules without a host or a known verdict are ignored. Duplicate rows are preserved, and
    existing columns with any of the four output names are overwritten. Rules are applied in several
    passes if their filters would exceed `max_filter_bytes`. Either input may be empty, and URLs may
    be of any length.
    """
    url_col = coalesce(url, lit(""))
    host = _lower_ascii(regexp_extract(url_col, _HOST_AND_PATH, 1))
    parsed_df = pack_passthrough_columns(
        df, host=host, path=regexp_extract(url_col, _HOST_AND_PATH, 2)
    )
    rules = materialize(_deduplicate_rules(rules))
    shapes = [
        list(shape) for shape in rules.select("labels", "length").distinct().collect()
    ]
    keys = _keys(shapes)
    all_keys = parsed_df.select(explode(keys).alias("key"))

    # At this rate, the first level yields about as many false positives as there are rules.
    num_rules = rules.count()
    error_rate = min(LATER_ERROR_RATE, (num_rules + 1) / (df.count() * len(shapes) + 1))
    estimated_bytes = _CASCADE_SIZE_FACTOR * optimal_num_bits(num_rules, error_rate) / 8
    num_passes = max(1, math.ceil(estimated_bytes / max_filter_bytes))
    result_df = parsed_df.withColumn("best", lit(None))
    for pass_index in range(num_passes):
        rule_batch = rules.filter(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        best_match = greatest(
            "best", _longest_matching_rule(keys, rule_batch, all_keys, error_rate)
        )
        result_df = (materialize(result_df) if pass_index else result_df).withColumn(
            "best", best_match
        )

    is_blocked = col("best.blocks")
    verdict = when(is_blocked, "block").when(~is_blocked, "allow").otherwise(default)
    return unpack_passthrough_columns(
        result_df, host="host", path="path", rule="best.key", verdict=verdict
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and return one row per `key`, with its shape and `blocks` flag."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        col("verdict").isin("allow", "block")
        & host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    return valid_rules.groupBy(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("length"),
    ).agg(F.max(col("verdict") == "block").alias("blocks"))


def _keys(shapes: list[list[int]]) -> Column:
    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(domain, substring("path", 1, shape[1]))

    return transform(from_json(lit(json.dumps(shapes)), "array<array<int>>"), build_key)


def _longest_matching_rule(
    keys: Column, rules: DataFrame, all_keys: DataFrame, error_rate: float
) -> Column:
    rule_filter = build_cascade(rules, all_keys, error_rate)
    block_filter = build_cascade(rules.filter("blocks"), rules, LATER_ERROR_RATE)

    def to_sort_key(key: Column) -> Column:
        is_blocked = block_filter.contains(key).alias("blocks")
        return struct(length(key).alias("length"), is_blocked, key.alias("key"))

    return array_max(transform(F.filter(keys, rule_filter.contains), to_sort_key))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
