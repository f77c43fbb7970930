"""Identify documents by a composite key of `doc_id` and the digest of `text`.

Joins on this key match the correct rows even when ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, sha2, substring, unhex

from tidetally.llm.blocks import text_or_empty
from tidetally.operators.spreading import broadcast_if_small


def select_with_digest(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `digest` and `text`, treating null text as an empty string."""
    text = text_or_empty("text")
    return documents.select("doc_id", _digest(text).alias("digest"), text.alias("text"))


def semi_join_documents(documents: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Keep the rows whose `doc_id` and `digest` appear in a materialized key table."""
    return _join_on_document_key(documents, included_keys, "left_semi")


def anti_join_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` and `digest` appear in a materialized key table."""
    return _join_on_document_key(documents, excluded_keys, "left_anti")


def _join_on_document_key(
    documents: DataFrame, document_keys: DataFrame, how: str
) -> DataFrame:
    keys = broadcast_if_small(
        document_keys.select("doc_id", "digest").toDF("id", "digest")
    )
    digest_matches = _digest(text_or_empty(documents["text"])) == keys["digest"]
    return documents.join(
        keys, documents["doc_id"].eqNullSafe(keys["id"]) & digest_matches, how
    )


def _digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    # Coalesce makes the digest non-nullable, so joins do not recompute it just for a null check.
    return coalesce(unhex(substring(sha2(text, 256), 1, 32)), lit(b""))
