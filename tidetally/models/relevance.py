"""Multinomial naive Bayes relevance classifier, trained on labels derived from keyword matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    explode,
    log,
    when,
    zeroifnull,
)

from tidetally.functions.keywords import contains_any, matches_any_keyword
from tidetally.operators.salting import join_salted
from tidetally.operators.spreading import fits_broadcast
from tidetally.operators.words import POST_TOTAL_SENTINEL, words_with_sentinel
from tidetally.storage.workspace import materialize

# Weights are fixed-point integers, so sums are order-independent and identical posts score equally.
_FIXED_POINT_SCALE = 10**9


def extract_labelled_words(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Explode posts into words labelled with `is_match`, dropping words that leak the label."""
    is_match = matches_any_keyword(col("text"), keywords).alias("is_match")
    return (
        posts.select("post_id", is_match, "text")
        .select(
            "post_id", "is_match", explode(words_with_sentinel("text")).alias("word")
        )
        .filter(~contains_any(col("word"), keywords))
    )


def train(examples: DataFrame) -> DataFrame:
    """Return each word's log odds as `weight`, with the prior under `POST_TOTAL_SENTINEL`.

    The model is a DataFrame, so the vocabulary needs no size limit or feature hashing.
    """
    is_match = col("is_match")
    is_prior = col("word") == POST_TOTAL_SENTINEL
    counts = materialize(
        examples.groupBy("word").agg(
            (count_if(is_match) + 1).alias("matching"),
            (count_if(~is_match) + 1).alias("other"),
        )
    )
    log_norm = (
        counts.filter(~is_prior).agg(log(F.sum("matching") / F.sum("other"))).scalar()
    )
    log_odds = log(col("matching") / col("other")) - when(is_prior, 0.0).otherwise(
        log_norm
    )
    return counts.select(
        "word", F.round(log_odds * _FIXED_POINT_SCALE).cast("bigint").alias("weight")
    )


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each post's relevance probability as `score`, ignoring out-of-vocabulary words."""
    if fits_broadcast(model):
        weighted = examples.join(broadcast(model), "word", "left")
    else:
        weighted = join_salted(examples, model, "word", "post_id", "left")
    log_odds = zeroifnull(F.sum("weight")) / _FIXED_POINT_SCALE
    return weighted.groupBy("post_id", "is_match").agg(
        _sigmoid(log_odds).alias("score")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
