"""Distributional word similarity based on co-occurrence counts.

A word's vector holds its positive pointwise mutual information (PPMI) with its context terms.
Vectors are stored as sparse DataFrame rows, so the vocabulary is unbounded and the model does not
need to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    size,
    sqrt,
)

from tidetally.functions.text import join_terms, split_terms, terms
from tidetally.operators.meetings import count_cooccurrences
from tidetally.operators.ranking import top_rows
from tidetally.operators.salting import join_endpoints, join_salted
from tidetally.operators.spreading import broadcast_if_small
from tidetally.operators.tracks import match_keywords, explode_track_keywords
from tidetally.session import configured
from tidetally.storage.workspace import materialize

_CONTEXT_WINDOW = 4
# Sharing a language roughly doubles the chance that two words co-occur, so require a higher lift.
_MIN_LIFT = 2.0
# Added to a vector's squared norm, so that words with few contexts get low similarity scores.
_NORM_SMOOTHING = 100.0
_WEIGHTS_PER_BLOCK = 250_000
# Lets a join on block and context reuse the partitioning by block, avoiding another shuffle.
_JOIN_WITHIN_BLOCKS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def word_vectors(posts: DataFrame) -> DataFrame:
    """Build word vectors with norm at most 1, as rows of `word`, `context` and `weight`.

    Term sequences are deduplicated, so reposts and spam do not inflate the counts.
    """
    distinct_texts = posts.select(join_terms(terms("text")).alias("terms")).distinct()
    texts = materialize(distinct_texts.select(split_terms("terms").alias("terms")))
    # Pairs seen only once are too noisy to get a weight, but still count towards the totals.
    cooccurrences = count_cooccurrences(
        texts.withColumn("lang", lit("und")), _CONTEXT_WINDOW, at_least=2
    )
    pairs = materialize(cooccurrences.drop("lang").toDF("word", "context", "cnt"))
    symmetric_pairs = pairs.union(pairs.select("context", "word", "cnt"))
    totals = materialize(_count_total_cooccurrences(texts))
    grand_total = totals.agg(F.sum("total")).scalar()
    lift = col("cnt") * grand_total / (col("total") * col("context_total"))
    # PMI is biased towards rare pairs, so scale it by the log of the pair count.
    log_count = log("cnt")
    marginals = {"word": totals, "context": totals.toDF("context", "context_total")}
    weights = materialize(
        join_endpoints(symmetric_pairs, marginals)
        .filter(lift > _MIN_LIFT)
        .select("word", "context", (log(lift / _MIN_LIFT) * log_count).alias("weight"))
    )
    norms = _compute_norms(weights, "word", _NORM_SMOOTHING)
    normalized = (col("weight") / col("length")).alias("weight")
    return join_salted(weights, norms, "word", "context").select(
        "word", "context", normalized
    )


def suggest_keywords(
    vectors: DataFrame, tracks: DataFrame, posts: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` new words most similar to each track's mean keyword vector.

    Tracks whose keywords have no vectors (e.g. emoji) fall back to the terms of matching posts.
    `similarity` ranges from 0 to 1 and is computed exactly by joining on context, so a track is
    only compared with words that share a context with it.
    """
    keywords = explode_track_keywords(tracks).select(
        "track_id", explode(terms("keyword")).alias("word")
    )
    profiles = materialize(
        vectors.join(keywords.distinct(), "word")
        .groupBy("track_id", "context")
        .agg(F.sum("weight").alias("weight"))
    )
    fallback_keywords = materialize(
        explode_track_keywords(tracks).join(profiles, "track_id", "left_anti")
    )
    profiles = profiles.unionByName(
        materialize(_extract_track_contexts(posts, fallback_keywords))
    )
    candidates = (
        _compute_dot_products(vectors, profiles)
        .join(broadcast_if_small(keywords), ["track_id", "word"], "left_anti")
        .withColumnRenamed("word", "suggestion")
    )
    with configured(vectors.sparkSession, _JOIN_WITHIN_BLOCKS):
        suggestions = materialize(
            top_rows(candidates, [desc("overlap"), "suggestion"], top_n, ["track_id"])
        )
    return (
        suggestions.join(_compute_norms(profiles, "track_id"), "track_id")
        .withColumn("similarity", col("overlap") / col("length"))
        .drop("overlap", "length")
    )


def _compute_dot_products(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the dot product, `overlap`, for each `track_id` and `word` that share a context.

    Words are hash-partitioned into blocks, and each block receives the profile rows for its
    contexts. A task then aggregates only its own words; partitioned by context, it would hold
    partial sums for nearly the whole vocabulary.
    """
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, vectors.count() // _WEIGHTS_PER_BLOCK + 1)
    vectors = vectors.withColumn("block", pmod(F.hash("word"), lit(num_blocks)))
    block_contexts = vectors.select("block", "context").distinct()
    block_profiles = block_contexts.join(
        profiles.withColumnRenamed("weight", "wanted"), "context"
    )
    return (
        vectors.repartitionById(num_blocks, "block")
        .join(
            block_profiles.repartitionById(num_blocks, "block").hint("merge"),
            ["block", "context"],
        )
        .groupBy("block", "track_id", "word")
        .agg(F.round(F.sum(col("weight") * col("wanted")), 9).alias("overlap"))
        .drop("block")
    )


def _extract_track_contexts(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Build each track's context weights from the distinct texts that match its keywords."""
    matched = (
        match_keywords(posts.select("text"), keywords)
        .select("track_id", "text")
        .distinct()
    )
    return (
        matched.select(
            "track_id", explode(array_distinct(terms("text"))).alias("context")
        )
        .groupBy("track_id", "context")
        .agg(log1p(count("*")).alias("weight"))
    )


def _count_total_cooccurrences(texts: DataFrame) -> DataFrame:
    """Count each `word`'s co-occurrences with other terms within `_CONTEXT_WINDOW`, as `total`."""
    pos = col("place")
    start = greatest(pos - _CONTEXT_WINDOW, lit(0))
    context_terms = array_remove(
        F.slice("terms", start + 1, pos + _CONTEXT_WINDOW + 1 - start), col("word")
    )
    return (
        texts.select("terms", posexplode("terms").alias("place", "word"))
        .groupBy("word")
        .agg(F.sum(size(context_terms)).cast("double").alias("total"))
    )


def _compute_norms(weights: DataFrame, key: str, smoothing: float = 0.0) -> DataFrame:
    return weights.groupBy(key).agg(
        sqrt(F.sum(col("weight") ** 2) + smoothing).alias("length")
    )
