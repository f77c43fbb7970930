"""Topic model for short posts, trained by alternating topic assignment and weight updates.

Each post has one topic. Its terms are drawn either from that topic or from the background
distribution of its language, so topics are not dominated by common words or split by language.

The model is two distributed tables, so the number of terms and languages is unbounded:
*background* holds the relative frequency (`share`) of each `term` within its `lang`, and *weights*
holds, for each `topic_id` and `term`, the count not explained by the background (`weight`).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    stack,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidetally.functions.text import join_terms, split_terms, terms
from tidetally.operators.meetings import count_cooccurrences
from tidetally.operators.ranking import top_rows
from tidetally.operators.salting import join_endpoints, join_salted
from tidetally.operators.spreading import join_lookup
from tidetally.session import add_library_to_worker_path
from tidetally.storage.folders import empty_table
from tidetally.storage.workspace import materialize

WEIGHTS_SCHEMA = "topic_id bigint, term string, weight double"
# Assigned to posts that are best explained by the background distribution.
BACKGROUND_TOPIC_ID = 0
_TOPICAL_SHARE = 0.3
# Only counts above this multiple of the background frequency are considered topical.
_LIFT = 2.0
# Noise discounts on the excess counts of terms and of term pairs. Without them, every rare term
# would be associated with anything it co-occurred with once.
_CHANCE_USES, _CHANCE_MEETINGS = 1.0, 2.0
# Maximum distance between co-occurring terms, which keeps the cost linear in post length.
_CONTEXT_WINDOW = 4
# Minimum excess co-occurrence count needed to seed a new topic.
_SEED_EVIDENCE = 10.0
_CORE_SHARE = 0.01
# A block holds at most 2**_BLOCK_BITS posts, all from the same partition.
_BLOCK_BITS = 16
_ASSIGNMENT_SCHEMA = "topic_id bigint, probability double, own_terms array<string>"


def extract_post_terms(posts: DataFrame) -> DataFrame:
    """Replace each post's text with its distinct `terms` and default a null `lang` to `und`."""
    distinct_terms = coalesce(array_distinct(terms("text")), array())
    columns = {"lang": coalesce("lang", lit("und")), "terms": distinct_terms}
    return posts.withColumns(columns).drop("text")


def deduplicate_examples(posts: DataFrame) -> DataFrame:
    """Deduplicate `extract_post_terms` rows by language and terms, so reposts don't form topics."""
    grouped = posts.groupBy("lang", join_terms("terms").alias("terms"))
    return grouped.agg(F.min("post_id").alias("post_id")).withColumn(
        "terms", split_terms("terms")
    )


def store_in_blocks(posts: DataFrame) -> DataFrame:
    """Materialize posts with a `block` ID shared by consecutive rows, as required by `assign`."""
    block = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
    return materialize(posts.withColumn("block", block))


def count_terms(examples: DataFrame) -> DataFrame:
    """Count each `term` per `lang` as `cnt`. The row with a null term holds the language total."""
    term = explode(array_append("terms", lit(None).cast("string"))).alias("term")
    non_empty = examples.where(size("terms") > 0).withColumn("length", size("terms"))
    cnt = F.sum(when(col("term").isNull(), col("length")).otherwise(1))
    return (
        non_empty.select("lang", "length", term)
        .groupBy("lang", "term")
        .agg(cnt.alias("cnt"))
    )


def compute_background_shares(counts: DataFrame) -> DataFrame:
    """Build the background table from the materialized output of `count_terms`."""
    is_total = col("term").isNull()
    totals = counts.where(is_total).select("lang", col("cnt").alias("total"))
    share = (col("cnt") / col("total")).alias("share")
    return join_lookup(counts.where(~is_total), totals, "lang").select(
        "lang", "term", share
    )


def seed_topics(
    examples: DataFrame,
    background: DataFrame,
    max_topics: int,
    existing_weights: DataFrame | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Return initial weights for up to `max_topics` new topics, seeded from the full vocabulary.

    Each term is clustered under the strongest of itself and the terms it co-occurs with unusually
    often. A term seeds a topic if at least half its excess co-occurrences are with terms clustered
    under it, unless it is already a core term of a topic in `existing_weights`.
    """
    links = materialize(_build_term_links(examples, background))
    if links.isEmpty():
        return empty_table(examples.sparkSession, StructType.fromDDL(WEIGHTS_SCHEMA))
    strengths = links.groupBy("term").agg(F.sum("excess").alias("strength"))
    links = materialize(join_salted(links, strengths, "term", spread="other"))
    candidate = struct(F.round("strength", 6), "term")
    cluster_heads = (
        links.select(
            candidate.alias("leader"), explode(array("term", "other")).alias("other")
        )
        .groupBy("other")
        .agg(F.max("leader")["term"].alias("leader"))
    )
    support = F.round(F.sum(when(col("leader") == col("term"), col("excess"))), 6)
    seeds = (
        join_salted(links, cluster_heads, "other", spread="term")
        .groupBy("term", "strength")
        .agg(support.alias("support"), F.max("excess").alias("excess"))
        .where(col("support") >= greatest(col("strength") / 2, lit(_SEED_EVIDENCE)))
    )
    if existing_weights is not None:
        core_terms = _with_topical_shares(existing_weights).where(
            col("topical") >= _CORE_SHARE
        )
        seeds = seeds.join(core_terms, "term", "left_anti")
    top_seeds = seeds.orderBy(desc("support"), "term").take(max_topics)
    seed_terms = lit([seed.term for seed in top_seeds]).cast("array<string>")
    seed_rank = array_position(seed_terms, col("term"))
    topic_terms = links.where(seed_rank > 0).select(
        (seed_rank + first_id - 1).alias("topic_id"),
        "excess",
        explode(array("term", "other")).alias("term"),
    )
    weight = F.max("excess") + _CHANCE_MEETINGS
    return topic_terms.groupBy("topic_id", "term").agg(weight.alias("weight"))


def assign(posts: DataFrame, background: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each post's `topic_id`, its `probability` and the terms attributed to it (`own_terms`).

    Only posts without terms get a null topic. Inputs must be materialized, with `posts` coming from
    `store_in_blocks`. Each block receives a term's odds once, however many of its posts use it.
    """
    add_library_to_worker_path(posts.sparkSession)
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    block_terms = posts.select("block", "lang", explode("terms")).toDF(
        "block", "lang", "term"
    )
    odds = _compute_topic_odds(background, weights).select(
        "lang", "term", "topic_id", "odds"
    )
    packed = posts.withColumn("terms", join_terms("terms"))
    schema = StructType([*packed.schema, *StructType.fromDDL(_ASSIGNMENT_SCHEMA)])
    block_odds = block_terms.distinct().join(odds, ["lang", "term"])
    blocks = packed.groupBy("block").cogroup(block_odds.groupBy("block"))
    # Spark passes timestamps in the session time zone, but requires them to be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    assigned = blocks.applyInArrow(
        lambda left, right: _assign_block(left, right).cast(arrow_schema), schema
    )
    return assigned.withColumn("terms", split_terms("terms")).drop("block")


def recompute_weights(assigned: DataFrame, background: DataFrame) -> DataFrame:
    """Recompute topic-term weights from the examples assigned to each topic."""
    tokens = assigned.where(col("topic_id") != BACKGROUND_TOPIC_ID).withColumn(
        "term", explode("terms")
    )
    counts = materialize(
        tokens.groupBy("topic_id", "lang", "term")
        .agg(count("*").alias("cnt"))
        .withColumn("part", struct("topic_id", "lang"))
    )
    totals = counts.groupBy("part").agg(F.sum("cnt").alias("total"))
    return (
        join_lookup(counts, totals, "part")
        .join(background, ["lang", "term"])
        .groupBy("topic_id", "term")
        .agg(_excess_count(col("share")).alias("weight"))
        .where(col("weight") > 0)
    )


def get_top_terms(weights: DataFrame, top_n: int) -> DataFrame:
    """Return each topic's `top_n` terms by weight, with their `rank`."""
    return top_rows(weights, [F.round("weight", 6).desc(), "term"], top_n, ["topic_id"])


def _assign_block(posts: pa.Table, odds: pa.Table) -> pa.Table:
    """Assign topics to one block of posts, given the topic odds of their terms."""
    term_lists = pc.split_pattern(posts["terms"].combine_chunks(), " ")
    tokens = term_lists.flatten()
    token_to_post = pc.list_parent_indices(term_lists).to_numpy()
    lang = posts["lang"].take(token_to_post)
    token_table = pa.table(
        {"lang": lang, "term": tokens, "use": np.arange(len(tokens))}
    )
    matches = token_table.join(
        odds, ["lang", "term"], join_type="inner", use_threads=False
    )
    matches = matches.select(["use", "topic_id", "odds"]).sort_by("use")
    token_idx, topic_id, token_odds = (column.to_numpy() for column in matches.columns)

    # A candidate is a (post, topic) pair with at least one term in common.
    topic_ids = np.unique(np.append(topic_id, BACKGROUND_TOPIC_ID))
    pair_keys = token_to_post[token_idx] * len(topic_ids) + np.searchsorted(
        topic_ids, topic_id
    )
    candidates, candidate_idx = np.unique(pair_keys, return_inverse=True)
    post_idx, topic_idx = np.divmod(candidates, len(topic_ids))
    # Log-likelihood ratio of the post under the topic versus the background distribution.
    num_terms = term_lists.value_lengths().to_numpy()[post_idx]
    llr = np.bincount(candidate_idx, np.log1p(token_odds)) + num_terms * math.log(
        1 - _TOPICAL_SHARE
    )
    rounded_llr = np.round(llr, 9)
    max_llr = np.zeros(len(posts))
    best_topic = np.full(len(posts), BACKGROUND_TOPIC_ID)
    np.maximum.at(max_llr, post_idx, rounded_llr)
    is_best = (rounded_llr > 0) & (rounded_llr == max_llr[post_idx])
    np.maximum.at(best_topic, post_idx[is_best], topic_ids[topic_idx[is_best]])
    sum_exp = np.bincount(post_idx, np.exp(llr - max_llr[post_idx]), len(posts))

    topical_idx = token_idx[
        (token_odds > 1) & (topic_id == best_topic[token_to_post[token_idx]])
    ]
    offsets = np.searchsorted(
        token_to_post[topical_idx], np.arange(len(posts) + 1)
    ).astype(np.int32)
    no_terms = pc.equal(posts["terms"], "").to_numpy()
    return (
        posts.append_column("topic_id", pa.array(best_topic, pa.int64(), mask=no_terms))
        .append_column(
            "probability", pa.array(1 / (sum_exp + np.exp(-max_llr)), mask=no_terms)
        )
        .append_column(
            "own_terms", pa.ListArray.from_arrays(offsets, tokens.take(topical_idx))
        )
    )


def _compute_topic_odds(background: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute, per topic, language and term, the `odds` that an occurrence comes from the topic."""
    odds = _TOPICAL_SHARE * col("topical") / ((1 - _TOPICAL_SHARE) * col("share"))
    return (
        _with_topical_shares(weights).join(background, "term").withColumn("odds", odds)
    )


def _with_topical_shares(weights: DataFrame) -> DataFrame:
    """Discount weights for noise and add each remaining term's share of its topic as `topical`."""
    discounted = weights.withColumn("weight", col("weight") - _CHANCE_USES).where(
        col("weight") > 0
    )
    topic_totals = broadcast(
        discounted.groupBy("topic_id").agg(F.sum("weight").alias("total"))
    )
    topical_share = col("weight") / col("total")
    return discounted.join(topic_totals, "topic_id").withColumn(
        "topical", topical_share
    )


def _build_term_links(examples: DataFrame, background: DataFrame) -> DataFrame:
    """Return symmetric (`term`, `other`) pairs with their `excess` co-occurrences over chance."""
    # Terms contain no spaces, so a space safely delimits the composite key of term and language.
    keys = {
        endpoint: concat_ws(" ", endpoint, "lang").alias(endpoint)
        for endpoint in ("term", "other")
    }
    frequent_pairs = count_cooccurrences(
        examples, _CONTEXT_WINDOW, at_least=math.floor(_CHANCE_MEETINGS) + 1
    )
    cooccurrences = materialize(frequent_pairs.select(*keys.values(), "cnt"))
    # A post's terms are distinct, so its length determines its number of co-occurring pairs.
    pairs_per_post = sum(
        greatest(size("terms") - gap, lit(0)) for gap in range(1, _CONTEXT_WINDOW + 1)
    )
    totals = materialize(
        examples.groupBy("lang").agg(F.sum(pairs_per_post).alias("total"))
    )
    with_totals = join_lookup(background, totals, "lang")
    share = col("share")
    lookups = {
        "term": with_totals.select(keys["term"], share.alias("term_share"), "total"),
        "other": background.withColumnRenamed("term", "other").select(
            keys["other"], share.alias("other_share")
        ),
    }
    term_columns = {endpoint: substring_index(endpoint, " ", 1) for endpoint in lookups}
    enriched = join_endpoints(cooccurrences, lookups).withColumns(term_columns)
    excess = (
        _excess_count(2 * col("term_share") * col("other_share")) - _CHANCE_MEETINGS
    )
    links = enriched.groupBy("term", "other").agg(excess.alias("excess"))
    symmetric_pairs = stack(lit(2), "term", "other", "other", "term").alias(
        "term", "other"
    )
    return links.where(col("excess") > 0).select(symmetric_pairs, "excess")


def _excess_count(share: Column) -> Column:
    """Sum, across languages, `cnt` minus `_LIFT` times the expected count (`share` * `total`)."""
    return F.sum(col("cnt") - _LIFT * share * col("total"))
