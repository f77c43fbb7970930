"""Word statistics by language, author and co-occurrence."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tidetally.functions.keywords import matches_any_keyword
from tidetally.functions.text import tags
from tidetally.operators.ranking import TOP_SIZE, top_rows, top_words
from tidetally.operators.salting import join_endpoints
from tidetally.operators.words import (
    POST_TOTAL_SENTINEL,
    extract_bigrams,
    deduplicate_posts,
    words_with_sentinel,
    word_counts,
)
from tidetally.storage.workspace import materialize

UNDETERMINED_LANGUAGE = "und"


def top_words_by_language(posts: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    """Return the top words per `lang`, with their `share` of that language's total word count."""
    counts = word_counts(
        posts, [coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang")]
    )
    totals = counts.groupBy("lang").agg(F.sum("cnt").alias("total"))
    return (
        top_words(counts, size, ["lang"])
        .join(totals, "lang")
        .withColumn("share", col("cnt") / col("total"))
        .drop("total")
    )


def top_tags_by_reach(posts: DataFrame, size: int = TOP_SIZE) -> DataFrame:
    """Return the top hashtags and the top mentions by distinct author count."""
    kind = when(col("tag").startswith("#"), "hashtag").otherwise("mention")
    reach = (
        posts.filter(col("author_id").isNotNull())
        .select("author_id", "post_id", explode(tags("text", signs="#@")).alias("tag"))
        .groupBy("tag")
        .agg(
            count_distinct("author_id").alias("author_count"),
            count_distinct("post_id").alias("post_count"),
        )
        .withColumn("kind", kind)
    )
    return top_rows(reach, [desc("author_count"), "tag"], size, ["kind"])


def flooded_words(posts: DataFrame, min_count: int) -> DataFrame:
    """Return words with at least `min_count` occurrences, more than half from a single author."""
    known_author_cnt = when(col("author_id").isNotNull(), col("cnt"))
    return (
        word_counts(posts, ["author_id"])
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            max_by("author_id", known_author_cnt).alias("author_id"),
            F.max(known_author_cnt).alias("author_cnt"),
        )
        .filter((col("cnt") >= min_count) & (col("author_cnt") * 2 > col("cnt")))
    )


def find_associated_words(
    posts: DataFrame, keywords: Iterable[str], min_posts: int
) -> DataFrame:
    """Return words in at least `min_posts` matching posts, with their `lift` over all posts."""
    counts = materialize(
        deduplicate_posts(posts, "text")
        .withColumn("matches", matches_any_keyword(col("text"), keywords))
        .select(
            "matches",
            explode(array_distinct(words_with_sentinel("text"))).alias("word"),
        )
        .groupBy("word")
        .agg(count_if("matches").alias("matching_posts"), count("*").alias("all_posts"))
        .filter(col("matching_posts") >= min_posts)
    )
    match_rate = col("matching_posts") / col("all_posts")
    overall_rate = (
        counts.filter(col("word") == POST_TOTAL_SENTINEL).select(match_rate).scalar()
    )
    lift = try_divide(match_rate, overall_rate)
    return counts.filter(col("word") != POST_TOTAL_SENTINEL).withColumn("lift", lift)


def frequent_phrases(posts: DataFrame, min_count: int) -> DataFrame:
    """Return bigrams that occur at least `min_count` times, with `lift` (observed / expected)."""
    grouped = extract_bigrams(posts).groupBy("first_word", "second_word")
    bigram_counts = materialize(grouped.agg(count("*").alias("cnt")))
    endpoints = array(
        struct(col("first_word").alias("word"), lit(True).alias("opens")),
        struct(col("second_word").alias("word"), lit(False).alias("opens")),
    )
    marginals = materialize(
        bigram_counts.select(inline(endpoints), "cnt")
        .groupBy("word", "opens")
        .agg(F.sum("cnt").alias("cnt"))
        .filter(col("cnt") >= min_count)
    )
    first_counts = (
        marginals.filter(col("opens")).drop("opens").toDF("first_word", "openings")
    )
    second_counts = (
        marginals.filter(~col("opens")).drop("opens").toDF("second_word", "endings")
    )
    total = bigram_counts.agg(F.sum("cnt")).scalar()
    marginal_product = col("openings").cast("double") * col("endings")
    lift = col("cnt").cast("double") * total / marginal_product
    frequent = bigram_counts.filter(col("cnt") >= min_count)
    joined = join_endpoints(
        frequent, {"first_word": first_counts, "second_word": second_counts}
    )
    return joined.select("first_word", "second_word", "cnt", lift.alias("lift"))
