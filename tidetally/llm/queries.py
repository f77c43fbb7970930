"""Queries that run each operator on a full table in a data directory, with production settings.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tidetally.llm.bpe import BytePairCodec
from tidetally.llm.decontamination import flag_contaminated
from tidetally.llm.identifiers import KINDS
from tidetally.llm.languages import fit_language_model
from tidetally.llm.licenses import LICENSE_NAMES, scan_licenses
from tidetally.llm.main_text import extract_main_text
from tidetally.llm.near_duplicates import near_duplicate_classes
from tidetally.llm.neighbours import nearest_neighbours
from tidetally.llm.quality import fit_quality_model
from tidetally.llm.sanitising import sanitise
from tidetally.llm.url_rules import apply_url_rules
from tidetally.storage.folders import join_path

MIN_QUALITY = 0.3
VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_QUERY_STRIDE = 50
_NUM_NEIGHBOURS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table, including any extra columns."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def fit_and_score_quality(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit the quality model with 20% of the labels held out, and return the score of `text`."""
    return fit_quality_model(documents, labels.filter(~_is_quality_holdout())).score(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, pass/fail prediction and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = fit_and_score_quality(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored = documents.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts and hash, redaction spans and sanitised text.

    Spans are formatted as `kind:start:end`. `base_sha256` hashes that list for the identifier spans
    only, which do not depend on the rest of the corpus.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(documents).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "sanitised_text",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % _QUERY_STRIDE == 0)
    return nearest_neighbours(vectors, queries, _NUM_NEIGHBOURS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokens = BytePairCodec(spark, VOCABULARY).encode_and_decode("text").alias("tokens")
    encoded = read_corpus_table(spark, data_dir, "documents").select("doc_id", tokens)
    token_ids = col("tokens.ids")
    return encoded.select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in `URL_RULES` and allow/block verdict."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted main text and its character count."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches, their labels and the highest similarity score.

    The base columns cover only exact matches of phrases in `LICENSE_NAMES`.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = documents.select("doc_id", scan_licenses("text").alias("scan"))
    all_matches = col("scan.matches")
    base_matches = F.filter(
        all_matches,
        lambda match: match["phrase"].isin([n.phrase for n in LICENSE_NAMES]),
    )
    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["similarity"]), lit(0.0)).alias("score"),
        all_matches,
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether to keep it."""
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "keep")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages and report the match locations."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out 25% of documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _assign_fold(4) == 2
    prediction = fit_language_model(documents.filter(~is_holdout)).identify("text")
    labelled = documents.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("found")
    )
    return labelled.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def _is_quality_holdout() -> Column:
    return _assign_fold(5) == 0


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
