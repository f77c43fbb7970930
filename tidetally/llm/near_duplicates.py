"""Near-duplicate document clustering using BagMinHash LSH and exact similarity verification.

1. Identical texts are deduplicated into one *node*, and nodes that match in a band share a bucket.
2. Every member of a bucket is compared with one pivot, the member with the most bucket collisions
   overall. This connects a group of any size with a linear number of comparisons.
3. A bucket that still spans several clusters may contain undetected edges between them. Its members
   go through an exact prefix filter, which generates only the cross-cluster pairs that can still
   reach the threshold.

This preserves connectivity within each bucket without enumerating all of its pairs. Texts are read
twice, and only those in a shared bucket are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    replace,
    row_number,
    struct,
    when,
    xxhash64,
)

from tidetally.llm.bag_minhash import (
    compute_band_keys,
    occurrences,
    compute_pair_similarities,
    build_shingle_bags,
)
from tidetally.llm.blocks import map_texts, text_or_empty
from tidetally.llm.identity import (
    select_with_digest,
    semi_join_documents,
    anti_join_documents,
)
from tidetally.operators.graphs import find_component_roots
from tidetally.operators.salting import (
    SALT,
    replicate_for_salts,
    explode_salts,
    join_salted,
    add_salt,
    collect_salts,
    with_group_totals,
)
from tidetally.storage.workspace import materialize, tidied

# Floating-point tolerance, so that pairs exactly at the similarity threshold are not dropped.
_EPSILON = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Texts are compared by the weighted Jaccard similarity of their shingle bags (multisets). A pair
    with similarity `s` shares no bucket with probability (1 - s^band_slots)^bands: by default 1 in
    20,000 at 0.8, and 1 in five billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5

    def buckets(self, text: Column | str) -> Column:
        """Return the text's LSH bucket key for each band."""

        def compute_keys(texts: list[str]) -> pa.ListArray:
            return compute_band_keys(
                build_shingle_bags(texts, self.shingle_words),
                self.bands,
                self.band_slots,
            )

        return map_texts(text, compute_keys, "array<bigint>")

    def bag(self, text: Column | str) -> Column:
        """Return the text's shingles, encoding each occurrence as a distinct element."""

        def compute_elements(texts: list[str]) -> pa.ListArray:
            return occurrences(build_shingle_bags(texts, self.shingle_words))

        return map_texts(text, compute_elements, "array<bigint>")

    def between(self, text: Column | str, other: Column | str) -> Column:
        """Compute the exact similarity of two texts, which are half the shuffle size of their bags."""

        def compute_similarities(pairs: list[str]) -> np.ndarray:
            texts = [text for pair in pairs for text in pair.split("\n", 1)]
            return compute_pair_similarities(
                build_shingle_bags(texts, self.shingle_words)
            )

        single_line = replace(text_or_empty(text), lit("\n"), lit(" "))
        return map_texts(
            concat_ws("\n", single_line, text_or_empty(other)),
            compute_similarities,
            "double",
        )

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for two bags of these sizes to reach the threshold."""
        return (self.threshold / (1 + self.threshold) - _EPSILON) * (size + other_size)


@tidied
def near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: `doc_id`, `digest`, `rows`, `class_id`, `class_size` and `keep`.

    A cluster is a connected component of the similarity graph. Its `class_id` is its minimum
    `doc_id`, and that document is flagged with `keep`. Null ids sort last, and ties on id go to the
    smaller text `digest`.

    Texts are compared in full. Null is treated as empty text, and a text without words matches only
    its exact duplicates. Rows with the same id and text form one document, with their count in
    `rows`. Other columns are ignored.
    """
    texts = select_with_digest(documents)
    sketches = materialize(
        texts.withColumn("buckets", config.buckets("text")).drop("text")
    )
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(F.min("doc_id"), count("*"), first("buckets"))
        .toDF("digest", "doc_id", "rows", "buckets")
        .withColumn("node", monotonically_increasing_id())
    )
    return _build_cluster_assignments(
        sketches, nodes, _cluster_nodes(texts, nodes, config)
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from `near_duplicate_classes`, preserving all columns."""
    clusters = near_duplicate_classes(documents, config)
    duplicates = clusters.filter(~col("keep") | (col("rows") > 1))
    unique_documents = anti_join_documents(documents, duplicates)
    repeated_representatives = duplicates.filter("keep")
    if repeated_representatives.isEmpty():
        return unique_documents
    deduplicated = (
        semi_join_documents(documents, repeated_representatives)
        .select("doc_id", text_or_empty("text").alias("text"), struct("*").alias("row"))
        .dropDuplicates(["doc_id", "text"])
    )
    return unique_documents.union(deduplicated.select("row.*"))


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cluster label (`class`) of each `node` that shares a bucket with another."""
    bucket_members = materialize(_find_shared_buckets(nodes))
    candidates = materialize(
        nodes.join(bucket_members, "node", "left_semi").select(
            "node", "doc_id", "digest"
        )
    )
    texts = materialize(
        semi_join_documents(texts, candidates)
        .dropDuplicates(["digest"])
        .join(candidates.select("digest", "node"), "digest")
        .select("node", "text")
    )
    edges = _verify_pairs(_generate_pivot_pairs(bucket_members), texts, config)
    clusters = materialize(
        _merged(candidates.select("node", col("node").alias("class")), edges)
    )

    unresolved = materialize(
        texts.join(_find_unresolved_nodes(bucket_members, clusters), "node")
    )
    if unresolved.isEmpty():
        return clusters
    edges = _verify_pairs(
        _generate_prefix_pairs(unresolved, config), unresolved.drop("class"), config
    )
    return materialize(_merged(clusters, edges))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return members of buckets with `size` > 1, with each node's summed bucket sizes as `company`."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    size = count("*").alias("size")
    bucket_members = with_group_totals(
        node_buckets, "bucket", "node", [size], having=col("size") > 1
    )
    # A fractional hash breaks ties consistently, so that buckets choose the same pivots.
    tie_break = pmod(xxhash64("node"), lit(2**16)) / 2**16
    return bucket_members.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node")) + tie_break
    )


def _generate_pivot_pairs(bucket_members: DataFrame) -> DataFrame:
    pivot = max_by("node", "company").alias("pivot")
    with_pivot = with_group_totals(bucket_members, "bucket", "node", [pivot])
    pairs = (
        with_pivot.filter(col("node") != col("pivot"))
        .select("pivot", "node")
        .distinct()
    )
    return pairs.withColumns({"pivot_class": col("pivot"), "class": col("node")})


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return cluster edges (`low`, `high`) for pairs whose exact similarity meets the threshold."""
    pairs = materialize(add_salt(pairs, "node"))
    pivot_texts = replicate_for_salts(pairs, texts.toDF("pivot", "pivot_text"), "pivot")
    verified_pairs = (
        pairs.join(texts, "node")
        .join(pivot_texts, ["pivot", SALT])
        .filter(config.between("text", "pivot_text") >= config.threshold)
    )
    endpoints = "class", "pivot_class"
    return verified_pairs.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )


def _merged(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge connected clusters and return each `node` with its updated `class`."""
    roots = find_component_roots(edges).toDF("class", "root")
    with_roots = join_salted(clusters, roots, "class", "node", "left")
    return with_roots.select("node", coalesce("root", "class").alias("class"))


def _find_unresolved_nodes(bucket_members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return nodes in multi-cluster buckets, skipping two-node buckets, which are fully verified."""
    labelled_members = bucket_members.filter(col("size") > 2).join(clusters, "node")
    return (
        _filter_cross_cluster_keys(labelled_members, "bucket")
        .select("node", "class")
        .distinct()
    )


def _filter_cross_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one cluster, and add the key's `frequency`."""
    aggregates = [
        count("*").alias("frequency"),
        (F.min("class") < F.max("class")).alias("mixed"),
    ]
    return with_group_totals(df, key, "node", aggregates, having=col("mixed"))


def _generate_prefix_pairs(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate cross-cluster candidate pairs by prefix filtering, with no false negatives.

    Each bag is ordered rarest element first. From their first common element onwards, both bags must
    have enough remaining elements (`left`) to reach the minimum overlap. A passage shared by many
    documents sorts last, so it generates pairs only for documents that contain little else.
    """
    size, remaining = col("size"), col("left")
    bags = materialize(texts.select("node", "class", config.bag("text").alias("bag")))
    elements = bags.select(
        "node", "class", F.size("bag").alias("size"), explode("bag").alias("element")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "element")
    prefixes = materialize(
        add_salt(_filter_cross_cluster_keys(elements, "element"), "node")
        .withColumn("left", row_number().over(frequency_window))
        .filter(remaining >= config.least_overlap(size, size * config.threshold))
        .withColumn("can_be_smaller", remaining >= config.least_overlap(size, size))
    )
    pruned_prefixes = materialize(
        _with_dominant_cluster(prefixes).filter(
            remaining >= config.least_overlap(size, col("least"))
        )
    )

    # Members of an element's dominant cluster are never paired with each other, so they form the
    # salted side of the join. Pairs in which neither bag can be the smaller one are also skipped.
    non_dominant = pruned_prefixes.filter(col("class") != col("main")).withColumn(
        SALT, col("salts")
    )
    compatible_flags = array_distinct(array(lit(True), ~col("can_be_smaller")))
    pivots = explode_salts(non_dominant).select(
        "element",
        SALT,
        explode(compatible_flags).alias("can_be_smaller"),
        col("node").alias("pivot"),
        *(col(name).alias(f"pivot_{name}") for name in ("class", "size", "left")),
    )
    pairs = pruned_prefixes.join(pivots, ["element", SALT, "can_be_smaller"])
    is_canonical_pair = (col("class") == col("main")) | (
        col("class") < col("pivot_class")
    )
    can_match = least(remaining, "pivot_left") >= config.least_overlap(
        size, col("pivot_size")
    )
    return (
        pairs.filter(is_canonical_pair & can_match)
        .select("pivot", "node", "pivot_class", "class")
        .distinct()
    )


def _with_dominant_cluster(prefixes: DataFrame) -> DataFrame:
    """Add each element's most frequent cluster (`main`), `salts` and minimum bag size (`least`).

    The minimum covers only bags flagged `can_be_smaller`.
    """
    min_size = F.min(when(col("can_be_smaller"), col("size"))).alias("least")
    member_count = count("*").alias("members")
    by_cluster = prefixes.groupBy("element", "class").agg(
        member_count, min_size, collect_salts()
    )
    by_element = by_cluster.groupBy("element").agg(
        F.max(struct("members", "class"))["class"].alias("main"),
        F.min("least").alias("least"),
        bit_or(SALT).alias("salts"),
        collect_salts(),
    )
    return prefixes.join(explode_salts(by_element), ["element", SALT])


def _build_cluster_assignments(
    sketches: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    labelled_nodes = nodes.join(clusters, "node", "left")
    labelled_nodes = labelled_nodes.withColumn("class", coalesce("class", "node"))
    representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    aggregates = [representative, F.sum("rows").alias("class_size")]
    by_text = with_group_totals(labelled_nodes, "class", "node", aggregates)
    documents = sketches.groupBy("doc_id", "digest").agg(count("*").alias("rows"))
    documents = join_salted(
        documents, by_text.select("digest", "first", "class_size"), "digest", "doc_id"
    )
    has_representative_id = col("doc_id").eqNullSafe(col("first.doc_id"))
    return documents.select(
        "doc_id",
        "digest",
        "rows",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (has_representative_id & (col("digest") == col("first.digest"))).alias("keep"),
    )
