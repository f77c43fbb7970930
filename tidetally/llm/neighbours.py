"""Approximate nearest neighbours by cosine, from a k-means tree with calibrated recall.

The tree is fitted on a bounded sample and every vector is filed under a leaf. A query visits leaves
best bin first. How many it visits is calibrated against a brute-force search for a sample of the
queries. Rows and queries then meet in cells of bounded size, however full or popular a leaf is.

Tables of vectors have a `vec_id` and an `embedding`; other columns are ignored. Rows take no part
if the id is null, or if the vector is null, zero, not of the usual length, or holds a null or
non-finite value. Rows with the same id count once, with the greatest of their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tidetally.llm.blocks import to_list_array
from tidetally.llm.kmeans_tree import KMeansTree
from tidetally.session import add_library_to_worker_path, get_shuffle_partitions
from tidetally.storage.workspace import materialize

_VECTORS_SCHEMA = "vec_id bigint, vector array<double>"
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"
_MATCHES_ARROW_TYPES = {
    "query_id": "int64",
    "vec_id": "int64",
    "leaf": "int32",
    "score": "float64",
}
_PROBE_GROWTH_FACTOR = 1.05
# A matrix product may be off by far less than this, and differently for equal vectors.
_PRODUCT_TOLERANCE = 1e-9


class Calibration(NamedTuple):
    """How many leaves a query visits, and the recall that this gave on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A shared tree, the stored rows with their `leaf`, and how many rows each leaf has."""

    tree: Broadcast
    rows: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        branching: int = 32,
        leaf_rows: int = 24,
    ) -> VectorIndex:
        """Index every vector. The tree sees at most `sample_rows`, about `leaf_rows` to a leaf."""
        add_library_to_worker_path(vectors.sparkSession)
        usable = materialize(_clean_vectors(vectors))
        lengths = usable.groupBy(F.size("vector").alias("length")).count()
        dimension, _ = lengths.orderBy(desc("count"), "length").first() or (1, 0)
        usable = usable.filter(F.size("vector") == dimension)
        sample = _l2_normalise(
            _to_scaled_matrix(_sample(usable, sample_rows), dimension)
        )
        tree = KMeansTree.fit(sample, branching, leaf_rows)
        shared = vectors.sparkSession.sparkContext.broadcast(tree)
        rows = materialize(
            usable.mapInArrow(partial(_assign, shared), f"{_VECTORS_SCHEMA}, leaf int")
        )
        leaf_sizes = np.zeros(len(tree.leaves), np.int64)
        for leaf, size in rows.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(shared, rows, leaf_sizes)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 512,
    ) -> Calibration:
        """Widen the visits until at most `sample_queries` reach the `recall` by a safe margin."""
        sample = _sample(self._fitting(queries), sample_queries)
        shared = queries.sparkSession.sparkContext.broadcast(sample)
        truth = _top_k(
            self.rows.mapInArrow(partial(_scan_all, shared, k), _MATCHES_SCHEMA), k
        ).toArrow()
        if not len(truth):
            return Calibration(len(self.leaf_sizes), 1.0)
        # For each sampled query and leaf, how many visits come before that leaf's.
        units = _l2_normalise(_to_scaled_matrix(sample))
        waits = np.array(
            [np.argsort(list(self.tree.value.best_bins(unit))) for unit in units]
        )
        askers = np.searchsorted(
            sample["vec_id"].to_numpy(), truth["query_id"].to_numpy()
        )
        needed = waits[askers, truth["leaf"].to_numpy()] + 1
        visits = 1
        while True:
            reached = float(np.mean(needed <= visits))
            if reached - 2 * math.sqrt(reached * (1 - reached) / len(needed)) >= min(
                recall, 1
            ):
                return Calibration(min(visits, len(self.leaf_sizes)), reached)
            visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)

    def search(
        self,
        queries: DataFrame,
        k: int,
        visits: int,
        cell_rows: int = 4096,
        cell_queries: int = 2048,
    ) -> DataFrame:
        """For each `query_id`, the `rank`, `vec_id` and exact cosine `score` of its `k` nearest.

        The row with the query's own id is no candidate, and ties go to the smaller id. A query
        visits more leaves if it needs them for `k` candidates. A task holds about `cell_rows` rows
        and `cell_queries` queries at a time.
        """
        shards, parts = _assign_shards(self.leaf_sizes, cell_rows)
        probe = partial(_route_queries, self.tree, self.leaf_sizes, shards, visits, k)
        probed = f"{_VECTORS_SCHEMA}, shard int, leaves array<int>"
        probes = materialize(self._fitting(queries).mapInArrow(probe, probed))
        turns = np.zeros_like(parts)
        for shard, askers in probes.groupBy("shard").count().collect():
            turns[shard] = math.ceil(askers / cell_queries)

        # A shard's rows are dealt into parts and its queries into turns. Each pair is one cell.
        part_count = _lookup_by_index(parts, "shard")
        turn_count = _lookup_by_index(turns, "shard")
        rows = self.rows.withColumn("shard", _lookup_by_index(shards, "leaf")).filter(
            turn_count > 0
        )
        rows = _replicate_rows(
            _add_hash_salt(rows, "part", part_count), "turn", turn_count
        )
        probes = _replicate_rows(
            _add_hash_salt(probes, "turn", turn_count), "part", part_count
        )
        cells = _group_by_cell(rows).cogroup(_group_by_cell(probes))
        found = cells.applyInArrow(
            lambda left, right: _scan_cell(left, right, k), _MATCHES_SCHEMA
        )
        return _top_k(found, k).select("query_id", "rank", "vec_id", "score")

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(
            F.size("vector") == self.tree.value.centres.shape[1]
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Index the vectors, calibrate and search. Without vectors or queries there are no rows."""
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # NaN is the greatest double, and a search for an absent value is null in an array with nulls.
    largest = greatest(F.abs(array_max("vector")), F.abs(array_min("vector")))
    is_usable = (
        (largest > 0) & (largest < math.inf) & ~array_contains("vector", math.inf)
    )
    usable = rows.filter(col("vec_id").isNotNull() & is_usable)
    return usable.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _sample(rows: DataFrame, most: int) -> pa.Table:
    """At most so many rows, chosen by their ids alone and in order of id."""
    draw = pmod(xxhash64("vec_id"), lit(max(1, rows.count())))
    chosen = rows.filter(draw < most).orderBy(draw, "vec_id").limit(most)
    return chosen.toArrow().sort_by("vec_id")


def _assign_shards(
    leaf_sizes: np.ndarray, cell_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each leaf's shard and each shard's number of parts. Only a lone leaf needs several."""
    shards, sizes = [], [0]
    for size in leaf_sizes.tolist():
        if sizes[-1] and sizes[-1] + size > cell_rows:
            sizes.append(0)
        sizes[-1] += size
        shards.append(len(sizes) - 1)
    return np.array(shards, np.int32), np.maximum(1, -(-np.array(sizes) // cell_rows))


def _lookup_by_index(values: np.ndarray, index: str) -> Column:
    return get(from_json(lit(str(values.tolist())), "array<int>"), col(index))


def _add_hash_salt(rows: DataFrame, name: str, count: Column) -> DataFrame:
    return rows.withColumn(name, pmod(xxhash64("vec_id"), count).cast("int"))


def _replicate_rows(rows: DataFrame, name: str, count: Column) -> DataFrame:
    return rows.withColumn(name, explode(sequence(lit(0), count - 1)))


def _group_by_cell(rows: DataFrame) -> GroupedData:
    # Cells take long for their size, so their partitions must not be merged by size.
    keys = "shard", "part", "turn"
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _top_k(found: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return found.withColumn("rank", row_number().over(nearest_first)).filter(
        col("rank") <= k
    )


def _assign(
    tree: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "leaf", pa.array(tree.value.assign(_l2_normalise(_to_scaled_matrix(batch))))
        )


def _route_queries(
    tree: Broadcast,
    leaf_sizes: np.ndarray,
    shards: np.ndarray,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each query, one row per shard with the leaves that it visits there."""
    sizes = leaf_sizes.tolist()
    for batch in batches:
        for row, unit in enumerate(_l2_normalise(_to_scaled_matrix(batch))):
            visited, candidates = [], 0
            for leaf in tree.value.best_bins(unit):
                visited.append(leaf)
                candidates += sizes[leaf]
                if len(visited) >= visits and candidates > k:
                    break
            leaves = np.sort(np.array(visited, np.int32))
            reached, lengths = np.unique(shards[leaves], return_counts=True)
            copies = batch.take([row] * len(reached)).append_column(
                "shard", pa.array(reached)
            )
            yield copies.append_column("leaves", to_list_array(leaves, lengths))


def _scan_all(
    queries: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Brute force: the nearest rows of each batch for every query."""
    for batch in batches:
        units = _l2_normalise(_to_scaled_matrix(batch))
        products = (
            _l2_normalise(_to_scaled_matrix(queries.value, units.shape[1])) @ units.T
        )
        yield from _find_nearest(batch, queries.value, products, k).to_batches()


def _scan_cell(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """The nearest rows of a cell for each of its queries, among the leaves that it visits."""
    if not len(rows) or not len(probes):
        return pa.schema(_MATCHES_ARROW_TYPES).empty_table()
    rows = rows.sort_by("leaf")
    row_units = _l2_normalise(_to_scaled_matrix(rows))
    query_units = _l2_normalise(_to_scaled_matrix(probes))
    visits = probes["leaves"].combine_chunks()
    visitors = visits.value_parent_indices().to_numpy()
    visited = visits.flatten().to_numpy()
    products = np.full((len(probes), len(rows)), -np.inf)
    leaves = np.unique(rows["leaf"].to_numpy(), return_index=True, return_counts=True)
    for leaf, first, size in zip(*leaves):
        askers = visitors[visited == leaf]
        members = slice(first, first + size)
        products[askers, members] = query_units[askers] @ row_units[members].T
    return _find_nearest(rows, probes, products, k)


def _find_nearest(
    rows: pa.Table | pa.RecordBatch, queries: pa.Table, products: np.ndarray, k: int
) -> pa.Table:
    """Shortlist by the products, then rank by a cosine that does not depend on the other rows."""
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_scaled_matrix(rows)
    lengths = np.linalg.norm(vectors, axis=1)
    found: dict[str, list] = {name: [] for name in _MATCHES_ARROW_TYPES}
    askers = zip(
        queries["vec_id"].to_pylist(),
        _to_scaled_matrix(queries, vectors.shape[1]),
        products,
    )
    for query_id, query, rough in askers:
        seen = np.flatnonzero((rough > -np.inf) & (ids != query_id))
        if len(seen) > k:
            seen = seen[
                rough[seen] >= np.partition(rough[seen], -k)[-k] - _PRODUCT_TOLERANCE
            ]
        scores = (vectors[seen] * query).sum(axis=1) / (
            lengths[seen] * math.hypot(*query)
        )
        best = np.lexsort((ids[seen], -scores))[:k]
        found["query_id"] += [query_id] * len(best)
        found["vec_id"] += ids[seen[best]].tolist()
        found["leaf"] += leaves[seen[best]].tolist()
        found["score"] += scores[best].tolist()
    return pa.table(found, schema=pa.schema(_MATCHES_ARROW_TYPES))


def _to_scaled_matrix(
    rows: pa.Table | pa.RecordBatch, dimension: int = -1
) -> np.ndarray:
    """The vectors, each scaled by a power of two: that keeps cosines exact and squares in range."""
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), dimension)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
