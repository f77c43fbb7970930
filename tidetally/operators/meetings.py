"""Term co-occurrence counts.

Most pairs are rare, so map-side aggregation saves little, and shuffling one row per pair would move
several times the input size. Instead, pairs are packed into one row per bucket for each chunk of
texts. The bucket is a hash of both terms, so a frequent term's pairs are spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, size, substring_index

from tidetally.functions.text import join_terms
from tidetally.session import add_library_to_worker_path

_CHUNK_BYTES = 4 * 2**20
_MEETINGS_PER_BUCKET = 1_000_000


def count_cooccurrences(
    texts: DataFrame, max_distance: int, at_least: int = 1
) -> DataFrame:
    """Count co-occurrences per `lang` and pair `term` < `other`, keeping `cnt` >= `at_least`.

    Two distinct `terms` of a text co-occur if they are at most `max_distance` positions apart.
    `texts` is read twice, so it should be materialized. Its `lang` must not be null.
    """
    add_library_to_worker_path(texts.sparkSession)
    total_terms = texts.agg(F.sum(array_size("terms"))).first()[0] or 0
    num_buckets = total_terms * max_distance // _MEETINGS_PER_BUCKET + 1

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            for lang in pc.unique(chunk["lang"]):
                lines = (
                    chunk["line"].filter(pc.equal(chunk["lang"], lang)).combine_chunks()
                )
                yield _count_pairs_by_bucket(
                    lang, pc.split_pattern(lines, " "), max_distance, num_buckets
                )

    def merge_partial_counts(key: tuple, group: pa.Table) -> pa.Table:
        pairs = pc.list_flatten(pc.split_pattern(group["pairs"], "\n"))
        partial_counts = pa.table(
            {"pair": pairs, "cnt": pc.list_flatten(group["counts"])}
        )
        totals = partial_counts.group_by("pair", use_threads=False).aggregate(
            [("cnt", "sum")]
        )
        frequent = totals.filter(pc.greater_equal(totals["cnt_sum"], at_least))
        return frequent.append_column("lang", pa.repeat(key[1], len(frequent)))

    return (
        texts.where(size("terms") > 1)
        .select("lang", join_terms("terms").alias("line"))
        .mapInArrow(
            pack_partial_counts,
            "bucket bigint, lang string, pairs string, counts array<int>",
        )
        .groupBy("bucket", "lang")
        .applyInArrow(merge_partial_counts, "pair string, cnt_sum bigint, lang string")
        .select(
            "lang",
            substring_index("pair", " ", 1).alias("term"),
            substring_index("pair", " ", -1).alias("other"),
            col("cnt_sum").alias("cnt"),
        )
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_pairs_by_bucket(
    lang: pa.Scalar, texts: pa.ListArray, max_distance: int, num_buckets: int
) -> pa.RecordBatch:
    """Return one row per bucket with its newline-delimited term `pairs` and their `counts`."""
    encoded = texts.flatten().dictionary_encode()
    vocab_order = pc.sort_indices(encoded.dictionary).to_numpy()
    vocabulary = encoded.dictionary.take(vocab_order)
    term_ids = np.argsort(vocab_order)[encoded.indices.to_numpy()]
    text_ids = pc.list_parent_indices(texts).to_numpy()
    pair_codes = []
    for gap in range(1, max_distance + 1):
        is_pair = (text_ids[:-gap] == text_ids[gap:]) & (
            term_ids[:-gap] != term_ids[gap:]
        )
        endpoints = term_ids[:-gap][is_pair], term_ids[gap:][is_pair]
        pair_codes.append(
            np.minimum(*endpoints) * len(vocabulary) + np.maximum(*endpoints)
        )
    pair_codes, counts = np.unique(np.concatenate(pair_codes), return_counts=True)
    left, right = np.divmod(pair_codes, len(vocabulary))

    hashes = pd.util.hash_array(
        vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    bucket_ids = ((hashes[left] ^ hashes[right]) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    offsets = pa.array(np.append(0, np.cumsum(bucket_sizes)), pa.int32())
    pair_terms = vocabulary.take(left[bucket_order]), vocabulary.take(
        right[bucket_order]
    )
    pairs = pa.ListArray.from_arrays(
        offsets, pc.binary_join_element_wise(*pair_terms, " ")
    )
    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int64),
            "lang": pa.repeat(lang, len(used_buckets)),
            "pairs": pc.binary_join(pairs, "\n"),
            "counts": pa.ListArray.from_arrays(
                offsets, counts[bucket_order].astype(np.int32)
            ),
        }
    )
