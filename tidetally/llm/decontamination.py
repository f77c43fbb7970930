"""Detect benchmark contamination in documents, including copies with other numbers, names or units.

Document and benchmark token windows are hash-joined, both verbatim and as templates. A
bounded-size Bloom filter prunes almost all non-matching windows before they are exploded into rows.
A template match requires a consistent slot mapping: equal values in the benchmark item map to equal
values in the document, and distinct values map to distinct values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
)

from tidetally.llm.blocks import to_list_array, map_texts
from tidetally.llm.characters import expand_groups
from tidetally.llm.identity import select_with_digest, anti_join_documents
from tidetally.llm.templates import (
    PATTERNED_WINDOWS_SCHEMA,
    WINDOWS_SCHEMA,
    Tokens,
    tokenize_texts,
)
from tidetally.operators.spreading import broadcast_if_small, join_lookup
from tidetally.storage.workspace import materialize

# The Bloom filter uses one 64-bit word per window, clamped to between 512 KiB and 32 MiB.
_FILTER_INDEX_BITS = range(16, 23)
# A key's high bits select the word; the six bits at each of these offsets select a bit in it.
_FILTER_PROBES = (0, 6, 12, 18)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching passages against benchmark items.

    Items are split into sliding windows of `window_tokens`. A shorter item forms a single window,
    and items under `least_tokens` are skipped as too generic. At least half of a template must be
    fixed words. Consistency is the smaller of the two sides' distinct value counts, divided by the
    number of distinct value pairs. It is 1 for a one-to-one mapping.
    """

    window_tokens: int = 10
    least_tokens: int = 6
    least_consistency: float = 0.75


def find_passages(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Scan full documents and return one row per span that aligns with a benchmark item's `text`.

    The columns are `doc_id`, the text's `digest`, `item_id`, `start`, `end`, `verbatim` and
    `consistency`. A template match is reported only if at least one value differs. A window shared
    by several items is attributed to the lowest `item_id`, so common instructions do not fan out
    the join. Items with the same template but different value repetition patterns are checked
    separately.

    Null and empty texts never match, null ids are preserved, rows are deduplicated by id and text,
    and other columns are ignored. The result is empty if either input is empty.
    """
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, matching))
    lengths = [
        length for (length,) in benchmark_windows.select("length").distinct().collect()
    ]
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows)
    )
    candidates = map_texts(
        "text",
        partial(_extract_candidate_windows, broadcast_filter, lengths),
        WINDOWS_SCHEMA,
    )
    document_windows = select_with_digest(documents).select(
        "doc_id", "digest", inline(candidates)
    )

    slot_pairs = arrays_zip(
        col("item.slots").alias("asked"), col("slots").alias("given")
    )
    offset = col("position") - col("item.position")
    aligned = (
        join_lookup(document_windows, benchmark_windows.select("key", "item"), "key")
        .groupBy(
            "doc_id", "digest", col("item.item_id").alias("item_id"), "verbatim", offset
        )
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            array_distinct(flatten(collect_set(slot_pairs))).alias("pairings"),
        )
    )
    item_values = col("pairings.asked")
    doc_values = col("pairings.given")
    min_distinct = least(
        size(array_distinct(item_values)), size(array_distinct(doc_values))
    )
    consistency = coalesce(try_divide(min_distinct, size("pairings")), lit(1.0))
    is_template_match = (item_values != doc_values) & (
        consistency >= matching.least_consistency
    )
    return aligned.filter(col("verbatim") | is_template_match).select(
        "doc_id",
        "digest",
        "item_id",
        "start",
        "end",
        "verbatim",
        consistency.alias("consistency"),
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the sorted `passages` for each input row."""
    passage = struct("start", "end", "item_id", "verbatim", "consistency")
    passages_by_document = (
        find_passages(documents, benchmark, matching)
        .groupBy(struct("doc_id", "digest").alias("document"))
        .agg(sort_array(collect_list(passage)).alias("passages"))
    )
    document_keys = select_with_digest(documents).select(
        struct("doc_id", "digest").alias("document")
    )
    return document_keys.join(
        broadcast_if_small(materialize(passages_by_document)), "document", "left"
    ).select(
        "document.doc_id",
        col("passages").isNotNull().alias("contaminated"),
        coalesce("passages", array()).alias("passages"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns."""
    contaminated_keys = (
        find_passages(documents, benchmark, matching)
        .select("doc_id", "digest")
        .distinct()
    )
    return anti_join_documents(documents, materialize(contaminated_keys))


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Deduplicate windows by `key`, token `length` and `pattern`, keeping the first `item`."""
    windows = map_texts(
        "text", partial(_extract_all_windows, matching), PATTERNED_WINDOWS_SCHEMA
    )
    item = struct(isnull("item_id").alias("unnamed"), "item_id", "position", "slots")
    exploded = benchmark.select("item_id", inline(windows))
    return exploded.groupBy("key", "length", "pattern").agg(F.min(item).alias("item"))


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    target_bits = windows.count().bit_length()
    index_bits = min(max(target_bits, _FILTER_INDEX_BITS[0]), _FILTER_INDEX_BITS[-1])
    bit_positions = (
        shiftright("key", probe).bitwiseAND(63).cast("int") for probe in _FILTER_PROBES
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    nonzero_words = (
        windows.groupBy(shiftrightunsigned("key", 64 - index_bits).alias("index"))
        .agg(bit_or(reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)).alias("word"))
        .toArrow()
    )
    words = np.zeros(2**index_bits, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    return words.view(np.uint64)


def _extract_all_windows(matching: MatchConfig, texts: list[str]) -> pa.ListArray:
    window_batches = []
    for tokens in tokenize_texts(texts):
        token_counts = np.diff(tokens.firsts)
        widths = np.minimum(token_counts, matching.window_tokens)
        text_indices, offsets = expand_groups(
            (token_counts - widths + 1)
            * (token_counts >= max(1, matching.least_tokens))
        )
        starts = tokens.firsts[text_indices] + offsets
        lengths = widths[text_indices]
        has_enough_fixed_words = 2 * tokens.fixed_words(starts, lengths) >= lengths
        window_batches.append(
            (tokens, starts[has_enough_fixed_words], lengths[has_enough_fixed_words])
        )
    return _group_by_text(window_batches, len(texts), Tokens.describe_patterned)


def _extract_candidate_windows(
    shared: Broadcast, lengths: list[int], texts: list[str]
) -> pa.Array | list:
    """Return the windows of the given lengths that pass the broadcast Bloom filter."""
    if not lengths:
        return [[]] * len(texts)
    window_batches = []
    for tokens in tokenize_texts(texts):
        for length in lengths:
            keys = tokens.keys(np.arange(len(tokens.starts) - length + 1), length)
            starts = _probe_bloom_filter(shared.value, keys)
            starts = starts[tokens.owners(starts) == tokens.owners(starts + length - 1)]
            window_batches.append((tokens, starts, np.full(len(starts), length)))
    return _group_by_text(window_batches, len(texts), Tokens.describe)


def _probe_bloom_filter(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    word_indices = keys >> np.uint64(65 - len(bloom_filter).bit_length())
    words = bloom_filter.take(word_indices.view(np.int64))
    candidates = np.flatnonzero(words)
    for probe in _FILTER_PROBES:
        bit_positions = keys[candidates] >> np.uint64(probe) & np.uint64(63)
        candidates = candidates[words[candidates] >> bit_positions & np.uint64(1) == 1]
    return candidates


def _group_by_text(
    window_batches: list[tuple[Tokens, np.ndarray, np.ndarray]],
    texts: int,
    to_structs: Callable[[Tokens, np.ndarray, np.ndarray], pa.StructArray],
) -> pa.ListArray:
    text_indices = np.concatenate(
        [tokens.owners(starts) for tokens, starts, _ in window_batches]
    )
    windows = pa.concat_arrays([to_structs(*batch) for batch in window_batches])
    sorted_windows = windows.take(np.argsort(text_indices, kind="stable"))
    return to_list_array(sorted_windows, np.bincount(text_indices, minlength=texts))
