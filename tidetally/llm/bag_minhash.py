"""Bags (multisets) of word shingles and their BagMinHash signatures, based on Ertl (2018).

Each (shingle, level) pair, for levels 1, 2, 3 ..., has its own Poisson process whose points are
assigned to random slots. A bag includes the levels up to each shingle's count, and its signature
stores the ID of its earliest point in each slot. Two bags then match in a slot with probability
sum(min) / sum(max) of their counts, which is their weighted Jaccard similarity.

Rather than being simulated individually, levels form a binary tree, with one higher-rate process
for each of the subtrees {1}, {2}, {3, 4}, {5 ... 8} and so on. A point's level is chosen by
descending its subtree using one random bit per split. A process stops once its time exceeds the
maximum time across the slots of its signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidetally.llm.blocks import to_list_array
from tidetally.llm.characters import (
    GOLDEN_GAMMA,
    CharacterBuffer,
    SpanHashes,
    mix64,
    runs,
    expand_groups,
    count_hashes_by_group,
)

_POINTS_PER_CHUNK = 2**14
# Each slot packs a point's float32 arrival time into the high 32 bits and its ID into the low 32.
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
_EMPTY_SLOT = np.uint64(np.float32(np.inf).view(np.uint32)) << _HALF_BITS


class ShingleBags(NamedTuple):
    """Shingle counts for `size` texts, as parallel arrays of text index, shingle hash and count."""

    size: int
    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray


def build_shingle_bags(texts: list[str], shingle_size: int) -> ShingleBags:
    """Count the shingles of lowercased, whitespace-delimited words in each text.

    A text with fewer than `shingle_size` words yields one shorter shingle, or none if it is blank.
    """
    buffer = CharacterBuffer(texts)
    word_starts, word_ends = runs(buffer.classes((r"\s",)) == 0)
    word_hashes = SpanHashes(buffer.lowered).of(word_starts, word_ends)
    offsets = buffer.firsts(word_starts)
    word_counts = np.diff(offsets)
    bag_ids, positions = expand_groups(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    starts = offsets[bag_ids] + positions
    shingles = SpanHashes(word_hashes).of(
        starts, np.minimum(starts + shingle_size, offsets[bag_ids + 1])
    )
    return ShingleBags(len(texts), *count_hashes_by_group(bag_ids, shingles))


def occurrences(bags: ShingleBags) -> pa.ListArray:
    """Expand each bag into a set with a distinct element for every shingle occurrence.

    The Jaccard similarity of these sets equals the weighted Jaccard similarity of the bags.
    """
    shingle_idx, occurrence_idx = expand_groups(bags.counts)
    elements = (
        bags.shingles[shingle_idx] + occurrence_idx.astype(np.uint64) * GOLDEN_GAMMA
    )
    set_sizes = np.bincount(bags.owners[shingle_idx], minlength=bags.size)
    return to_list_array(elements.view(np.int64), set_sizes)


def compute_pair_similarities(bags: ShingleBags) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of bag pairs (0, 1), (2, 3) and so on."""
    pair_ids = bags.owners // 2
    num_pairs = bags.size // 2
    keys = pair_ids.astype(np.uint64) << np.uint64(48) | bags.shingles
    order = np.argsort(keys, kind="stable")
    match_idx = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    left = order[match_idx]
    right = order[match_idx + 1]
    intersection = np.bincount(
        pair_ids[left], np.minimum(bags.counts[left], bags.counts[right]), num_pairs
    )
    return intersection / np.maximum(
        np.bincount(pair_ids, bags.counts, num_pairs) - intersection, 1
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute each bag's BagMinHash signature: the ID of the earliest point in each slot."""
    shingle_idx, subtrees = expand_groups(np.frexp(bags.counts - 1)[1] + 1)
    level_offsets = (1 << subtrees) >> 1
    rates = np.maximum(level_offsets, 1)
    level_limits = bags.counts[shingle_idx] - level_offsets
    bag_ids = bags.owners[shingle_idx]
    rng_states = mix64(
        bags.shingles[shingle_idx] | subtrees.astype(np.uint64) << np.uint64(48)
    )
    last_times = np.zeros(len(rng_states))

    min_points = np.full((bags.size, num_slots), _EMPTY_SLOT)
    while len(rng_states):
        num_draws = min(max(1, _POINTS_PER_CHUNK // len(rng_states)), num_slots)
        counters = (
            rng_states
            + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        bits = mix64(counters)
        wait_times = (
            -np.log(((bits >> _HALF_BITS).view(np.int64) + 0.5) / 2**32) / rates
        )
        times = last_times + (
            wait_times.cumsum(axis=0) if num_draws > 1 else wait_times
        )
        points = _encode_times(times) | (bits >> np.uint64(16)) & _LOW_HALF_MASK
        partial_idx = np.flatnonzero(level_limits < rates)
        levels = mix64(bits.take(partial_idx, axis=1)).view(np.int64) & (
            rates[partial_idx] - 1
        )
        is_accepted = levels < level_limits[partial_idx]
        points[:, partial_idx] = np.where(
            is_accepted, points[:, partial_idx], _EMPTY_SLOT
        )
        slot_idx = bag_ids * num_slots + (
            (bits.view(np.int64) & 0xFFFF) * num_slots >> 16
        )
        np.minimum.at(min_points.ravel(), slot_idx.ravel(), points.ravel())

        active = np.flatnonzero(
            _encode_times(times[-1]) <= min_points.max(axis=1)[bag_ids]
        )
        rng_states = counters[-1][active]
        last_times = times[-1][active]
        bag_ids = bag_ids[active]
        rates = rates[active]
        level_limits = level_limits[active]
    return min_points & _LOW_HALF_MASK


def compute_band_keys(
    bags: ShingleBags, num_bands: int, slots_per_band: int
) -> pa.ListArray:
    """Hash each LSH band of each bag's signature. Empty bags produce no keys."""
    is_non_empty = np.bincount(bags.owners, minlength=bags.size) > 0
    signatures = compute_signatures(bags, num_bands * slots_per_band)[
        is_non_empty
    ].ravel()
    band_starts = np.arange(0, len(signatures), slots_per_band)
    keys = SpanHashes(signatures).of(band_starts, band_starts + slots_per_band)
    return to_list_array(keys.view(np.int64), is_non_empty * num_bands)


def _encode_times(times: np.ndarray) -> np.ndarray:
    return times.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF_BITS
