"""Partition-based filtering for set similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Sets with Jaccard similarity >= t differ in at most H = (1 - t) / t times the size of either set.
Shingles are hash-partitioned into more than H segments, identically for all sets in a size band.
Each segment of a set is allocated a threshold of 0, 1 or 2, summing to H + 1. By the pigeonhole
principle, a similar set differs by less than the threshold in at least one segment, where the two
subsets are therefore equal or one deletion apart.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickodds.llm import blocks
from clickodds.llm.repeats import Fingerprints

BAND_RATIO = Fraction(3, 2)

# Using more than H + 1 segments lets a set skip unselective ones, such as empty or boilerplate.
SEGMENT_COUNT_FACTOR = 1.4
EXTRA_SEGMENTS = 3


class ShingleSets(NamedTuple):
    """Distinct shingles per text. The `ids` are collision-free within a single batch."""

    ids: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class Segments(NamedTuple):
    """Sets partitioned into segments for each size band. A *placement* is a (set, band) pair."""

    placed_set: np.ndarray
    allowance: np.ndarray
    # One subset signature per (placement, segment); `offsets` is indexed by placement.
    signatures: np.ndarray
    offsets: np.ndarray
    # Per (placement, shingle): the shingle's hash and the index of its segment's signature.
    hashes: np.ndarray
    slots: np.ndarray


class PartitionScheme:
    """Size bands and their segments for a given shingle length and similarity threshold."""

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and a threshold in (0, 1]"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        # Bands are wide enough that any smaller similar set is in the same band or the one below.
        bounds = [1]
        while bounds[-1] < 1 << 31:
            bounds.append(math.ceil(bounds[-1] * max(BAND_RATIO, 1 / self.threshold)))
        self._bounds = np.array(bounds)
        min_segments = self.max_difference(self._bounds[1:] - 1) + 1
        self._segment_counts = (SEGMENT_COUNT_FACTOR * min_segments).astype(
            np.int64
        ) + EXTRA_SEGMENTS

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def sets(self, texts: pa.Array) -> ShingleSets:
        width = self.shingle_words
        words = blocks.split_words(pc.ascii_lower(texts))
        codes, word_hashes = blocks.hash_words(words.values)
        lengths = np.diff(words.offsets)
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        pad_indices = np.repeat(words.offsets[1:], padding)
        codes = np.insert(codes, pad_indices, -1)
        word_hashes = np.insert(word_hashes, pad_indices, 0)
        counts = np.maximum(lengths + padding - width + 1, 0)
        starts = blocks.concat_ranges(
            blocks.lengths_to_offsets(lengths + padding)[:-1], counts
        )

        shingle_codes = np.empty((len(starts), width), codes.dtype)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(width):
            shingle_codes[:, i] = codes[i:][starts]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += word_hashes[i:][starts]
        ids = _dense_ids(shingle_codes)
        hash_by_id = np.empty_like(hashes)
        hash_by_id[ids] = blocks.mix64(hashes)
        packed_keys = blocks.sorted_distinct(
            np.repeat(np.arange(len(texts)) << 32, counts) | ids
        )
        ids = packed_keys & 0xFFFFFFFF
        offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        return ShingleSets(ids, hash_by_id[ids], offsets)

    def segments(self, sets: ShingleSets) -> Segments:
        sizes = np.diff(sets.offsets)
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        max_band, min_band = (
            np.searchsorted(self._bounds, [sizes, min_match_size], "right") - 1
        )
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_idx = np.repeat(np.arange(len(sizes)), band_counts)
        band = blocks.concat_ranges(min_band, band_counts)
        size = sizes[set_idx]
        segment_counts = self._segment_counts[band]
        offsets = blocks.lengths_to_offsets(segment_counts)

        hashes = sets.hashes[blocks.concat_ranges(sets.offsets[set_idx], size)]
        segment_idx = (
            (hashes >> 33).view(np.int64) * np.repeat(segment_counts, size)
        ) >> 31
        slots = np.repeat(offsets[:-1], size) + segment_idx
        # Signatures are additive, so a shingle can be deleted by subtracting its hash.
        signatures = blocks.mix64(
            blocks.concat_ranges((band + 1) << 40, segment_counts)
        )
        np.add.at(signatures, slots, hashes)
        threshold_budget = (
            self.max_difference(np.minimum(size, self._bounds[band + 1] - 1)) + 1
        )
        return Segments(set_idx, threshold_budget, signatures, offsets, hashes, slots)

    def fingerprints(self, texts: pa.Array) -> Fingerprints:
        segments = self.segments(self.sets(texts))
        rows = segments.placed_set[blocks.owners(segments.offsets)]
        return Fingerprints(
            segments.signatures, blocks.mix64(segments.signatures), rows
        )


class SegmentIndex:
    """Inverted index of segment subsets and their one-deletion neighbourhoods."""

    def __init__(self, segments: Segments):
        deletions = segments.signatures[segments.slots] - segments.hashes
        keys = 2 * _dense_ids(
            np.concatenate([segments.signatures, deletions])[:, None]
        ).astype(np.int64)
        # Each signature has two posting lists: exact matches, and matches after one deletion.
        exact_keys, deletion_keys = np.split(keys, [len(segments.signatures)])
        posting_keys = np.concatenate([exact_keys, deletion_keys + 1])
        placement_idx = blocks.owners(segments.offsets)
        set_idx = segments.placed_set[placement_idx]
        self._members = np.concatenate([set_idx, set_idx[segments.slots]])[
            np.argsort(posting_keys)
        ]
        self._lengths = np.bincount(posting_keys, minlength=2 * len(keys))
        self._starts = blocks.lengths_to_offsets(self._lengths)

        exact_cost = self._lengths[exact_keys] - 1
        deletion_cost = np.bincount(
            segments.slots, self._lengths[deletion_keys], len(exact_keys)
        ).astype(np.int64)
        thresholds = allocate_thresholds(
            exact_cost, self._lengths[exact_keys + 1] + deletion_cost, segments
        )
        deletion_mask = thresholds[segments.slots] == 2
        probe_keys = np.concatenate(
            [
                exact_keys[thresholds > 0],
                exact_keys[thresholds == 2] + 1,
                deletion_keys[deletion_mask],
            ]
        )
        slots = [
            np.flatnonzero(thresholds > 0),
            np.flatnonzero(thresholds == 2),
            segments.slots[deletion_mask],
        ]
        probe_set_idx = set_idx[np.concatenate(slots)]
        order = np.argsort(probe_set_idx, kind="stable")
        self._probes = probe_keys[order]
        self._askers = probe_set_idx[order]

    def candidates(self, set_idx: int) -> np.ndarray:
        """Return a superset of the sets similar to set `set_idx`, possibly with duplicates."""
        start, end = np.searchsorted(self._askers, [set_idx, set_idx + 1])
        keys = self._probes[start:end]
        return self._members[
            blocks.concat_ranges(self._starts[keys], self._lengths[keys])
        ]


def allocate_thresholds(
    exact_cost: np.ndarray, neighbour_cost: np.ndarray, segments: Segments
) -> np.ndarray:
    """Return each segment's threshold (0, 1 or 2), using the cheapest increments per placement."""
    costs = np.column_stack(
        [exact_cost, np.maximum(exact_cost, neighbour_cost)]
    ).ravel()
    order = np.argsort(blocks.owners(2 * segments.offsets) << 40 | costs, kind="stable")
    selected = order[
        blocks.concat_ranges(2 * segments.offsets[:-1], segments.allowance)
    ]
    return np.bincount(selected // 2, minlength=len(exact_cost))


def merge_similar_labels(
    texts: pa.Array, scheme: PartitionScheme, labels: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Merge the component `labels` of similar texts, verified by exact Jaccard similarity.

    Skips pairs with the same label (already connected) or the same origin (already compared).
    """
    sets = scheme.sets(texts)
    index = SegmentIndex(scheme.segments(sets))
    sizes = np.diff(sets.offsets)
    rank = sizes * len(sizes) + np.arange(len(sizes))
    labels = labels.copy()
    in_probe_set = np.zeros(len(sets.ids), bool)
    for i in range(len(sizes)):
        candidates = index.candidates(i)
        candidates = blocks.sorted_distinct(candidates[labels[candidates] != labels[i]])
        is_new_pair = (rank[candidates] > rank[i]) & (origins[candidates] != origins[i])
        candidates = candidates[
            is_new_pair & scheme.reaches(sizes[i], sizes[candidates])
        ]
        if not len(candidates):
            continue
        probe_ids = sets.ids[sets.offsets[i] : sets.offsets[i + 1]]
        in_probe_set[probe_ids] = True
        hits = in_probe_set[
            sets.ids[blocks.concat_ranges(sets.offsets[candidates], sizes[candidates])]
        ]
        in_probe_set[probe_ids] = False
        overlap = np.add.reduceat(
            hits, blocks.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            scheme.reaches(overlap, sizes[i] + sizes[candidates] - overlap)
        ]
        labels[np.isin(labels, labels[matches])] = labels[i]
    return labels


def _dense_ids(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix as consecutive ids starting at 0."""
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    values = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return values.dictionary_encode().indices.to_numpy()
