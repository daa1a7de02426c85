"""Shingling, LSH sketches and exact Jaccard comparison for a batch of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tidetable.llm.words import Words, ranges, start_offsets

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BITS = 40


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and LSH banding.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. The number of bands is chosen so that the false negative rate
    is about ``miss_rate`` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 5
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.band_width < 1:
            raise ValueError("shingle_words and band_width must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")

    @property
    def bands(self) -> int:
        """The number of LSH bands per sketch."""
        band_mismatch_prob = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    def reached[Numbers](self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Return whether the Jaccard similarity of two sets meets the threshold.

        ``overlap`` is the size of their intersection and ``size_sum`` is the sum of their sizes.
        Accepts arrays or columns and uses only integer arithmetic.
        """
        return (
            overlap * self._ratio.denominator
            >= (size_sum - overlap) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class PackedSets:
    """Integer sets stored contiguously in one flat array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = values
        self.sizes = sizes
        self.starts = start_offsets(sizes)
        self.owners = np.repeat(np.arange(len(sizes)), sizes)

    @classmethod
    def distinct(cls, values: np.ndarray, sizes: np.ndarray) -> PackedSets:
        """Build sets by sorting and deduplicating each segment of ``values``."""
        sets = cls(values.copy(), sizes)
        for segment in sets:
            segment.sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = (sets.values[1:] != sets.values[:-1]) | (
            sets.owners[1:] != sets.owners[:-1]
        )
        return cls(
            sets.values[is_first],
            np.bincount(sets.owners[is_first], minlength=len(sizes)),
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.starts[index] : self.starts[index] + self.sizes[index]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[index] for index in range(len(self.sizes)))

    def overlaps(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``index`` with each set at ``others``.

        The sets at ``others`` must be non-empty.
        """
        sizes = self.sizes[others]
        found = np.isin(
            self.values[ranges(self.starts[others], sizes)], self[index], kind="table"
        )
        return np.add.reduceat(found, start_offsets(sizes), dtype=np.int64)


def hashed_shingles(texts: pa.Array, width: int) -> PackedSets:
    """Return each text's shingles as 64-bit hashes that are consistent across tasks."""
    words = Words.of(texts)
    hashes = np.array(
        [*map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), 0], np.uint64
    )
    counts, word_ids_by_position = _shingle_words(words, width)
    shingles = np.zeros(counts.sum(), np.uint64)
    for word_ids in word_ids_by_position:
        shingles = shingles * _GOLDEN_RATIO + hashes[word_ids]
    return PackedSets.distinct(shingles, counts)


def numbered_shingles(texts: pa.Array, width: int) -> PackedSets:
    """Dictionary-encode each text's shingles as small, collision-free integer IDs."""
    words = Words.of(texts)
    counts, word_ids_by_position = _shingle_words(words, width)
    shingles = next(word_ids_by_position)
    for word_ids in word_ids_by_position:
        prefix_keys = shingles.astype(np.int64) * (len(words.vocabulary) + 1) + word_ids
        shingles = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
    return PackedSets.distinct(shingles, counts)


def compute_similarity_sketches(sets: PackedSets, num_bins: int) -> np.ndarray:
    """Return a sketch of ``num_bins`` values per set, for estimating Jaccard similarity.

    Two sketches agree in a bin with probability equal to the similarity of their sets.

    Implements Dahlgaard, Knudsen and Thorup's "Fast Similarity Sketching". Each round uses a new
    hash to assign every element a bin and a value, and a bin keeps the minimum value from the
    earliest round. Round ``num_bins + j`` assigns all elements to bin ``j``, so every bin of a
    non-empty set is filled. A set is skipped once its bins are full; long texts need one round.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    sketches = np.full((len(sets.sizes), num_bins), empty_sentinel)
    has_empty_bins = sets.sizes > 0
    elements, set_indices = sets.values, sets.owners
    for round_index, seed in enumerate(
        _mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = _mix64(elements ^ seed)
        hashed_bins = ((hashes >> _VALUE_BITS) * num_bins >> (64 - _VALUE_BITS)).astype(
            np.int64
        )
        bins = hashed_bins if round_index < num_bins else round_index - num_bins
        values = hashes & ((1 << _VALUE_BITS) - 1) | (round_index << _VALUE_BITS)
        np.minimum.at(sketches.reshape(-1), set_indices * num_bins + bins, values)
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins] == empty_sentinel
        ).any(axis=1)
        is_active = has_empty_bins[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches


def compute_lsh_buckets(sets: PackedSets, config: SimilarityConfig) -> np.ndarray:
    """Return one row of LSH bucket keys per set, hashing each sketch band with its band index."""
    bands, width = config.bands, config.band_width
    sketches = compute_similarity_sketches(sets, bands * width).reshape(
        -1, bands, width
    )
    buckets = np.arange(bands, dtype=np.uint64) * _GOLDEN_RATIO
    for position in range(width):
        buckets = _mix64(buckets + sketches[:, :, position])
    return buckets.view(np.int64)


def merge_similar(
    labels: np.ndarray,
    shingles: PackedSets,
    buckets: PackedSets,
    config: SimilarityConfig,
) -> np.ndarray:
    """Merge the clusters of similar sets that share an LSH bucket and return the new labels.

    Merged clusters take their minimum label. A pair is compared only if its labels differ and
    it could meet the threshold. Shingles unique to one set in the batch cannot be in any
    intersection, which gives an upper bound that prunes most dissimilar pairs.
    """
    labels, sizes = labels.copy(), shingles.sizes
    is_shared = np.bincount(shingles.values)[shingles.values] > 1
    shared_counts = np.bincount(shingles.owners[is_shared], minlength=len(sizes))
    for i in np.flatnonzero(shared_counts):
        can_match = config.reached(
            np.minimum(shared_counts, shared_counts[i]), sizes + sizes[i]
        )
        candidates = i + np.flatnonzero((can_match & (labels != labels[i]))[i:])
        if len(candidates):
            candidates = candidates[buckets.overlaps(i, candidates) > 0]
        if len(candidates):
            matches = config.reached(
                shingles.overlaps(i, candidates), sizes[candidates] + sizes[i]
            )
            labels_to_merge = labels[np.append(candidates[matches], i)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _shingle_words(words: Words, width: int) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the shingle count per text and an iterator of word IDs for each shingle position.

    A non-empty text shorter than ``width`` words yields one shingle, padded with an
    out-of-vocabulary ID.
    """
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(start_offsets(words.counts), counts)
    text_lengths = np.repeat(words.counts, counts)
    pad_id = len(words.vocabulary)
    return counts, (
        np.where(
            position < text_lengths,
            words.ids.take(starts + position, mode="clip"),
            pad_id,
        )
        for position in range(width)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
