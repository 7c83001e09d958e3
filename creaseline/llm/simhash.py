"""SimHash fingerprints of windows, and a multi-index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from creaseline.llm.words import (
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
)

BITS = 64

_MAX_PAIRS_PER_BATCH = 1 << 20


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash (Charikar, 2002), setting each bit by a weighted majority of the feature hashes.

    Votes are differences of prefix sums, so the cost per window is independent of its length.
    """
    coverage_deltas = np.bincount(starts, minlength=len(hashes) + 1) - np.bincount(
        stops, minlength=len(hashes) + 1
    )
    is_covered = coverage_deltas.cumsum()[:-1] > 0
    compacted_indices = lengths_to_offsets(is_covered)
    hashes = hashes[is_covered].view(np.int64)
    weights = weights[is_covered]
    starts = compacted_indices[starts]
    stops = compacted_indices[stops]
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(BITS):
        cumulative_votes = lengths_to_offsets(((hashes >> bit & 1) * 2 - 1) * weights)
        fingerprints |= (cumulative_votes[stops] > cumulative_votes[starts]).astype(
            np.uint64
        ) << bit
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over fingerprints that each belong to a group.

    The bits are split into blocks. Two fingerprints within ``radius`` differ by at most ``radius // blocks`` bits
    in at least one block, so indexing every such variant of each block guarantees no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        n_blocks = max(radius // 3 + 1, 4)
        self._flips = radius // n_blocks
        self._blocks = list(
            pairwise(BITS * block // n_blocks for block in range(n_blocks + 1))
        )
        self._tables = []
        for low, high in self._blocks:
            bits = [1 << bit for bit in range(high - low)]
            flip_masks = np.array(
                [
                    sum(flipped)
                    for count in range(self._flips + 1)
                    for flipped in combinations(bits, count)
                ]
            )
            keys = (
                self._keys(fingerprints, groups, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def neighbours(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-group (query, entry) index pair within the radius exactly once, in bounded batches."""
        for block, (keys, entries) in enumerate(self._tables):
            query_keys = self._keys(fingerprints, groups, *self._blocks[block])
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            for batch in slice_by_size(counts, _MAX_PAIRS_PER_BATCH):
                query = batch.start + parent_indices(counts[batch])
                entry = entries[concat_ranges(starts[batch], counts[batch])]
                differing_bits = fingerprints[query] ^ self._prints[entry]
                is_match = np.bitwise_count(differing_bits) <= self._radius
                for low, high in self._blocks[:block]:
                    is_match &= (
                        np.bitwise_count(_extract_bits(differing_bits, low, high))
                        > self._flips
                    )
                yield query[is_match], entry[is_match]

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, groups: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        return groups.astype(np.int64) << (high - low) | _extract_bits(
            fingerprints, low, high
        )


def _extract_bits(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
    return (fingerprints >> low & (1 << high - low) - 1).view(np.int64)
