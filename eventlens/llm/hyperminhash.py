"""HyperMinHash sketches of sets of hashes (Yu and Weber, 2020).

Each set is partitioned into 256 buckets. A bucket stores its minimum hash as a one-byte float: four
bits for the leading zero count and four for the mantissa. This takes a quarter of the space of a
32-bit MinHash, at the cost of occasional register collisions, which the estimator corrects for.
"""

from __future__ import annotations

import numpy as np

from eventlens.llm.ragged import offsets_to_segment_ids, run_starts

BUCKETS = 256
SKETCH_BYTES = BUCKETS + BUCKETS // 8

_BUCKET_BITS = 8
_MANTISSA_BITS = 4
_MAX_ZEROS = 14
_EMPTY = 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one sketch row of ``SKETCH_BYTES`` bytes for each set of ascending 64-bit hashes.

    Each row holds the registers, densified for LSH banding, followed by a bitmap of the buckets
    that were occupied before densification.
    """
    register_ids = offsets_to_segment_ids(offsets) * BUCKETS + (
        hashes >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    min_indices = run_starts(register_ids)
    fractions = (hashes[min_indices] << _BUCKET_BITS >> 11) / 2.0**53
    leading_zeros = -np.frexp(np.maximum(fractions, 2.0 ** -(_MAX_ZEROS + 1)))[1]
    # At the maximum zero count there is no implicit leading one, so no bit is skipped.
    mantissas = np.ldexp(
        fractions, np.minimum(leading_zeros + 1, _MAX_ZEROS) + _MANTISSA_BITS
    )
    mantissas = mantissas.astype(int) % 2**_MANTISSA_BITS
    registers = np.zeros((len(offsets) - 1) * BUCKETS, np.uint8)
    registers[register_ids[min_indices]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissas
    registers = registers.reshape(-1, BUCKETS)
    return np.hstack([_filled(registers), np.packbits(registers != _EMPTY, axis=1)])


class JaccardEstimator:
    """Estimates the Jaccard similarity between sets from their sketches and cardinalities."""

    def __init__(self, sketches: np.ndarray, cardinalities: np.ndarray):
        self._registers = sketches[:, :BUCKETS] * np.unpackbits(
            sketches[:, BUCKETS:], axis=1
        )
        self._is_own = np.ascontiguousarray(sketches[:, BUCKETS:]).view(np.uint64)
        unique_cardinalities, self._size_of = np.unique(
            cardinalities, return_inverse=True
        )
        self._chances = _register_probabilities(unique_cardinalities).astype(np.float32)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the fraction of matching registers per pair, corrected for expected collisions."""
        num_occupied = np.bitwise_count(self._is_own[left] | self._is_own[right]).sum(
            axis=1, dtype=int
        )
        mismatches = np.count_nonzero(
            self._registers[left] != self._registers[right], axis=1
        )
        probabilities = (
            self._chances[self._size_of[left]],
            self._chances[self._size_of[right]],
        )
        expected_collisions = BUCKETS * np.einsum("ij,ij->i", *probabilities)
        return (num_occupied - mismatches - expected_collisions) / (
            num_occupied - expected_collisions
        )


def _filled(registers: np.ndarray) -> np.ndarray:
    """Densify by filling each empty bucket from the first occupied one in its fixed probe sequence.

    Two sets then match in a filled bucket as often as in an occupied one (Shrivastava, 2017).
    """
    pair_ids = np.arange(BUCKETS**2, dtype=np.uint64).reshape(BUCKETS, BUCKETS)
    densified = registers.copy()
    row, bucket = np.nonzero(
        (registers == _EMPTY) & registers.any(axis=1, keepdims=True)
    )
    for probes in np.argsort(mix64(pair_ids + 1), axis=0):
        source_bucket = probes[bucket]
        register = registers[row, source_bucket]
        found = register != _EMPTY
        hash_input = bucket[found] << 16 | source_bucket[found] << 8 | register[found]
        densified[row[found], bucket[found]] = mix64(hash_input.astype(np.uint64))
        row, bucket = row[~found], bucket[~found]
    return densified


def _register_probabilities(cardinalities: np.ndarray) -> np.ndarray:
    """Return the probability that a bucket's minimum maps to each register value, by set size."""
    mantissas = np.arange(2**_MANTISSA_BITS) / 2**_MANTISSA_BITS
    binades = [
        2.0**-leading_zeros * (1 + mantissas)
        for leading_zeros in range(_MAX_ZEROS, 0, -1)
    ]
    bounds = np.concatenate([2.0**-_MAX_ZEROS * mantissas, *binades, [1.0]])
    return -np.diff(
        np.exp(np.outer(cardinalities, np.log1p(-bounds / BUCKETS))), axis=1
    )
