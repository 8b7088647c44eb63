"""Plan sequence packing from the histogram of chunk lengths alone.

The patterns of up to three lengths that fill a sequence exactly are enumerated, and their repeat
counts are fitted to the histogram by non-negative least squares (Krell et al., "Efficient sequence
packing without cross-contamination", 2021). Best-fit decreasing packs the remainder after rounding.

The cost depends on the capacity, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

_SWEEPS = 120
_NEW_PATTERNS_PER_SWEEP = 512


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps chunk length to count per sequence."""

    pieces: dict[int, int]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that hold exactly ``histogram[n]`` chunks of each length n up to capacity."""
    remaining = histogram.astype(np.int64)
    candidates = enumerate_full_patterns(remaining)
    fitted_repeats = fit_repeats(candidates, remaining)
    plan = []
    for index in np.argsort(-fitted_repeats, kind="stable")[
        : np.count_nonzero(fitted_repeats >= 0.5)
    ]:
        chunk_counts = Counter(
            length for length in candidates[index].tolist() if length
        )
        # The least squares fit may use more chunks of a length than are available.
        repeat_limits = (
            int(remaining[length]) // count for length, count in chunk_counts.items()
        )
        if repeats := min(round(fitted_repeats[index]), *repeat_limits):
            plan.append(PackingPattern(dict(chunk_counts), repeats))
            for length, count in chunk_counts.items():
                remaining[length] -= repeats * count
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return ascending triples of available lengths that sum to the capacity. 0 means no chunk."""
    capacity = len(histogram) - 1
    is_available = np.concatenate([[True], histogram[1:] > 0])
    triples = []
    for short in np.flatnonzero(is_available[: capacity // 3 + 1]):
        middle = np.arange(short, (capacity - short) // 2 + 1)
        candidates = np.column_stack(
            [np.full_like(middle, short), middle, capacity - short - middle]
        )
        triples.append(candidates[is_available[candidates].all(axis=1)])
    return np.concatenate(triples)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses coordinate descent over the active patterns and the highest-scoring candidates. Unlike full
    gradient descent, this keeps the solution sparse, so little is lost in rounding.
    """
    columns = np.ascontiguousarray(patterns.T)
    is_chunk = patterns[:, :, None] > 0
    norms = ((patterns[:, :, None] == patterns[:, None, :]) & is_chunk).sum(axis=(1, 2))
    repeats = np.zeros(len(patterns))
    residual = [0.0, *histogram[1:].tolist()]
    num_candidates = min(_NEW_PATTERNS_PER_SWEEP, len(patterns))
    for _ in range(_SWEEPS if num_candidates else 0):
        scores = np.array(residual)[columns].sum(axis=0) / np.sqrt(norms)
        candidates = np.argpartition(-scores, num_candidates - 1)[:num_candidates]
        working_set = np.union1d(np.flatnonzero(repeats), candidates)
        counts = repeats[working_set].tolist()
        lengths = patterns[working_set].tolist()
        for i, ((short, middle, long), norm) in enumerate(
            zip(lengths, norms[working_set].tolist())
        ):
            step = max(
                (residual[short] + residual[middle] + residual[long]) / norm, -counts[i]
            )
            counts[i] += step
            residual[short] -= step
            residual[middle] -= step
            residual[long] -= step
            residual[0] = 0.0
        repeats[working_set] = counts
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack chunks in bulk, longest first, into the fullest sequence with enough free space."""
    capacity = len(histogram) - 1
    by_free_space: list[list[PackingPattern]] = [[] for _ in range(capacity)]
    by_free_space.append([PackingPattern({}, int(histogram[1:].sum()))])
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            chunk_counts, available = by_free_space[free_space].pop()
            count = min(free_space // length, remaining)
            repeats = min(available, remaining // count)
            by_free_space[free_space - count * length].append(
                PackingPattern(chunk_counts | {length: count}, repeats)
            )
            if repeats < available:
                by_free_space[free_space].append(
                    PackingPattern(chunk_counts, available - repeats)
                )
            remaining -= repeats * count
    return [pattern for patterns in by_free_space[:capacity] for pattern in patterns]


class SlotAllocator:
    """Assigns the slots of a packing plan to chunks by their rank within each length."""

    def __init__(self, plan: list[PackingPattern]):
        runs, sequence = [], 0
        for chunk_counts, repeats in plan:
            offset = 0
            for length, count in chunk_counts.items():
                runs.append((length, sequence, offset, count, repeats * count))
                offset += length * count
            sequence += repeats
        table = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
        self._lengths, self._sequences, self._offsets, self._times, sizes = table
        self._firsts = np.cumsum(sizes) - sizes

    def find(
        self, length: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence id and offset, given its zero-based rank within its length."""
        slot = self._firsts[np.searchsorted(self._lengths, length)] + rank
        run = np.searchsorted(self._firsts, slot, side="right") - 1
        sequence, position = np.divmod(slot - self._firsts[run], self._times[run])
        return self._sequences[run] + sequence, self._offsets[run] + position * length
