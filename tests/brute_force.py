"""Brute-force reference implementations used to verify the Spark jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence

import numpy as np

from eventlens.operators.windows import Sliding


def window_ends(time_s: int, window: Sliding) -> list[int]:
    """Return the end times of all windows that contain ``time_s``."""
    starts = range(time_s - window.size_s + 1, time_s + 1)
    return [
        start_s + window.size_s for start_s in starts if start_s % window.slide_s == 0
    ]


def group_by_key(events: Iterable[tuple]) -> dict[Hashable, list[tuple]]:
    """Group ``(seq, key, event_type, time)`` rows by key as sorted ``(time, seq, event_type)``."""
    events_by_key = defaultdict(list)
    for seq, key, event_type, time_s in sorted(
        events, key=lambda event: (event[3], event[0])
    ):
        events_by_key[key].append((time_s, seq, event_type))
    return events_by_key


def bursts(events: Sequence[tuple], within_s: int) -> Iterator[tuple]:
    """Simulate each second, yielding ``(check_time, first_fail, last_fail, count)`` per burst."""
    failure_times, timers = [], set()
    for now_s in range(events[0][0], events[-1][0] + within_s + 1):
        for event_type in (
            event_type for time_s, _, event_type in events if time_s == now_s
        ):
            failure_times = [*failure_times, now_s] if event_type == "fail" else []
            timers |= {now_s + within_s} if event_type == "fail" else set()
        if now_s in timers:
            if len(failure_times) >= 2:
                yield now_s, min(failure_times), max(failure_times), len(failure_times)
            failure_times = []


def attempts(
    events: Sequence[tuple], steps: str, within_s: int, strict: bool
) -> Iterator[tuple]:
    """Yield each pattern match attempt's status, then each step's ``seq`` (None if unmatched)."""
    for i, (start_s, start_seq, event_type) in enumerate(events):
        if event_type != steps[0]:
            continue
        status, matched_seqs = "timeout", [start_seq]
        for time_s, seq, event_type in events[i + 1 :]:
            if time_s >= start_s + within_s or status != "timeout":
                break
            if event_type == steps[len(matched_seqs)]:
                matched_seqs.append(seq)
                status = "matched" if len(matched_seqs) == len(steps) else status
            elif strict:
                status = "discarded"
        yield status, *matched_seqs, *[None] * (len(steps) - len(matched_seqs))


def throttled(events: Sequence[tuple], cooldown_s: int) -> list[list[int]]:
    """Return ``[time, seq, event_count]`` for each event emitted after throttling."""
    emitted = []
    for time_s, seq, _ in events:
        if not emitted or time_s >= emitted[-1][0] + cooldown_s:
            emitted.append([time_s, seq, 0])
        emitted[-1][2] += 1
    return emitted


def components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    groups: set[frozenset] = set()
    for edge in edges:
        overlapping = {group for group in groups if not group.isdisjoint(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def stationary_distribution(
    nodes: Sequence, weights: Mapping[tuple, int], damping: float = 0.85
) -> dict:
    """Compute the random walk's stationary distribution by solving the linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    probabilities = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, teleport
    )
    return dict(zip(nodes, probabilities.tolist()))


def area_under_roc(predictions: Iterable[tuple[float, bool]]) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores, labels = map(np.array, zip(*predictions))
    return float(np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def is_quantile(
    estimate: int, values: Sequence[int], quantile: float, error: float
) -> bool:
    """Check that ``estimate`` is in ``values`` and its rank is within ``error`` of ``quantile``."""
    num_below = sum(x < estimate for x in values)
    num_at_most = sum(x <= estimate for x in values)
    lower = (quantile - error) * len(values) - 1
    upper = (quantile + error) * len(values) + 1
    return num_below < num_at_most and num_below <= upper and num_at_most >= lower
