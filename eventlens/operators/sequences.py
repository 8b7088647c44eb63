"""Pattern matching for per-key event sequences that must complete before a deadline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.nulls import all_not_null
from eventlens.operators.histories import Histories, running_min

MATCHED = "matched"
TIMEOUT = "timeout"
DISCARDED = "discarded"


@dataclass(frozen=True)
class SequencePattern:
    """An ordered sequence of steps that a key's events must match.

    Attributes:
        keys: The columns to partition events by.
        steps: At least two step names, each mapped to the condition its event must satisfy.
        within: Every step must occur strictly less than this after the first, in units of ``time``.
        strict: Whether steps must match consecutive events (strict contiguity). If false,
            non-matching events are skipped.
        time: An integer column with the event time.
        units_per_second: The resolution of ``time``.
        ties: The tie-breaker columns that order a key's events with equal times.
        has_copies: Whether the input may contain exact duplicate rows, which count as one event.
    """

    keys: Sequence[str]
    steps: Mapping[str, Column]
    within: int
    strict: bool = True
    time: str = "epoch_s"
    units_per_second: int = 1
    ties: Sequence[str] = ("seq",)
    has_copies: bool = False

    def __post_init__(self) -> None:
        if len(self.steps) < 2:
            raise ValueError("A pattern needs at least two steps.")
        if self.within <= 0:
            raise ValueError(f"The deadline must be positive, got {self.within}.")

    @property
    def order(self) -> list[str]:
        """The sort columns for a key's events."""
        return [self.time, *self.ties]

    def relevant(self, events: DataFrame) -> DataFrame:
        """Keep only the events that can affect a match."""
        events = events.filter(all_not_null(*self.keys, self.time))
        return (
            events if self.strict else events.filter(reduce(or_, self.steps.values()))
        )


def match_sequence(
    events: DataFrame, pattern: SequencePattern, *, with_next: bool = False
) -> DataFrame:
    """Attempt a match from every event that satisfies the first step.

    Attempts may overlap and share events.

    Returns:
        One row per attempt, with the keys and

        * one struct per step, holding its event, or null if the step was not matched;
        * ``status``: ``matched``, ``timeout`` if the deadline passed first, or ``discarded`` if an
          event violated a strict pattern before the deadline;
        * ``steps_matched``;
        * ``decided_at``, the latest event time that can affect the outcome;
        * ``next_event``, if ``with_next`` is set: the event that violated the pattern or missed the
          deadline.
    """
    fields = [name for name in events.columns if name not in pattern.keys]
    events = pattern.relevant(events.distinct() if pattern.has_copies else events)
    histories = Histories.of(events, pattern.keys, pattern.order)
    find_candidates = (
        _strict_contiguity_candidates
        if pattern.strict
        else _relaxed_contiguity_candidates
    )
    df, candidates = find_candidates(histories, pattern, fields)
    start = _Candidate(
        {name: F.col(name) for name in fields}, next(iter(pattern.steps.values()))
    )
    outcomes = _resolve_outcomes(df.filter(start.fits), pattern, [start, *candidates])
    return outcomes if with_next else outcomes.drop("next_event")


@dataclass(frozen=True)
class _Candidate:
    """The candidate event for a pattern step. Its time is null if no such event exists."""

    fields: Mapping[str, Column]
    fits: Column

    @cached_property
    def event(self) -> Column:
        return F.struct(*(value.alias(name) for name, value in self.fields.items()))


def _strict_contiguity_candidates(
    histories: Histories, pattern: SequencePattern, fields: Sequence[str]
) -> tuple[DataFrame, list[_Candidate]]:
    """Use the immediately following rows as candidates for the steps after the first."""
    lead_columns, candidates = [], []
    for step, condition in list(enumerate(pattern.steps.values()))[1:]:
        aliases = {name: f"_next_{step}_{name}" for name in fields}
        lead_columns.append(
            {aliases[field]: F.col(field) for field in fields}
            | {f"_fits_{step}": condition}
        )
        candidate_fields = {name: F.col(alias) for name, alias in aliases.items()}
        candidates.append(_Candidate(candidate_fields, F.col(f"_fits_{step}")))
    return histories.with_next(*lead_columns).rows, candidates


def _relaxed_contiguity_candidates(
    histories: Histories, pattern: SequencePattern, fields: Sequence[str]
) -> tuple[DataFrame, list[_Candidate]]:
    """For each step, find the first matching event after the previous step's candidate.

    Steps are processed in reverse, so each row's nearest candidate already contains the candidates
    for the remaining steps as a nested struct.
    """
    event_fields = [
        *pattern.order,
        *(name for name in fields if name not in pattern.order),
    ]
    later_steps = list(enumerate(pattern.steps.values()))[1:]
    nested_candidates: list[Column] = []
    for step, condition in reversed(later_steps):
        next_match = running_min(
            F.when(condition, F.struct(*event_fields, *nested_candidates))
        )
        histories = histories.with_later(**{f"_next_{step}": next_match})
        nested_candidates = [F.col(f"_next_{step}").alias("_rest")]
    candidates, step_struct = [], F.col("_next_1")
    for _ in later_steps:
        candidates.append(
            _Candidate({name: step_struct[name] for name in fields}, F.lit(True))
        )
        step_struct = step_struct["_rest"]
    return histories.rows, candidates


def _resolve_outcomes(
    attempts: DataFrame, pattern: SequencePattern, candidates: Sequence[_Candidate]
) -> DataFrame:
    """Determine each attempt's status and its first failed step, if any."""
    steps_matched = F.col("steps_matched")
    last_time = F.col("_last_time")
    times = [candidate.fields[pattern.time] for candidate in candidates]
    deadline = times[0] + pattern.within
    later_steps = range(1, len(candidates))
    is_matched = {
        step: candidates[step].fits & (times[step] < deadline) for step in later_steps
    }
    failed_steps = (
        F.when(~is_matched[step].eqNullSafe(True), step) for step in later_steps
    )
    status = (
        F.when(steps_matched == len(candidates), MATCHED)
        .when(last_time < deadline, DISCARDED)
        .otherwise(TIMEOUT)
    )
    step_columns = (
        F.when(steps_matched > step, candidates[step].event).alias(name)
        for step, name in enumerate(pattern.steps)
    )
    unmatched_event = F.coalesce(
        *(F.when(steps_matched == step, candidates[step].event) for step in later_steps)
    )
    return (
        attempts.withColumn(
            "steps_matched", F.coalesce(*failed_steps, F.lit(len(candidates)))
        )
        .withColumn("_last_time", F.get(F.array(*times, times[-1]), steps_matched))
        .select(
            *pattern.keys,
            *step_columns,
            status.alias("status"),
            steps_matched,
            F.least(last_time, deadline - 1).alias("decided_at"),
            F.when(last_time.isNotNull(), unmatched_event).alias("next_event"),
        )
    )
