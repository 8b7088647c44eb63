"""Example-based tests and randomized brute-force checks of failure rules, sequences and throttling."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.failures import consecutive_failures, failure_bursts
from eventlens.operators.sequences import SequencePattern, match_sequence
from eventlens.operators.throttle import throttle
from eventlens.sources import from_rows
from tests import brute_force
from tests.support import assert_same_rows, numbered

SCHEMA = "seq BIGINT, key STRING, kind STRING, epoch_s BIGINT"

# Each example triggers several Spark jobs, so use a few examples with many events each.
few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def random_events(kinds, span_s):
    """Return a strategy for ``key, kind, epoch_s`` rows, with about half of them on one key."""

    def generate_rows(rng):
        choice = rng.choice
        times = range(-span_s, span_s + 1)
        return [(choice("aaaabcde"), choice(kinds), choice(times)) for _ in range(400)]

    return st.randoms(use_true_random=True).map(generate_rows)


def make_scenario_events(spark, scenarios):
    """Build events from scenarios such as ``"fail 0, success 1"``, keyed by the scenario string."""
    events = (
        (scenario, *event.split())
        for scenario in scenarios
        for event in scenario.split(", ")
    )
    return from_rows(
        spark, [(key, kind, int(time_s)) for key, kind, time_s in events], SCHEMA
    )


def flatten_expected_rows(expected):
    return [(key, *row) for key, rows in expected.items() for row in rows]


def test_burst_examples(spark):
    expected = {
        "fail 0, fail 1, fail 2": [(0, 2, 3)],
        "fail 0, fail 2": [(0, 2, 2)],
        "fail 0, fail 0": [(0, 0, 2)],
        "fail 0, success 1, fail 1": [],
        "fail 0, fail 1, fail 3, fail 4": [(0, 1, 2)],
        "fail 0, fail 1, success 2": [],
        "fail 0, fail 1, success 3": [(0, 1, 2)],
        "fail 0": [],
    }
    bursts = failure_bursts(
        make_scenario_events(spark, expected), ["key"], F.col("kind") == "fail", 2
    )
    assert_same_rows(bursts.drop("checked_s"), flatten_expected_rows(expected))


def test_consecutive_failure_examples(spark):
    expected = {
        "fail 0, fail 1, fail 2": [(0, 1), (1, 2)],
        "fail 0, fail 2": [],
        "fail 0, fail 0": [(0, 0)],
        "fail 0, success 1, fail 1": [],
        "fail 0, fail 1, success 2": [(0, 1)],
        "fail 9, fail 0": [(9, 0)],
    }
    events = make_scenario_events(spark, expected)
    is_failure = F.col("kind") == "fail"
    actual = consecutive_failures(events, ["key"], is_failure, 2, order=["seq"])
    assert_same_rows(
        actual.select("key", "previous_s", "epoch_s"), flatten_expected_rows(expected)
    )


@pytest.mark.parametrize("strict", [True, False], ids=["strict", "relaxed"])
def test_payment_examples(spark, strict):
    strict_and_relaxed_outcomes = {
        "create 0, pay 899": ("matched", "matched"),
        "create 0, pay 900": ("timeout", "timeout"),
        "create 0": ("timeout", "timeout"),
        "create 0, other 2, pay 7": ("discarded", "matched"),
        "create 0, other 5": ("discarded", "timeout"),
        "create 0, other 900": ("timeout", "timeout"),
        "pay 0": ("", ""),
        "pay 0, create 0": ("timeout", "timeout"),
        "create 0, create 5, pay 10": ("discarded matched", "matched matched"),
    }
    pattern = SequencePattern(
        ["key"],
        {kind: F.col("kind") == kind for kind in ("create", "pay")},
        900,
        strict,
    )
    attempts = match_sequence(
        make_scenario_events(spark, strict_and_relaxed_outcomes), pattern
    )
    expected = [
        (scenario, status)
        for scenario, outcomes in strict_and_relaxed_outcomes.items()
        for status in outcomes[0 if strict else 1].split()
    ]
    assert_same_rows(attempts.select("key", "status"), expected)


@pytest.mark.parametrize("within_s", [2, 5])
@few_examples
@given(rows=random_events(["fail"] * 4 + ["success", None], 90))
def test_bursts_match_brute_force(spark, split_keys, within_s, rows):
    events = from_rows(spark, rows, SCHEMA)
    is_failure = F.col("kind") == "fail"
    actual = failure_bursts(events, ["key"], is_failure, within_s)
    histories = brute_force.group_by_key(numbered(rows))
    expected = {
        key: brute_force.bursts(history, within_s) for key, history in histories.items()
    }
    assert_same_rows(actual, flatten_expected_rows(expected))


@pytest.mark.parametrize("strict", [True, False], ids=["strict", "relaxed"])
@pytest.mark.parametrize("steps", ["xx", "xyxz"])
@few_examples
@given(rows=random_events([*"xxxyyz", None], 100))
def test_sequences_match_brute_force(spark, split_keys, steps, strict, rows):
    conditions = {f"step_{i}": F.col("kind") == kind for i, kind in enumerate(steps)}
    actual = match_sequence(
        from_rows(spark, rows, SCHEMA), SequencePattern(["key"], conditions, 9, strict)
    )
    histories = brute_force.group_by_key(numbered(rows))
    expected = {
        key: brute_force.attempts(history, steps, 9, strict)
        for key, history in histories.items()
    }
    step_seq_cols = (F.col(step)["seq"].alias(step) for step in conditions)
    assert_same_rows(
        actual.select("key", "status", *step_seq_cols), flatten_expected_rows(expected)
    )


@pytest.mark.parametrize("pause_s", [1, 3, 60])
@few_examples
@given(rows=random_events(["alert"], 400))
def test_throttling_matches_brute_force(spark, pause_s, rows):
    events = from_rows(spark, rows, SCHEMA).withColumn("events", F.lit(1))
    histories = brute_force.group_by_key(numbered(rows))
    expected = {
        key: brute_force.throttled(history, pause_s)
        for key, history in histories.items()
    }
    assert_same_rows(
        throttle(events, ["key"], pause_s), flatten_expected_rows(expected)
    )


@pytest.mark.parametrize("blocks_per_era", [1, 3, 1024])
def test_throttle_cooldown_spans_era_boundaries(spark, monkeypatch, blocks_per_era):
    monkeypatch.setattr("eventlens.operators.throttle._BLOCKS_PER_ERA", blocks_per_era)
    # An era (a group of time blocks) starts at second 0. Key "a" has an event every second,
    # so a single boundary error would shift all of its later output.
    rng = Random(4)
    event_rates = {"a": 1.0, "b": 0.6, "c": 0.1, "d": 0.004}
    rows = [
        (key, "fail", time_s)
        for key, rate in event_rates.items()
        for time_s in range(-3_002, 3_000)
        if rng.random() < rate
    ]
    rows += [("e", "fail", time_s) for time_s in (-1, 0, 5, 1_259, 1_260, 1_266)]
    events = from_rows(spark, rows, SCHEMA).withColumn("events", F.lit(1))
    histories = brute_force.group_by_key(numbered(rows))
    expected = {
        key: brute_force.throttled(history, 7) for key, history in histories.items()
    }
    assert_same_rows(throttle(events, ["key"], 7), flatten_expected_rows(expected))


def test_pattern_requires_two_steps_and_positive_timeout(spark):
    with pytest.raises(ValueError, match="two steps"):
        SequencePattern(["key"], {"only": F.lit(True)}, 2)
    with pytest.raises(ValueError, match="positive"):
        SequencePattern(["key"], {"first": F.lit(True), "second": F.lit(True)}, 0)
