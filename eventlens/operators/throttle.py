"""Throttle events to at most one per key per cooldown period.

Whether an event is emitted depends on the last emitted event, so throttling is sequential per key.
To parallelise it, events are partitioned into time blocks. A block has only a few possible entry
states, so each block independently computes a transition table from entry state to exit state.
Applying these compact summaries in order gives the actual entry state of every block.

Blocks are summarised in the same way into larger intervals called eras. A continuously active key
collects one summary per era: with a one-minute cooldown, nine per year, of at most 1 KB each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.numbers import floor_to

_PAUSES_PER_BLOCK = 60
_BLOCKS_PER_ERA = 1024
_NEVER_PAUSED = -(2**62)


def throttle(events: DataFrame, keys: Sequence[str], cooldown_s: int) -> DataFrame:
    """Emit each key's first event, then each event at least ``cooldown_s`` after the last emitted.

    Args:
        events: Columns ``*keys, epoch_s, seq, events``, where ``events`` is the row's event count.

    Returns:
        The same columns for each emitted event. ``events`` counts that event plus those suppressed
        during its cooldown, so an output row can be passed back in to resume an active cooldown.
    """
    if cooldown_s < 1:
        raise ValueError(f"The pause must be positive, got {cooldown_s}.")
    per_second = events.groupBy(*keys, "epoch_s").agg(
        F.min("seq").alias("seq"), F.sum("events").alias("events")
    )
    # A block holds at most one entry per second, however many events its key has.
    block = floor_to(F.col("epoch_s"), _PAUSES_PER_BLOCK * cooldown_s).alias("block")
    blocks = per_second.groupBy(*keys, block).agg(
        F.sort_array(F.collect_list(F.struct("epoch_s", "seq", "events"))).alias(
            "seconds"
        )
    )
    blocks_with_state = blocks.join(
        _compute_block_entry_states(blocks, keys, cooldown_s), [*keys, "block"]
    )

    def emit_if_allowed(acc: Column, time_s: Column) -> Column:
        is_allowed = time_s >= F.element_at(acc, -1) + cooldown_s
        return F.when(is_allowed, F.array_append(acc, time_s)).otherwise(acc)

    emitted_before_block = F.array(F.col("free_from") - cooldown_s).cast(
        "array<bigint>"
    )
    emitted_times = F.aggregate(
        "seconds.epoch_s", emitted_before_block, emit_if_allowed
    )
    last_emitted_s = F.array_max(
        F.filter("sent", lambda emitted_s: emitted_s <= F.col("epoch_s"))
    )
    return (
        blocks_with_state.select(*keys, "seconds", emitted_times.alias("sent"))
        .select(*keys, "sent", F.inline("seconds"))
        .groupBy(*keys, last_emitted_s.alias("sent_s"))
        .agg(F.min_by("seq", "epoch_s").alias("seq"), F.sum("events").alias("events"))
        .withColumnRenamed("sent_s", "epoch_s")
    )


def _compute_block_entry_states(
    blocks: DataFrame, keys: Sequence[str], cooldown_s: int
) -> DataFrame:
    """Compute each block's ``free_from``: the end of the cooldown inherited from earlier blocks."""

    def restart_cooldown_if_expired(free: Column, time_s: Column) -> Column:
        return F.when(time_s >= free, time_s + cooldown_s).otherwise(free)

    era_s = _BLOCKS_PER_ERA * _PAUSES_PER_BLOCK * cooldown_s
    times = F.col("seconds.epoch_s")
    transitions = _build_transitions(
        times, F.col("block") + cooldown_s, times, restart_cooldown_if_expired
    )
    blocks = blocks.withColumns(
        {"routes": transitions, "era": floor_to(F.col("block"), era_s)}
    )
    eras = blocks.groupBy(*keys, "era").agg(_collect_summaries("block"))

    candidate_times = F.flatten("summaries.routes")["first_s"]
    transitions = _build_transitions(
        candidate_times,
        F.col("era") + cooldown_s,
        F.col("summaries"),
        _apply_transition,
    )
    # A cooldown cannot span an empty era, so only consecutive eras need to be grouped together.
    row_num = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("era")).cast("bigint")
    )
    entry_states = (
        eras.select(*keys, "era", transitions.alias("routes"))
        .withColumn("stretch", F.col("era") - row_num * era_s)
        .groupBy(*keys, "stretch")
        .agg(_collect_summaries("era"))
        .select(*keys, _explode_entry_states("era", F.lit(_NEVER_PAUSED)))
    )
    return eras.join(entry_states, [*keys, "era"]).select(
        *keys, _explode_entry_states("block", F.col("free_from"))
    )


def _build_transitions(
    candidate_times: Column,
    cutoff_s: Column,
    items: Column,
    update_state: Callable[[Column, Column], Column],
) -> Column:
    """Map each possible first emission time to the cooldown end after processing ``items``.

    An inherited cooldown ends before ``cutoff_s``, so of the ``candidate_times`` at or after the
    cutoff, only the earliest can be emitted first.
    """

    def build_transition(first_s: Column) -> Column:
        return F.struct(
            first_s.alias("first_s"),
            F.aggregate(items, first_s, update_state).alias("end_s"),
        )

    num_before_cutoff = F.size(
        F.filter(candidate_times, lambda first_s: first_s < cutoff_s)
    )
    return F.transform(
        F.slice(candidate_times, 1, num_before_cutoff + 1), build_transition
    )


def _collect_summaries(start_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(start_col, "routes"))).alias(
        "summaries"
    )


def _apply_transition(free: Column, summary: Column) -> Column:
    """Return the cooldown end after a block or era, given the cooldown end ``free`` on entry."""
    transition = F.get(F.filter(summary["routes"], lambda x: x["first_s"] >= free), 0)
    return F.coalesce(transition["end_s"], free)


def _explode_entry_states(start_col: str, initial_state: Column) -> Column:
    """Explode ``summaries`` into one row per block or era, with its cooldown end on entry."""

    def append_next_state(acc: Column, summary: Column) -> Column:
        return F.array_append(acc, _apply_transition(F.element_at(acc, -1), summary))

    all_but_last = F.slice("summaries", 1, F.size("summaries") - 1)
    entry_states = F.aggregate(
        all_but_last, F.array(initial_state).cast("array<bigint>"), append_next_state
    )
    starts = F.col("summaries")[start_col].alias(start_col)
    return F.inline(F.arrays_zip(starts, entry_states.alias("free_from")))
