"""Stateful streaming operators that keep non-expiring state in Spark's state store.

A micro-batch accesses only the state of its own keys, so its cost does not grow with the history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.functions.numbers import floor_to
from eventlens.operators.offsets import PARTITION_KEY

_OFFSETS_PER_PAGE = 4096


def previous_rows(events: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For each key in a micro-batch, return its latest row by ``order`` from earlier batches.

    A batch DataFrame has no earlier batches, so its result is empty. No column may be null.
    """
    if not events.isStreaming:
        return events.limit(0)
    keys, state_schema = list(keys), events.drop(*keys).schema

    def keep_latest_per_key(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep each key's latest row per chunk to reduce shuffle volume for skewed keys."""
        return (
            chunk.sort_values(order).drop_duplicates(keys, keep="last")
            for chunk in chunks
        )

    def emit_previous_and_update(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ):
        pdf = pd.concat(chunks)
        if state.exists:
            yield (
                previous := pdf[:1].assign(**dict(zip(state_schema.names, state.get)))
            )
            pdf = pd.concat([pdf, previous])
        latest_index = pdf[order].argmax()
        state.update(
            tuple(pdf[name].tolist()[latest_index] for name in state_schema.names)
        )

    grouped = events.mapInPandas(keep_latest_per_key, events.schema).groupBy(*keys)
    no_timeout = GroupStateTimeout.NoTimeout
    return grouped.applyInPandasWithState(
        emit_previous_and_update, events.schema, state_schema, "update", no_timeout
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate topic records in a batch or streaming DataFrame.

    Streams track seen offsets in a paged bitmap, so even one partition is distributed across tasks.
    """
    if not records.isStreaming:
        return records.distinct()

    def drop_seen_offsets(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ):
        bitmap = state.get[0] if state.exists else bytes(_OFFSETS_PER_PAGE // 8)
        is_seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        for chunk in chunks:
            chunk = chunk.drop_duplicates("record_offset")
            bit_indices = (chunk["record_offset"] - chunk["page"]).to_numpy()
            yield chunk[~is_seen[bit_indices]].drop(columns="page")
            is_seen[bit_indices] = True
        state.update((np.packbits(is_seen).tobytes(),))

    paged_records = records.withColumn(
        "page", floor_to(F.col("record_offset"), _OFFSETS_PER_PAGE)
    )
    return paged_records.groupBy(*PARTITION_KEY, "page").applyInPandasWithState(
        drop_seen_offsets,
        records.schema,
        "seen BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
