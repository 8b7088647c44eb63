"""Helpers for running vectorized Python on size-limited Arrow batches in Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.llm.columns import text_or_empty, unique_column_name
from eventlens.llm.ragged import run_starts

Columns = Sequence[pa.Array | np.ndarray]

_BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_text_columns(
    df: DataFrame,
    text_column: str,
    schema: str,
    batch_fn: Callable[[pa.Array], Columns],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow arrays of full texts.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    broadcast_fn = _broadcast_function(df, batch_fn)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _to_record_batch(
                broadcast_fn.value(texts.cast(pa.string())), arrow_schema
            ).to_struct_array()
        _release_memory()

    _limit_batch_bytes(df)
    result_column = unique_column_name(df, "computed")
    # Wrapping the UDF in explode stops Spark from duplicating it in each filter on its output.
    df = df.withColumn(
        result_column, F.explode(F.array(compute_columns(text_or_empty(text_column))))
    )
    return df.withColumns(
        {name: F.col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def map_batches(
    df: DataFrame,
    schema: str,
    batch_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    whole_groups: str | None = None,
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch of ``df``, producing zero or more output batches.

    Args:
        whole_groups: Numeric column that each partition is already sorted by. Rows with the same
            value are never split across batches, so the caller must limit the group size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    broadcast_fn = _broadcast_function(df, batch_fn)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            _rebatch_by_key(batches, whole_groups) if whole_groups else batches
        ):
            for columns in broadcast_fn.value(batch):
                yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    _limit_batch_bytes(df)
    return df.mapInArrow(process_partition, spark_schema)


class BatchMemoizer:
    """Memoize a vectorized function so that it only computes uncached values.

    Caches the first ``capacity`` distinct values, which tend to include the most frequent ones.
    """

    def __init__(
        self, batch_fn: Callable[[pa.Array], pa.Array], capacity: int = 400_000
    ):
        self._compute, self._capacity = batch_fn, capacity
        self._keys: pa.Array | None = None
        self._results: pa.Array | None = None

    def __call__(self, values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        distinct = encoded.dictionary
        hits = np.empty(0, np.int32)
        results = []
        if self._keys is not None:
            # Probing the batch's small hash table is cheaper than building one for all cached keys.
            indices = pc.index_in(self._keys, distinct)
            hits = indices.drop_null().to_numpy()
            results.append(self._results.filter(indices.is_valid()))
        misses = np.delete(np.arange(len(distinct)), hits)
        results.append(self._learn(distinct.take(misses)))
        order = np.empty(len(distinct), np.int32)
        order[np.concatenate([hits, misses])] = np.arange(len(distinct))
        return pa.concat_arrays(results).take(order[encoded.indices.to_numpy()])

    def _learn(self, keys: pa.Array) -> pa.Array:
        results = self._compute(keys)
        if self._keys is None:
            self._keys, self._results = keys[:0], results[:0]
        # Don't cache long keys: they rarely repeat and would make memory usage unbounded.
        cacheable = np.flatnonzero(pc.binary_length(keys).to_numpy() <= 64)
        if len(to_cache := cacheable[: self._capacity - len(self._keys)]):
            self._keys = pa.concat_arrays([self._keys, keys.take(to_cache)])
            self._results = pa.concat_arrays([self._results, results.take(to_cache)])
        return results


class _PickledByValue:
    """Wrapper that serializes a function with cloudpickle and unpickles as the function itself.

    Standard pickle can only serialize functions by reference.
    """

    def __init__(self, function: Callable):
        self._function = function

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._function),)


def _broadcast_function(df: DataFrame, batch_fn: Callable) -> Broadcast:
    """Broadcast a function so that it is loaded once per worker rather than once per task.

    This includes its model and cache, which must be bounded in size.
    """
    return df.sparkSession.sparkContext.broadcast(_PickledByValue(batch_fn))


def _limit_batch_bytes(df: DataFrame) -> None:
    """Lower the Arrow batch size limit unless it is already configured.

    Intermediate arrays are many times larger than a batch, so Spark's 64 MB default would put
    executors under memory pressure.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory from Arrow's pool.

    Workers are reused across tasks, and the pool would otherwise retain memory that NumPy needs.
    """
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = (
        column if isinstance(column, pa.Array) else pa.array(column)
        for column in columns
    )
    typed_arrays = [
        array.cast(field.type) for array, field in zip(arrays, schema, strict=True)
    ]
    return pa.record_batch(typed_arrays, schema=schema)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := run_starts(batch[key].to_numpy()).max(initial=0):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
