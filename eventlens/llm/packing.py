"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

The planner only needs the histogram of chunk lengths. Each chunk's slot follows from its rank among
chunks of the same length, so the corpus is packed globally with a single shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from eventlens.llm.batches import Columns, map_batches
from eventlens.llm.columns import text_or_empty, unique_column_name
from eventlens.llm.fragments import (
    Encode,
    make_fragment_encoder,
    make_word_batch_encoder,
)
from eventlens.llm.packing_plan import SlotAllocator, plan_patterns
from eventlens.llm.ragged import lengths_to_offsets, offsets_to_segment_ids
from eventlens.session import materialize, get_task_count

_TEXTS_PER_CALL = 64
# The character that represents a space in byte-level vocabularies.
_SPACE = "Ġ"


def read_tokenizer(path: str) -> Encode:
    """Load an encoder from a ``tokenizers`` file. It neither adds nor parses special tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def iter_token_ids(texts: list[str]) -> Iterator[list[int]]:
        # Each task has one core, and every extra thread would fill its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # This setting is lost when the tokenizer is serialised for a task.
        tokenizer.encode_special_tokens = True
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def encode(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            iter_token_ids(texts.to_pylist()), pa.list_(pa.int32()), size=len(texts)
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and tokenizer.token_to_id(_SPACE) is not None
    )
    if not is_plain_byte_level:
        return encode
    word_start_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token[:1] == _SPACE
    ]
    return make_fragment_encoder(
        make_word_batch_encoder(encode, np.array(word_start_ids))
    )


def chunk_documents(
    docs: DataFrame,
    encode: Encode,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise whole texts, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. A null or empty text yields just ``end_id``. Every
    row is treated as a document, even if its id is null or duplicated. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length`` and ``token_ids`` (little-endian uint32, as memory-mapped by training loaders).
    """
    _check_capacity(capacity)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        encoded = encode(batch["text"].cast(pa.string()))
        doc_lengths = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_lengths), end_id
        ).astype("<u4")
        first_chunks = lengths_to_offsets(doc_lengths // capacity + 1)
        doc_indices = offsets_to_segment_ids(first_chunks)
        chunk_indices = np.arange(len(doc_indices)) - first_chunks[doc_indices]
        chunk_lengths = np.where(
            chunk_indices == 0, doc_lengths[doc_indices] % capacity + 1, capacity
        )
        offsets = lengths_to_offsets(chunk_lengths)
        starts = offsets[:-1] - offsets[first_chunks[doc_indices]]
        token_ids = [part.tobytes() for part in np.split(ids, offsets[1:-1])]
        yield batch["doc_id"].take(
            doc_indices
        ), chunk_indices, starts, chunk_lengths, pa.array(token_ids)

    doc_id = F.col(id_column).cast("long").alias("doc_id")
    texts = docs.select(doc_id, text_or_empty(text_column).alias("text"))
    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(texts, schema, chunk_batch)


def pack_chunks(chunks: DataFrame, *, capacity: int) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` within it.

    Sequence ids and offsets start at 0 and leave no gaps. Chunks of equal length are placed by
    ``doc_id`` and ``piece``, and each duplicate row gets its own slot. Other columns are preserved,
    unless they share a name with the two new ones. Empty input produces empty output.
    """
    _check_capacity(capacity)
    shard_column, base_rank_column, slot_column = (
        unique_column_name(chunks, name) for name in ("shard", "earlier", "slot")
    )
    # Rank in shards to handle skew: one length, such as the full capacity, may cover most chunks.
    num_shards = get_task_count(chunks.sparkSession)
    chunks = materialize(
        chunks.withColumn(shard_column, F.pmod(F.hash("doc_id", "piece"), num_shards))
    )
    counts = materialize(chunks.groupBy("length", shard_column).count())

    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in counts.groupBy(valid_length).sum("count").collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces lack a length between 1 and {capacity}."
        )
    allocator = SlotAllocator(plan_patterns(histogram))

    @F.arrow_udf("sequence_id long, offset long")
    def find_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slots = allocator.find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    running_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(shard_column)
    )
    counts = counts.select(
        "length", shard_column, (running_count - F.col("count")).alias(base_rank_column)
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", shard_column).orderBy("doc_id", "piece")
    )
    return (
        chunks.join(counts, ["length", shard_column])
        .select(
            chunks["*"],
            find_slot("length", F.col(base_rank_column) + rank_in_shard - 1).alias(
                slot_column
            ),
        )
        .withColumns(
            {name: F.col(slot_column)[name] for name in ("sequence_id", "offset")}
        )
        .drop(shard_column, slot_column)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunk = F.struct("offset", "doc_id", "length", "token_ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("piece")
    )
    token_ids = F.aggregate(
        "piece.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("piece.doc_id").alias("doc_ids"),
        F.col("piece.length").alias("lengths"),
    )


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, got {capacity}.")
