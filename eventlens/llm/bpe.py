"""Byte-level BPE encoding and decoding that matches tiktoken's token ids for the same ranks.

Each pre-tokenized piece starts as single bytes, and the lowest-ranked adjacent pair is merged until
no mergeable pairs remain. A segment tree over the byte positions keeps that pair at its root, with
ties going to the leftmost pair. Each merge updates three leaves, so encoding a piece of n bytes
takes O(n log n) time in the worst case.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import with_text_columns
from eventlens.llm.fragments import SPLIT_PATTERN, make_fragment_encoder
from eventlens.llm.ragged import (
    strings_to_buffers,
    concat_lists,
    lists_from_offsets,
    look_up,
    lengths_to_offsets,
    concat_ranges,
)

# Sentinel id for padding and for positions that were merged into their left neighbour.
_REMOVED = -1
_NO_RANK = 2**31 - 1
# Nodes are packed as ``rank << 32 | position``, so the minimum is the leftmost lowest-ranked pair.
_POSITION_MASK = 2**32 - 1

_MAX_VECTORIZED_WIDTH = 256
_POSITIONS_PER_BATCH = 2**16


class BytePairCodec:
    """A byte-level BPE tokenizer. Each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs all bytes, and lacks {missing}."
            )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        merges = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self._merged_by_pair: dict[int, int] = {}

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a vocabulary in ``.tiktoken`` format: one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Each match of ``SPLIT_PATTERN`` is encoded independently."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pieces = pa.array(
            map(pretokenize, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
        )
        dict_encoded = pieces.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return concat_lists(ids, pieces.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(_REMOVED).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(lists_from_offsets(tokens, offsets), b""),
            None,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(pieces)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = self._byte_ids[data]
        # A piece found in the vocabulary is one token, even if no merge sequence would produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_REMOVED).to_numpy()
        in_vocab = vocab_ids != _REMOVED
        ids[np.repeat(in_vocab, lengths)] = _REMOVED
        ids[starts[in_vocab]] = vocab_ids[in_vocab]

        # Each tree reserves its last position as a sentinel for a missing left or right neighbour.
        widths = np.where(in_vocab, 0, 2 ** np.frexp(lengths)[1].astype(np.int64))
        for width in np.unique(widths[~in_vocab]).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, -(-len(bucket) * width // _POSITIONS_PER_BATCH)
            ):
                positions = concat_ranges(starts[batch], lengths[batch])
                valid_mask = np.arange(width) < lengths[batch, None]
                rows = np.full(valid_mask.shape, _REMOVED)
                rows[valid_mask] = ids[positions]
                if width <= _MAX_VECTORIZED_WIDTH:
                    self._merge_in_step(rows)
                else:
                    for row in rows:
                        self._merge_alone(row)
                ids[positions] = rows[valid_mask]
        is_token = ids != _REMOVED
        return lists_from_offsets(
            ids[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_in_step(self, rows: np.ndarray) -> None:
        """Apply vectorized merges to short pieces in place, one merge per piece per iteration."""
        n_rows, width = rows.shape
        trees = self._trees(rows).ravel()
        ids = rows.ravel()
        prev_pos, next_pos = (
            np.tile(links, n_rows) for links in _neighbour_indices(width)
        )
        row_start = np.arange(n_rows) * width
        while len(row_start := row_start[trees[2 * row_start + 1] >> 32 != _NO_RANK]):
            tree_start = 2 * row_start
            left = trees[tree_start + 1] & _POSITION_MASK
            right = next_pos[row_start + left]
            ids[row_start + left], ids[row_start + right] = (
                trees[tree_start + 1] >> 32,
                _REMOVED,
            )
            next_pos[row_start + left] = successor = next_pos[row_start + right]
            prev_pos[row_start + successor] = left

            changed = np.stack([prev_pos[row_start + left], left, right])
            ranks = self._ranks(
                ids[row_start + changed], ids[row_start + next_pos[row_start + changed]]
            )
            node = width + changed
            trees[tree_start + node] = ranks << 32 | changed
            for _ in range(width.bit_length() - 1):
                child = tree_start + node
                node >>= 1
                trees[tree_start + node] = np.minimum(trees[child], trees[child ^ 1])

    def _merge_alone(self, row: np.ndarray) -> None:
        """Apply merges to a single long piece in place, using a scalar loop.

        Long pieces are too rare to amortize the overhead of NumPy calls across a batch.
        """
        if not self._merged_by_pair:
            self._merged_by_pair = dict(
                zip(self._pairs.tolist(), self._merged.tolist())
            )
        width = len(row)
        tree = self._trees(row[None])[0].tolist()
        ids = row.tolist()
        prev_pos, next_pos = (links.tolist() for links in _neighbour_indices(width))
        while tree[1] >> 32 != _NO_RANK:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> 32, _REMOVED
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left

            for changed in (prev_pos[left], left, right):
                rank = self._merged_by_pair.get(
                    ids[changed] << 32 | ids[next_pos[changed]], _NO_RANK
                )
                node = width + changed
                min_value = rank << 32 | changed
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        row[:] = ids

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree per row. Node 1 is the root; node n has children 2n and 2n + 1."""
        levels = [
            self._ranks(rows, np.roll(rows, -1, axis=1)) << 32
            | np.arange(rows.shape[1])
        ]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        return np.hstack([np.zeros_like(levels[0]), *levels])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return look_up(self._pairs, self._merged, left << 32 | right, _NO_RANK)


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, replacing any existing column of that name.

    Null or empty text yields an empty array, and special tokens are treated as plain text. Rows are
    encoded independently, including duplicates, with no shuffle. Empty input produces empty output.
    """
    encode = make_fragment_encoder(codec.encode)
    return with_text_columns(
        docs, text_column, "token_ids array<int>", lambda texts: [encode(texts)]
    )


def decode_ids(
    docs: DataFrame, codec: BytePairCodec, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into ``decoded``, replacing any existing column of that name.

    The output is binary because a token sequence may end partway through a character. The result
    is null if the array is null or contains a null or unknown id.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return docs.withColumn("decoded", decode(ids_column))


def _neighbour_indices(width: int) -> tuple[np.ndarray, np.ndarray]:
    positions = np.arange(width)
    return (positions - 1) % width, np.minimum(positions + 1, width - 1)
