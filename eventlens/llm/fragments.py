"""Tokenize each distinct word of a corpus once per worker, instead of once per occurrence.

Byte-level tokenizers pre-tokenize with ``SPLIT_PATTERN`` and never merge across matches. Most match
boundaries can be detected from two adjacent bytes. Texts are split into fragments at those
boundaries, and concatenating the fragments' token IDs gives exactly the token IDs of the full text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.batches import BatchMemoizer
from eventlens.llm.ragged import (
    strings_to_buffers,
    concat_lists,
    lists_from_offsets,
    strings_from_buffers,
)

# Standard byte-level BPE pre-tokenization: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WORDS_PER_RUN = 32

Encode = Callable[[pa.Array], pa.ListArray]


def make_fragment_encoder(encode: Encode) -> Encode:
    """Return a memoized equivalent of ``encode``, which must split texts by ``SPLIT_PATTERN``."""
    cached_encode = BatchMemoizer(encode)
    boundary_table = _build_boundary_table().ravel()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = boundary_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = cached_encode(strings_from_buffers(data, boundaries))
        return concat_lists(ids, np.searchsorted(boundaries, text_offsets))

    return encode_texts


def make_word_batch_encoder(encode: Encode, word_start_ids: np.ndarray) -> Encode:
    """Return an equivalent of ``encode`` for fragments that amortizes its per-text overhead.

    Fragments consisting of one space followed by letters are concatenated and encoded in batches.
    The output is split at ``word_start_ids``, the IDs of tokens that start with a space.
    """

    def encode_fragments(fragments: pa.Array) -> pa.ListArray:
        is_word = np.asarray(pc.match_substring_regex(fragments, r"\A \pL+\z"))
        data, offsets = strings_to_buffers(fragments.filter(is_word))
        ids = encode(
            strings_from_buffers(
                data, np.append(offsets[:-1:_WORDS_PER_RUN], len(data))
            )
        ).values
        encoded_words = lists_from_offsets(
            ids, np.append(np.flatnonzero(np.isin(ids, word_start_ids)), len(ids))
        )
        encoded_fragments = pa.concat_arrays(
            [encode(fragments.filter(~is_word)), encoded_words]
        )
        return encoded_fragments.take(np.argsort(np.argsort(is_word, kind="stable")))

    return encode_fragments


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of byte pairs that have a match boundary between them in any context."""
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    whitespace = list(b" \t\r\n")
    table = np.zeros((256, 256), bool)
    table[np.ix_(alphanumeric, punctuation)] = True
    table[np.ix_(alphanumeric + punctuation, whitespace)] = True
    unicode_space_last_bytes = {
        chr(cp).encode()[-1] for cp in range(128, 0x3001) if chr(cp).isspace()
    }
    table[
        np.ix_(sorted(set(range(128, 192)) - unicode_space_last_bytes), whitespace)
    ] = True
    return table
