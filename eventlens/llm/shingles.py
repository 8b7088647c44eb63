"""Word shingling and exact Jaccard comparison of shingle sets."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventlens.llm.hyperminhash import mix64
from eventlens.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes, plus offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``size`` words
    produces one shingle, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]

    # Zero-pad each text so that short texts still produce a complete shingle.
    padded = np.insert(
        vocab_hashes[words.indices.to_numpy()], np.repeat(word_offsets[1:], size - 1), 0
    )
    hashes = mix64(padded)
    for shift in range(1, size):
        hashes = mix64(hashes[:-1] + padded[shift:])
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    hashes = hashes[
        concat_ranges(
            word_offsets[:-1] + (size - 1) * np.arange(len(texts)), shingle_counts
        )
    ]

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


class JaccardMatcher:
    """Tests set pairs against a Jaccard ``threshold`` in integer arithmetic. Empty sets never match.

    Sets are compared within their ``cells``, and each call may have only one left set per cell.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        cells: np.ndarray,
        threshold: Fraction,
    ):
        salted_hashes = (
            hashes ^ mix64(cells.view(np.uint64))[offsets_to_segment_ids(offsets)]
        )
        distinct, self._elements = np.unique(salted_hashes, return_inverse=True)
        self._is_marked = np.zeros(len(distinct), np.int32)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._threshold = threshold

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_elements = self._elements_of(np.unique(left))
        self._is_marked[left_elements] = 1
        hits = self._is_marked[self._elements_of(right)]
        self._is_marked[left_elements] = 0
        intersection = reduce_segments(
            np.add, hits, lengths_to_offsets(self._sizes[right])
        ).astype(np.int64)
        union = self._sizes[left] + self._sizes[right] - intersection
        scaled_cutoff = np.maximum(union, 1) * self._threshold.numerator
        return intersection * self._threshold.denominator >= scaled_cutoff

    def _elements_of(self, set_indices: np.ndarray) -> np.ndarray:
        return self._elements[
            concat_ranges(self._starts[set_indices], self._sizes[set_indices])
        ]
