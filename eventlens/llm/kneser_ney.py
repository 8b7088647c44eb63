"""Interpolated Kneser-Ney character 4-gram models, counted in Spark and stored in sorted arrays.

Each character is hashed to a nonzero 16-bit value, and an n-gram packs its character hashes into
one integer. In both Spark and NumPy, a bit shift gives the context and a bit mask gives a suffix.
N-grams of all orders share one array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.characters import character_table, code_points
from eventlens.llm.ragged import look_up, lengths_to_offsets, reduce_segments

ORDER = 4

_BITS = 16
_DISCOUNT = 0.75
_TEXT_START, _GAP = 1, ord(" ")
# Surrogates never occur in valid text, so code points beyond 16 bits are hashed into their range.
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and per-context backoff weights for one language."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    held_back: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> CharacterModel:
        """Build a model from the output of :func:`compute_discounted_probabilities`.

        The probability mass of pruned n-grams goes to the backoff weights.
        """
        ngrams = ngrams.view(np.uint64)
        contexts, context_indices = np.unique(ngrams >> _BITS, return_inverse=True)
        order = np.argsort(ngrams)
        return cls(
            ngrams[order],
            probs[order],
            contexts,
            1 - np.bincount(context_indices, probs),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each 4-gram's last character in its context."""
        probs = np.full(len(ngrams), 2.0**-_BITS)
        for length in range(1, ORDER + 1):
            suffix = ngrams & np.uint64(2 ** (_BITS * length) - 1)
            probs *= look_up(self.contexts, self.held_back, suffix >> _BITS, 1.0)
            probs += look_up(self.grams, self.shares, suffix, 0.0)
        return -np.log2(probs)


@cache
def character_hashes() -> np.ndarray:
    """Return a case-insensitive hash per code point. All but letters and marks map to a space."""
    is_letter = character_table(r"[\p{L}\p{M}]")
    lowercase = np.array(
        [ord(chr(cp).lower()[0]) for cp in np.flatnonzero(is_letter).tolist()]
    )
    hashes = np.full(len(is_letter), _GAP, np.uint16)
    surrogate_hashes = _SURROGATES.start + lowercase % len(_SURROGATES)
    hashes[is_letter] = np.where(lowercase >> _BITS, surrogate_hashes, lowercase)
    return hashes


def extract_ngrams(
    texts: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams ending at each letter or end of word, along with per-text offsets."""
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(" " * (ORDER - 1), texts, " ", "")
    )
    symbols = hashes[codepoints]
    keep_mask = symbols != _GAP
    keep_mask[1:] |= keep_mask[:-1]
    padding_indices = offsets[:-1, None] + np.arange(ORDER - 1)
    counts = reduce_segments(np.add, keep_mask.astype(np.int32), offsets)

    # Pad so the first word follows a space like any other and no context spans two texts.
    is_target = keep_mask.copy()
    symbols[padding_indices[:, :-1]], keep_mask[padding_indices] = _TEXT_START, True
    symbols = symbols[keep_mask]
    is_target = is_target[keep_mask]
    ngrams = symbols.astype(np.uint64)
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag].astype(np.uint64) << (_BITS * lag)
    return ngrams[is_target], lengths_to_offsets(counts)


def compute_discounted_probabilities(
    counts: DataFrame, model_keys: Sequence[str]
) -> DataFrame:
    """Compute the discounted probability (``share``) of every n-gram in each model.

    ``counts`` holds the ``occurrences`` of each 4-gram (``gram``) per model. 4-grams use these raw
    counts; lower orders use continuation counts, the number of distinct preceding characters.
    """
    ngram, keys = F.col("gram"), list(model_keys)

    def build_suffix_pair(length: int) -> Column:
        shorter, longer = (_suffix(ngram, n) for n in (length, length + 1))
        return F.struct(shorter.alias("gram"), longer.alias("longer"))

    suffix_pairs = F.inline(F.array(*map(build_suffix_pair, range(1, ORDER + 1))))
    raw_count = F.sum("occurrences").alias("occurrences")
    adjusted_count = F.sum(
        F.when(ngram == F.col("longer"), F.col("occurrences")).otherwise(1)
    )
    adjusted_df = (
        counts.select(*keys, "occurrences", suffix_pairs)
        .groupBy(*keys, "gram", "longer")
        .agg(raw_count)
        .groupBy(*keys, "gram")
        .agg(raw_count, adjusted_count.alias("weight"))
    )
    context_window = Window.partitionBy(*keys, F.shiftrightunsigned(ngram, _BITS))
    probability = (F.col("weight") - _DISCOUNT) / F.sum("weight").over(context_window)
    return adjusted_df.select(*keys, "gram", "occurrences", probability.alias("share"))


def _suffix(ngram: Column, length: int) -> Column:
    return ngram if length >= ORDER else ngram.bitwiseAND(2 ** (_BITS * length) - 1)
