"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

A tag sequence's score is the sum of the feature weights of its inside words, plus a transition
weight (``coupling``) for each adjacent pair of them. With two tags, this can represent any
transition matrix, except at the first and last word of a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.characters import code_points
from eventlens.llm.optimize import minimize
from eventlens.llm.ragged import (
    strings_to_buffers,
    offsets_to_segment_ids,
    strings_from_buffers,
)

WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"

# Slices used as word features: the whole word, its prefixes and its suffix.
WHOLE_WORD = (0, 2**30)
FEATURE_SLICES = (WHOLE_WORD, (0, 3), (0, 4), (0, 5), (0, 6), (-3, 2**30))

_MAX_LOG_ODDS = 40.0


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, encoded as indices into a lowercase ``vocabulary``."""

    vocabulary: pa.Array
    places: np.ndarray
    offsets: np.ndarray


class Marginals(NamedTuple):
    """Marginal probabilities that each word, and each pair of adjacent words, is inside a span."""

    single: np.ndarray
    paired: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class CrfTagger:
    """The parameters of a fitted CRF."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each word is inside a span, given its full text."""
        indices = (
            pc.index_in(extract_features(words.vocabulary), self.features)
            .fill_null(-1)
            .to_numpy()
        )
        weights = np.append(self.weights, 0.0)[indices].reshape(len(FEATURE_SLICES), -1)
        scores = self.bias + weights.sum(axis=0)[words.places]
        return forward_backward(scores, self.coupling, words.offsets).single


def split_words(
    texts: pa.Array, is_word_char: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Tokenize texts into runs of word characters, with start and end offsets within each text."""
    codepoints, text_offsets = code_points(texts)
    word_mask = is_word_char[codepoints]
    is_boundary = np.zeros(len(codepoints) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(word_mask[boundaries[:-1]])

    data, _ = strings_to_buffers(texts)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    words = pc.utf8_lower(
        strings_from_buffers(data, byte_offsets[boundaries]).take(word_runs)
    ).dictionary_encode()
    offsets = np.searchsorted(boundaries[word_runs], text_offsets)
    text_starts = text_offsets[offsets_to_segment_ids(offsets)]
    starts = boundaries[word_runs] - text_starts
    ends = boundaries[word_runs + 1] - text_starts
    return (
        TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets),
        starts,
        ends,
    )


def extract_features(
    words: pa.Array, slices: Sequence[tuple[int, int]] = FEATURE_SLICES
) -> pa.Array:
    """Extract substring features, ordered by slice then word and prefixed with the slice index."""
    substrings = (pc.utf8_slice_codeunits(words, start, stop) for start, stop in slices)
    slice_ids = (str(FEATURE_SLICES.index(bounds)) for bounds in slices)
    return pa.concat_arrays(
        [pc.binary_join_element_wise(*pair, ":") for pair in zip(slice_ids, substrings)]
    )


def forward_backward(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> Marginals:
    """Compute exact marginals for all sequences as one chain, with no coupling at ``offsets``."""
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.full(
        len(scores) + 1, np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    )
    transitions[offsets] = 1.0
    forward = _scan_recurrence(odds * transitions[:-1], odds, np.ones_like(odds))
    backward = _scan_recurrence(
        (odds * transitions[1:])[::-1], odds[::-1], np.ones_like(odds)
    )[::-1]
    marginal_odds = forward * backward / odds
    pairwise = forward[:-1] * backward[1:] * transitions[1:-1]
    pairwise /= 1 + forward[:-1] + backward[1:] + pairwise
    return Marginals(
        marginal_odds / (1 + marginal_odds), pairwise, np.log1p(forward).sum()
    )


def fit_crf(
    words: TokenizedTexts, tags: np.ndarray, *, penalty: float, steps: int
) -> CrfTagger:
    """Fit a CRF to ``tags`` by maximum likelihood, with L2 term ``penalty * ||w||^2 / 2``."""
    features = extract_features(words.vocabulary).dictionary_encode()
    feature_ids = features.indices.to_numpy().reshape(len(FEATURE_SLICES), -1)
    text_ids = offsets_to_segment_ids(words.offsets)
    is_same_text = text_ids[1:] == text_ids[:-1]
    num_pairs = np.count_nonzero(tags[1:] & tags[:-1] & is_same_text)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        scores = bias + weights[feature_ids].sum(axis=0)[words.places]
        scores = np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        marginals = forward_backward(scores, coupling, words.offsets)
        residuals = np.bincount(
            words.places, marginals.single - tags, len(words.vocabulary)
        )
        weight_grad = np.bincount(
            feature_ids.ravel(), np.tile(residuals, len(feature_ids)), len(weights)
        )
        gradient = np.append(
            weight_grad,
            [residuals.sum(), marginals.paired[is_same_text].sum() - num_pairs],
        )
        return (
            marginals.log_partition - scores[tags].sum() - coupling * num_pairs,
            gradient,
        )

    solution = minimize(
        loss_and_gradient, len(features.dictionary) + 2, penalty=penalty, steps=steps
    )
    return CrfTagger(features.dictionary, solution[:-2], *solution[-2:])


def _scan_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for all t, starting from 0.

    Two steps compose into one of the same form, so recursive halving takes linear work and avoids
    a loop over words.
    """
    if len(b) < 2:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(b))
    values[odd] = _scan_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = np.append(0.0, values[1:-1:2])
    values[::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values
