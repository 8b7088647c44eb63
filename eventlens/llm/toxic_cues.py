"""Infer word-level toxicity labels from document labels, for corpora without span annotations.

A cue is a word or stem that occurs in toxic documents more often than expected by chance. Benign
words in a heavily duplicated toxic text can look like cues too. To limit this, mentions of a word
with the same neighbour are deduplicated, and cues are selected greedily by marginal gain: the more
of a document's words are already covered by a cue, the lower its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import Columns, map_batches
from eventlens.llm.characters import character_table
from eventlens.llm.crf import (
    WHOLE_WORD,
    WORD_CHARACTERS,
    TokenizedTexts,
    extract_features,
    split_words,
)
from eventlens.llm.ragged import offsets_to_segment_ids, run_starts

_CUE_SLICES = (WHOLE_WORD, (0, 6), (0, 5), (0, 4))
_MIN_PRECISION = 0.75
# Log-likelihood ratio in nats. Fewer than one word in 100,000 reaches this by chance.
_MIN_EVIDENCE = 12.0
# Every toxic document contains a toxic word, so its evidence counts double until a cue covers it.
_UNEXPLAINED_WEIGHT = 2
_MIN_DOCUMENTS_EXPLAINED = 1.5


def find_cues(
    labelled_docs: DataFrame, *, max_cues: int, max_mentions: int
) -> pa.Array:
    """Find cues in ``text, toxic`` rows. The result is empty unless both classes are present.

    Args:
        max_cues: Maximum number of candidates, taken in descending order of toxic mentions.
        max_mentions: Maximum number of mentions (document-word pairs) used for selection.
    """
    # Chance occurrences of a word scale with total text length, not with document count.
    size = F.octet_length("text")
    toxic_size = F.sum(F.when(F.col("toxic"), size))
    base_rate = labelled_docs.agg(F.try_divide(toxic_size, F.sum(size))).first()[0]
    if base_rate in (None, 0, 1):
        return pa.array([], pa.string())
    candidates, precision = (
        col.combine_chunks()
        for col in _find_candidates(labelled_docs, max_cues).columns
    )
    mentions = _extract_mentions(labelled_docs.where("toxic"), candidates)
    mentions = mentions.orderBy("document", "word").limit(max_mentions).toArrow()
    return _select_cues(
        mentions, candidates, _evidence_per_mention(precision.to_numpy(), base_rate)
    )


def has_cue(words: TokenizedTexts, cues: pa.Array) -> np.ndarray:
    """Return a mask of the words that match one of the ``cues`` exactly or by prefix."""
    is_match = pc.is_in(extract_features(words.vocabulary, _CUE_SLICES), cues)
    return np.asarray(is_match).reshape(len(_CUE_SLICES), -1).any(axis=0)[words.places]


def _find_candidates(labelled_docs: DataFrame, max_cues: int) -> pa.Table:
    """Return the words and stems that occur mostly in toxic documents, with their precision."""
    is_word_char = character_table(WORD_CHARACTERS)

    def count_mentions(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, _, _ = split_words(batch["text"].cast(pa.string()), is_word_char)
        pairs = np.sort(offsets_to_segment_ids(words.offsets) << 32 | words.places)
        doc_ids, word_ids = np.divmod(pairs[run_starts(pairs)], 2**32)
        counts = np.bincount(
            word_ids, np.asarray(batch["toxic"])[doc_ids]
        ), np.bincount(word_ids)
        cues = extract_features(words.vocabulary, _CUE_SLICES).dictionary_encode()
        cue_counts = (
            np.bincount(cues.indices, np.tile(x, len(_CUE_SLICES))) for x in counts
        )
        yield cues.dictionary, *cue_counts

    counts = map_batches(
        labelled_docs, "cue string, toxic long, all long", count_mentions
    )
    totals = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    candidates = totals.where(
        F.col("toxic") >= F.greatest(F.lit(2), _MIN_PRECISION * F.col("all"))
    )
    candidates = candidates.orderBy(F.desc("toxic"), "cue").limit(max_cues)
    return candidates.select("cue", F.col("toxic") / F.col("all")).toArrow()


def _evidence_per_mention(precision: np.ndarray, base_rate: float) -> np.ndarray:
    """Return each cue's log-likelihood ratio against the base rate, per toxic mention."""
    clean_rate = np.maximum(1 - precision, 1e-12)
    return np.log(precision / base_rate) + clean_rate / precision * np.log(
        clean_rate / (1 - base_rate)
    )


def _extract_mentions(toxic_docs: DataFrame, candidates: pa.Array) -> DataFrame:
    """Return each candidate word's count per document and its first occurrence's neighbours."""
    is_word_char = character_table(WORD_CHARACTERS)

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, _, _ = split_words(batch["text"].cast(pa.string()), is_word_char)
        doc_ids, indices = offsets_to_segment_ids(words.offsets), np.flatnonzero(
            has_cue(words, candidates)
        )
        pairs = doc_ids[indices] << 32 | words.places[indices]
        _, first_indices, counts = np.unique(
            pairs, return_index=True, return_counts=True
        )
        indices = indices[first_indices]
        bounds = (
            words.offsets[doc_ids[indices]],
            words.offsets[doc_ids[indices] + 1] - 1,
        )
        context_indices = (np.clip(indices + shift, *bounds) for shift in (-1, 0, 1))
        context_words = (
            words.vocabulary.take(words.places[idx]) for idx in context_indices
        )
        yield batch["document"].take(doc_ids[indices]), *context_words, counts

    texts = toxic_docs.select(F.xxhash64("text").alias("document"), "text")
    schema = "document long, before string, word string, after string, count long"
    return map_batches(texts, schema, extract_batch).distinct()


def _select_cues(
    mentions: pa.Table, candidates: pa.Array, evidence: np.ndarray
) -> pa.Array:
    """Greedily select cues by coverage gain from the candidates with enough evidence."""
    features = extract_features(
        mentions["word"].combine_chunks().cast(pa.string()), _CUE_SLICES
    )
    cue_ids = pc.index_in(features, candidates).fill_null(len(candidates)).to_numpy()
    cue_ids = cue_ids.reshape(len(_CUE_SLICES), -1)
    _, doc_ids = np.unique(mentions["document"].to_numpy(), return_inverse=True)
    duplicate_masks = (
        mentions.select(["word", col]).to_pandas().duplicated()
        for col in ("before", "after")
    )
    is_new_context = ~np.logical_or(*duplicate_masks).to_numpy()
    counts = mentions["count"].to_numpy()
    is_covered = np.zeros(len(mentions), bool)
    selected = []

    def sum_by_candidate(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            cue_ids.ravel(), np.tile(values, len(cue_ids)), len(candidates) + 1
        )[:-1]

    while (is_remaining := is_new_context & ~is_covered).any():
        n_covered_words = np.bincount(doc_ids, counts * is_covered)[doc_ids]
        weights = np.where(n_covered_words == 0, _UNEXPLAINED_WEIGHT, 1)
        is_significant = (
            sum_by_candidate(is_remaining * weights) * evidence >= _MIN_EVIDENCE
        )
        gains = sum_by_candidate(is_remaining / (1 + n_covered_words)) * is_significant
        if gains.max() < _MIN_DOCUMENTS_EXPLAINED:
            break
        # Among cues with similar gain, prefer the longest to minimize false positives.
        is_near_best = gains >= 0.95 * gains.max()
        selected.append((is_near_best * pc.utf8_length(candidates).to_numpy()).argmax())
        is_covered |= (cue_ids == selected[-1]).any(axis=0)
    return candidates.take(np.array(selected, np.int64))
