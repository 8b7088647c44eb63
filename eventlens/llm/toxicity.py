"""Document toxicity scoring based on word tags from a conditional random field (CRF).

The score is computed from the marginals of a text's three most toxic words, so the model learns
from the labels whether a single toxic word is enough. Summing over all words would bias the score
towards long texts, while averaging would dilute a toxic word in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import Columns, map_batches, with_text_columns
from eventlens.llm.characters import character_table
from eventlens.llm.columns import text_or_empty
from eventlens.llm.crf import (
    WORD_CHARACTERS,
    CrfTagger,
    TokenizedTexts,
    fit_crf,
    split_words,
)
from eventlens.llm.optimize import fit_logistic, logistic
from eventlens.llm.ragged import (
    lists_from_offsets,
    offsets_to_segment_ids,
    reduce_segments,
)
from eventlens.llm.toxic_cues import find_cues, has_cue
from eventlens.session import materialize, create_scratch_folder

_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"
_WINDOW_WORDS = 12
_SCORED_WORDS = 3
_NEGLIGIBLE_PROBABILITY = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for the tagger. Rows are sampled uniformly by hash.

    Attributes:
        toxic_documents: Maximum number of toxic documents to search for cues.
        clean_documents: Maximum number of clean documents to compare against.
        cues: Maximum number of candidate cues.
        mentions: Maximum number of candidate mentions used for cue selection.
        toxic_windows: Maximum number of 12-word training windows that contain a toxic word.
        clean_windows: Maximum number of training windows with no toxic words.
        penalty: L2 regularization strength.
        steps: Maximum number of optimizer iterations.
    """

    toxic_documents: int = 3_000
    clean_documents: int = 12_000
    cues: int = 20_000
    mentions: int = 500_000
    toxic_windows: int = 4_000
    clean_windows: int = 16_000
    penalty: float = 0.1
    steps: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its top marginals to a score."""

    tagger: CrfTagger
    weights: np.ndarray


def fit_from_spans(
    annotated_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``text`` and ``spans``, an array of ``start, end`` offsets in code points.

    A word is toxic if it starts within a span, and a text is toxic if it has any span. Null and
    empty spans are ignored. If there are no toxic words, the model predicts everything as clean.
    """
    spans = F.filter("spans", lambda span: (span.start >= 0) & (span.start < span.end))
    is_toxic = F.zeroifnull(F.array_size(spans)) > 0
    annotated_docs = annotated_docs.select(text_or_empty("text"), spans, is_toxic).toDF(
        "text", "spans", "toxic"
    )
    sample = _sample_documents(annotated_docs, "text", config)
    with create_scratch_folder(annotated_docs.sparkSession, "toxicity") as folder:
        sample = materialize(sample.hint("rebalance"), folder)
        return _fit(sample, sample, config)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``doc_id, text`` and ``doc_id, toxic`` by first inferring word-level labels.

    Null and unmatched labels are ignored, and a document with conflicting labels counts as toxic.
    Other columns are ignored. If either class is missing, the model predicts everything as clean.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = _sample_documents(doc_labels, "doc_id", config)
    labelled_docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    labelled_docs = labelled_docs.join(F.broadcast(sampled_labels), "doc_id").drop(
        "doc_id"
    )
    is_word_char = character_table(WORD_CHARACTERS)
    with create_scratch_folder(docs.sparkSession, "toxicity") as folder:
        labelled_docs = materialize(labelled_docs.hint("rebalance"), folder)
        cues = find_cues(
            labelled_docs, max_cues=config.cues, max_mentions=config.mentions
        )

        def find_cue_spans(texts: pa.Array) -> Columns:
            words, starts, ends = split_words(texts, is_word_char)
            return [_extract_spans(has_cue(words, cues), words.offsets, starts, ends)]

        annotated_docs = with_text_columns(
            labelled_docs.filter("toxic"), "text", _SPANS_SCHEMA, find_cue_spans
        )
        # Drop toxic texts with no cue, since their toxic words would be mislabelled as clean.
        # Materialize the rest to avoid a second Python worker per task in the next step.
        annotated_docs = materialize(annotated_docs.filter(F.size("spans") > 0), folder)
        annotated_docs = annotated_docs.unionByName(
            labelled_docs.filter(~F.col("toxic")), allowMissingColumns=True
        )
        return _fit(annotated_docs, labelled_docs, config)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Score each full text for toxicity without a shuffle, replacing columns with the same names.

    Texts that are null or have no words score 0. The threshold is inclusive for texts and words.
    Rows, including duplicates, are scored independently. Empty input produces empty output.

    Returns:
        ``docs`` with ``score`` (0 to 1), ``is_toxic`` and ``spans``: the zero-based ``start`` and
        ``end`` offsets, in code points, of each run of toxic words.
    """
    is_word_char = character_table(WORD_CHARACTERS)

    def score_batch(texts: pa.Array) -> Columns:
        words, starts, ends = split_words(texts, is_word_char)
        marginals = model.tagger.marginals(words)
        scores = logistic(
            _top_marginals(marginals, words) @ model.weights[:-1] + model.weights[-1]
        )
        spans = _extract_spans(marginals >= threshold, words.offsets, starts, ends)
        return np.where(np.diff(words.offsets) > 0, scores, 0.0), spans

    scored = with_text_columns(
        docs, text_column, f"score double, {_SPANS_SCHEMA}", score_batch
    )
    return scored.withColumn("is_toxic", F.col("score") >= threshold)


def _fit(
    annotated_docs: DataFrame, labelled_docs: DataFrame, config: TrainingConfig
) -> ToxicityModel:
    """Fit the CRF on ``text, spans``, then logistic weights on a bounded ``text, toxic`` sample."""
    is_word_char = character_table(WORD_CHARACTERS)
    windows = _split_into_windows(annotated_docs)
    windows = _sample_by_class(
        windows, "words", config.toxic_windows, config.clean_windows
    ).toArrow()
    tags = np.asarray(windows["tags"].combine_chunks().flatten())
    if not tags.any():
        empty_tagger = CrfTagger(pa.array([], pa.string()), np.empty(0), -np.inf, 0.0)
        return ToxicityModel(empty_tagger, np.append(np.zeros(_SCORED_WORDS), -np.inf))
    tokens = pc.split_pattern(windows["words"].combine_chunks().cast(pa.string()), " ")
    encoded = tokens.values.dictionary_encode()
    sequences = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
    )
    tagger = fit_crf(sequences, tags, penalty=config.penalty, steps=config.steps)

    def compute_features(texts: pa.Array) -> Columns:
        words, _, _ = split_words(texts, is_word_char)
        return [pa.array(_top_marginals(tagger.marginals(words), words).tolist())]

    examples = with_text_columns(
        labelled_docs, "text", "greatest array<double>", compute_features
    )
    examples = examples.select("greatest", "toxic").toArrow()
    features = np.stack(examples["greatest"].to_numpy())
    is_toxic = examples["toxic"].to_numpy()
    return ToxicityModel(
        tagger, fit_logistic(features, is_toxic, penalty=config.penalty)
    )


def _split_into_windows(annotated_docs: DataFrame) -> DataFrame:
    """Split texts into windows of ``words`` and ``tags``, marked ``toxic`` if any word is toxic."""
    is_word_char = character_table(WORD_CHARACTERS)

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, starts, _ = split_words(batch["text"].cast(pa.string()), is_word_char)
        doc_ids = offsets_to_segment_ids(words.offsets)
        tags = _is_in_span(doc_ids, starts, batch["spans"])
        is_window_start = (
            np.arange(len(doc_ids)) - words.offsets[doc_ids]
        ) % _WINDOW_WORDS == 0
        offsets = np.append(np.flatnonzero(is_window_start), len(doc_ids))
        texts = pc.binary_join(
            lists_from_offsets(words.vocabulary.take(words.places), offsets), " "
        )
        yield texts, lists_from_offsets(tags, offsets), reduce_segments(
            np.logical_or, tags, offsets
        )

    schema = "words string, tags array<boolean>, toxic boolean"
    return map_batches(annotated_docs.select("text", "spans"), schema, split_batch)


def _sample_documents(df: DataFrame, key: str, config: TrainingConfig) -> DataFrame:
    """Sample by class, prefiltering to about twice the sample size to keep the final task small."""
    limits = {True: config.toxic_documents, False: config.clean_documents}
    counts = dict(df.groupBy("toxic").count().collect())
    is_candidate = F.lit(False)
    for is_toxic, limit in limits.items():
        fraction = 2 * limit / counts.get(is_toxic, 1)
        is_candidate |= (F.col("toxic") == is_toxic) & (
            F.xxhash64(key) / 2.0**64 + 0.5 <= fraction
        )
    return _sample_by_class(df.filter(is_candidate), key, *limits.values())


def _sample_by_class(
    df: DataFrame, key: str, max_toxic: int, max_clean: int
) -> DataFrame:
    df = df.withColumn("lot", F.xxhash64(key))
    toxic_df = df.filter(F.col("toxic")).orderBy("lot").limit(max_toxic)
    return toxic_df.union(
        df.filter(~F.col("toxic")).orderBy("lot").limit(max_clean)
    ).drop("lot")


def _top_marginals(marginals: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return one row per text with the highest marginals of its distinct words."""
    indices = np.flatnonzero(marginals >= _NEGLIGIBLE_PROBABILITY)
    doc_ids = np.searchsorted(words.offsets, indices, side="right") - 1
    order = np.lexsort([-marginals[indices], doc_ids])
    _, first_indices = np.unique(
        (doc_ids << 32 | words.places[indices])[order], return_index=True
    )
    indices, doc_ids = (
        values[order[np.sort(first_indices)]] for values in (indices, doc_ids)
    )
    ranks = np.arange(len(indices)) - np.searchsorted(doc_ids, doc_ids)
    top_k = np.zeros((len(words.offsets) - 1, _SCORED_WORDS))
    is_top_k = ranks < _SCORED_WORDS
    top_k[doc_ids[is_top_k], ranks[is_top_k]] = marginals[indices[is_top_k]]
    return top_k


def _extract_spans(
    is_toxic: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge consecutive toxic words into spans for each text."""
    continues_span = np.zeros(len(is_toxic) + 1, bool)
    continues_span[1:-1] = is_toxic[:-1] & is_toxic[1:]
    continues_span[offsets] = False
    first, last = (
        np.flatnonzero(is_toxic & ~mask)
        for mask in (continues_span[:-1], continues_span[1:])
    )
    spans = pa.StructArray.from_arrays([starts[first], ends[last]], ["start", "end"])
    return lists_from_offsets(spans, np.searchsorted(first, offsets))


def _is_in_span(
    texts: np.ndarray, positions: np.ndarray, spans: pa.ListArray
) -> np.ndarray:
    """Check whether each position is inside a span of its text by counting span starts and ends."""
    doc_ids = spans.value_parent_indices().to_numpy()
    n_started, n_ended = (
        np.searchsorted(
            np.sort(doc_ids << 32 | bounds.to_numpy()), texts << 32 | positions, "right"
        )
        for bounds in map(spans.flatten().field, ("start", "end"))
    )
    return n_started > n_ended
